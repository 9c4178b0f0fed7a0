SELECT ingestion_date, region_code, reason AS stop_reason, count(*) AS runs,
       count(*) FILTER (reason <> 'complete' AND kept > 0) AS partial_runs,
       sum(kept)::BIGINT AS items_kept,
       count(*) / sum(count(*)) OVER (PARTITION BY ingestion_date, region_code) AS run_share
FROM (
    SELECT make_timestamp(epoch_us(run_ts))::DATE AS ingestion_date, region_code,
           coalesce(stop_reason, 'missing_page') AS reason, coalesce(len(items), 0) AS kept
    FROM ingest_runs LEFT JOIN run_ends USING (run_id)
)
GROUP BY 1, 2, 3
