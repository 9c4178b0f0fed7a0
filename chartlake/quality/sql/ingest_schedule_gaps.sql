WITH expected AS (
    SELECT chart_id, unnest((SELECT list(ingestion_date) FROM calendar)) AS ingestion_date
    FROM (SELECT DISTINCT chart_id FROM entries)
),
missed AS (
    SELECT *, ingestion_date NOT IN (SELECT ingestion_date FROM entries) AS is_outage,
           ingestion_date - (row_number() OVER (PARTITION BY chart_id ORDER BY ingestion_date))::INT
               AS gap
    FROM expected ANTI JOIN entries USING (chart_id, ingestion_date)
)
SELECT chart_id, min(ingestion_date) AS gap_start, max(ingestion_date) AS gap_end,
       count(*)::INT AS missed_days, (count(*) FILTER (is_outage))::INT AS outage_days
FROM missed GROUP BY chart_id, gap
