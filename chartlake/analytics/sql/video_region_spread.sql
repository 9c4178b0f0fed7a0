WITH arrivals AS (
    SELECT video_id, region_code, min(ingestion_date) AS reached FROM entries GROUP BY ALL
),
peaks AS (
    SELECT video_id, count(DISTINCT region_code)::INT AS peak_regions, ingestion_date AS peak_date
    FROM entries GROUP BY video_id, ingestion_date
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY peak_regions DESC, peak_date) = 1
)
SELECT video_id, min(reached) AS first_date,
       first(region_code ORDER BY reached, region_code) AS origin_region, count(*)::INT AS regions,
       (max(reached) - min(reached))::INT AS spread_days, peak_regions, peak_date
FROM arrivals JOIN peaks USING (video_id)
GROUP BY video_id, peak_regions, peak_date
