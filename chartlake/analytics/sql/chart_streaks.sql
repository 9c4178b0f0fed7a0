WITH numbered AS (
    SELECT *, max(ingestion_date) OVER (PARTITION BY chart_id) AS chart_end,
           dense_rank() OVER (PARTITION BY chart_id ORDER BY ingestion_date)
               - dense_rank() OVER (PARTITION BY chart_id, video_id ORDER BY ingestion_date) AS streak
    FROM entries
)
SELECT chart_id, video_id, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
       count(DISTINCT ingestion_date)::INT AS listed_days, min(item_no) AS best_place,
       last_date = max(chart_end) AS is_open
FROM numbered WHERE video_id IS NOT NULL
GROUP BY chart_id, video_id, streak
