WITH caused AS (
    SELECT ingestion_date, view_count,
           CASE
               WHEN row_number() OVER (PARTITION BY entry_id) > 1 THEN 'redelivered'
               WHEN run_ts < max(run_ts) OVER (PARTITION BY chart_id, ingestion_date) THEN 'superseded'
               WHEN video_id IS NOT NULL AND rank() OVER listing > 1 THEN 'listed_twice'
               ELSE 'kept'
           END AS cause
    FROM entries
    WINDOW listing AS (PARTITION BY chart_id, run_ts, video_id ORDER BY item_no, entry_id)
)
SELECT ingestion_date, cause, count(*) AS row_count,
       coalesce(sum(view_count), 0)::BIGINT AS total_views,
       total_views / nullif(sum(total_views) OVER (PARTITION BY ingestion_date), 0) AS view_share
FROM caused GROUP BY ingestion_date, cause
