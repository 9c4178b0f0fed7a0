WITH days AS (
    SELECT * FROM entries WHERE video_id IS NOT NULL AND view_count IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id, ingestion_date ORDER BY run_ts DESC, entry_id DESC) = 1
)
SELECT video_id, ingestion_date, view_count, like_count,
       (ingestion_date - lag(ingestion_date) OVER history)::INT AS days_since,
       view_count - lag(view_count) OVER history AS view_gain,
       like_count - lag(like_count) OVER history AS like_gain,
       view_gain / days_since AS views_per_day
FROM days
WINDOW history AS (PARTITION BY video_id ORDER BY ingestion_date)
