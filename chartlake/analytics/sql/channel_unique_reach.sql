WITH marked AS (
    SELECT *, row_number() OVER (
               PARTITION BY channel_id, video_id
               ORDER BY view_count IS NULL, run_ts DESC, entry_id DESC) = 1 AS is_latest
    FROM entries WHERE video_id IS NOT NULL AND channel_id IS NOT NULL
)
SELECT channel_id, any_value(channel_title ORDER BY run_ts DESC, entry_id DESC) AS channel_title,
       count(DISTINCT video_id) AS videos, count(DISTINCT ingestion_date) AS trending_days,
       coalesce(sum(view_count) FILTER (is_latest), 0)::BIGINT AS unique_views,
       coalesce(sum(view_count), 0)::BIGINT AS snapshot_views
FROM marked GROUP BY channel_id
