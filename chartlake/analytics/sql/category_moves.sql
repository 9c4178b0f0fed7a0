WITH days AS (
    SELECT * FROM entries WHERE video_id IS NOT NULL AND category_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id, ingestion_date ORDER BY run_ts DESC, entry_id DESC) = 1
)
SELECT today.ingestion_date, earlier.category_id AS from_category_id,
       today.category_id AS to_category_id, count(*) AS videos,
       coalesce(sum(today.view_count), 0)::BIGINT AS moved_views
FROM days today ASOF JOIN days earlier
    ON today.video_id = earlier.video_id AND today.ingestion_date > earlier.ingestion_date
WHERE today.category_id <> earlier.category_id
GROUP BY ALL
