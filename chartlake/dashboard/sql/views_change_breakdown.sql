WITH steps AS (
    SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous
    FROM (SELECT DISTINCT ingestion_date FROM entries) QUALIFY previous IS NOT NULL
), days AS (
    SELECT video_id, ingestion_date AS day, sum(view_count) AS views, count(*) AS listings,
           max(view_count) AS counter
    FROM entries WHERE view_count IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT coalesce(a.ingestion_date, b.ingestion_date) AS ingestion_date,
           coalesce(a.video_id, b.video_id) AS video_id,
           coalesce(a.views, 0) - coalesce(b.views, 0) AS change,
           CASE WHEN a.video_id = b.video_id
                THEN (a.counter - b.counter) * least(a.listings, b.listings) ELSE 0 END AS growth,
           CASE WHEN coalesce(a.video_id, b.video_id) IS NULL THEN 'unidentified'
                WHEN a.views IS NULL THEN 'left' WHEN b.views IS NULL THEN 'entered'
                ELSE 'listings' END AS cause
    FROM (FROM steps JOIN days ON day = ingestion_date) a
    FULL JOIN (FROM steps JOIN days ON day = previous) b
        ON a.ingestion_date = b.ingestion_date AND a.video_id IS NOT DISTINCT FROM b.video_id
)
SELECT ingestion_date, cause, count(video_id) AS videos, sum(amount)::BIGINT AS views_change
FROM (
    SELECT ingestion_date, video_id, cause, change - growth AS amount FROM compared
    UNION ALL SELECT ingestion_date, video_id, 'growth', growth FROM compared
)
WHERE amount <> 0 GROUP BY ALL
