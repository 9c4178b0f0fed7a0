WITH recent AS (
    SELECT * FROM daily_categories
    WHERE category_name IS NOT NULL AND ingestion_date >= (FROM newest) - 7
),
today AS (SELECT * FROM recent WHERE ingestion_date = (FROM newest))
SELECT 'kpi' AS panel, (FROM newest) AS ingestion_date,
       unnest(['total_views', 'total_likes', 'trending_videos']) AS subject,
       coalesce(unnest([sum(total_views), sum(total_likes), sum(video_count)]), 0)::BIGINT AS amount
FROM today
UNION ALL
SELECT 'bar', ingestion_date, category_name, coalesce(total_views, 0) FROM today
UNION ALL
SELECT 'line', ingestion_date, category_name, coalesce(total_views, 0)
FROM (
    SELECT DISTINCT ingestion_date,
           unnest((SELECT list(DISTINCT category_name) FROM recent)) AS category_name
    FROM recent
)
LEFT JOIN recent USING (ingestion_date, category_name)
UNION ALL
SELECT 'card', ingestion_date, video_id, like_count FROM most_liked WHERE ingestion_date = (FROM newest)
UNION ALL
(SELECT 'leaderboard', NULL, channel_title, total_views
 FROM channels ORDER BY total_views DESC, channel_title LIMIT 10)
