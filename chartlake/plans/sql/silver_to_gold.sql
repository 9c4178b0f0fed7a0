SELECT 'daily_category_performance' AS gold_table, category_name AS subject, ingestion_date,
       video_count, total_views AS views, total_likes AS likes, total_comments AS comments
FROM daily_categories WHERE ingestion_date = (FROM newest)
UNION ALL
SELECT 'channel_performance', channel_title, NULL, total_videos, total_views, total_likes, NULL
FROM channels
UNION ALL
SELECT 'daily_most_liked_video', video_id, ingestion_date, NULL, view_count, like_count, NULL
FROM most_liked WHERE ingestion_date = (FROM newest)
