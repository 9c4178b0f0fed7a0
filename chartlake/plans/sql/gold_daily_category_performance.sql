SELECT ingestion_date, category_name, total_views, total_likes, total_comments, video_count
FROM daily_categories
