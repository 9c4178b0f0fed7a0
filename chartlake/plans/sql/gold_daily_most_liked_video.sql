SELECT ingestion_date, video_id, video_title, channel_title, category_name, view_count, like_count
FROM most_liked
