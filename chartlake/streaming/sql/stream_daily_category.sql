SELECT ingestion_date, category_name, sum(view_count)::BIGINT AS total_views,
       sum(like_count)::BIGINT AS total_likes, sum(comment_count)::BIGINT AS total_comments,
       count(video_id) AS video_count
FROM (SELECT DISTINCT ON (entry_id) * FROM named_entries)
GROUP BY ALL
