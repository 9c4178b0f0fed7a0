SELECT ingestion_date, region_code, count(*) AS row_count,
       row_count - count(DISTINCT entry_id) AS repeated_rows,
       row_count - count(video_id) AS no_id,
       row_count - count(view_count) AS no_views,
       row_count - count(like_count) AS no_likes,
       row_count - count(comment_count) AS no_comments,
       row_count - count(category_name) AS uncategorised,
       count(*) FILTER (landed_at::DATE > ingestion_date) AS late_rows
FROM named_entries GROUP BY ingestion_date, region_code
