SELECT ingestion_date, chart_id, category_name, count(*) AS row_count,
       sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes
FROM file_entries GROUP BY ALL
