SELECT ingestion_date, category_name,
       (row_number() OVER (
           PARTITION BY ingestion_date, category_name ORDER BY max(like_count) DESC, video_id
       ))::INT AS place,
       video_id, max(like_count) AS like_count
FROM named_entries WHERE video_id IS NOT NULL AND like_count IS NOT NULL
GROUP BY ingestion_date, category_name, video_id
QUALIFY place <= 3
