WITH last_two AS (SELECT DISTINCT ingestion_date FROM files ORDER BY 1 DESC LIMIT 2)
SELECT ingestion_date, category_name, count(*) AS row_count, sum(view_count)::BIGINT AS total_views
FROM file_entries
WHERE landed_at::DATE <= ingestion_date OR ingestion_date = (SELECT min(ingestion_date) FROM last_two)
GROUP BY ALL
