SELECT region_code, category_id, count(*) AS row_count, count(DISTINCT video_id) AS videos,
       coalesce(sum(view_count), 0)::BIGINT AS total_views, min(ingestion_date) AS first_date,
       coalesce(category_id IN (SELECT category_id FROM categories), false) AS listed_elsewhere
FROM entries ANTI JOIN categories USING (region_code, category_id)
WHERE category_id IS NOT NULL
GROUP BY region_code, category_id
