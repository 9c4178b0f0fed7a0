SELECT category_id, category_name, count(DISTINCT region_code) AS regions, count(*) AS row_count,
       coalesce(sum(view_count), 0)::BIGINT AS total_views,
       count(*) OVER (PARTITION BY category_id) AS names_of_id,
       count(*) OVER (PARTITION BY category_name) AS ids_of_name
FROM named_entries WHERE category_name IS NOT NULL GROUP BY category_id, category_name
QUALIFY names_of_id > 1 OR ids_of_name > 1
