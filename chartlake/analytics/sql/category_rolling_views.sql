WITH grid AS (
    SELECT category_name, unnest((SELECT list(ingestion_date) FROM calendar)) AS ingestion_date
    FROM (SELECT DISTINCT category_name FROM daily_categories WHERE category_name IS NOT NULL)
)
SELECT category_name, ingestion_date AS calendar_date, coalesce(total_views, 0) AS total_views,
       coalesce(sum(total_views) OVER (series ROWS 6 PRECEDING), 0)::BIGINT AS views_7d,
       coalesce(sum(total_views) OVER (series ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0)::BIGINT
           AS previous_7d,
       views_7d / nullif(previous_7d, 0) AS growth_ratio
FROM grid LEFT JOIN daily_categories USING (category_name, ingestion_date)
WINDOW series AS (PARTITION BY category_name ORDER BY ingestion_date)
