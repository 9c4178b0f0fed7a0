WITH ranked AS (
    SELECT ingestion_date, category_name, views AS total_views,
           views / nullif(sum(views) OVER (PARTITION BY ingestion_date), 0) AS view_share,
           (rank() OVER (PARTITION BY ingestion_date ORDER BY views DESC))::INT AS view_rank
    FROM (SELECT *, coalesce(total_views, 0) AS views FROM daily_categories)
)
SELECT today.*, yesterday.view_rank - today.view_rank AS rank_gain
FROM ranked AS today
LEFT JOIN ranked AS yesterday ON yesterday.ingestion_date = today.ingestion_date - 1
    AND yesterday.category_name IS NOT DISTINCT FROM today.category_name
