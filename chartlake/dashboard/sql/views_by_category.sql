SELECT category_name, total_views FROM daily_categories
WHERE category_name IS NOT NULL AND ingestion_date = (FROM newest) - 1
