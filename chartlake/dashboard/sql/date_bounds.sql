SELECT min(ingestion_date) AS min_date, max(ingestion_date) AS max_date,
       max_date - 7 AS default_start, greatest(default_start, min_date) AS window_start,
       count(DISTINCT ingestion_date) FILTER (ingestion_date >= (FROM newest) - 7) AS window_dates
FROM bronze_items
HAVING count(*) > 0
