SELECT ingestion_date,
       coalesce(max(total_views) FILTER (category_name = 'D.I.Y.'), 0) AS diy,
       coalesce(max(total_views) FILTER (category_name = 'Games'), 0) AS games,
       coalesce(max(total_views) FILTER (category_name = 'Shows & Stage'), 0) AS shows_stage,
       coalesce(max(total_views) FILTER (category_name = 'Sketches'), 0) AS sketches,
       coalesce(max(total_views) FILTER (category_name = 'Songs'), 0) AS songs
FROM daily_categories
WHERE ingestion_date >= (FROM newest) - 7
  AND category_name IN ('D.I.Y.', 'Games', 'Shows & Stage', 'Sketches', 'Songs')
GROUP BY ingestion_date
