WITH revised AS (
    SELECT category_id, category_name FROM categories WHERE category_name IS NOT NULL
    GROUP BY category_id, category_name
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, category_name) = 1
),
relabelled AS (
    SELECT ingestion_date, revised.category_name, video_id, view_count,
           revised.category_name IS DISTINCT FROM named_entries.category_name AS is_relabelled,
           row_number() OVER (
               PARTITION BY ingestion_date ORDER BY like_count DESC, video_id, entry_id) AS place
    FROM named_entries LEFT JOIN revised USING (category_id)
)
SELECT ingestion_date, category_name, count(video_id) AS video_count,
       sum(view_count)::BIGINT AS total_views, count(*) FILTER (is_relabelled) AS relabelled_rows,
       min(place) = 1 AS has_most_liked
FROM relabelled GROUP BY ALL
