WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag, category_name) AS in_category
    FROM video_tags JOIN videos USING (video_id)
)
SELECT tag, count(*) AS videos, count(DISTINCT channel_id) AS channels,
       coalesce(sum(view_count), 0)::BIGINT AS total_views,
       any_value(category_name ORDER BY in_category DESC, category_name) AS top_category
FROM uses GROUP BY tag
