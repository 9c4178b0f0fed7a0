SELECT category_name, count(*) AS videos, count(like_count) AS rated_videos,
       sum(like_count) / sum(view_count) FILTER (like_count IS NOT NULL) AS pooled_like_rate,
       median(like_count / view_count) AS median_like_rate,
       sum(comment_count) / sum(view_count) FILTER (comment_count IS NOT NULL) AS pooled_comment_rate
FROM videos WHERE view_count > 0
GROUP BY category_name
