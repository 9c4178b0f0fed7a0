SELECT channel_title, count(video_id) AS total_videos, sum(view_count)::BIGINT AS total_views,
       sum(like_count)::BIGINT AS total_likes,
       CASE WHEN bool_and(is_old) THEN 'unchanged' WHEN bool_or(is_old) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM (SELECT *, landed_at::DATE < (FROM newest) - 3 AS is_old FROM entries)
GROUP BY channel_title
