SELECT channel_title, count(video_id) AS total_videos, sum(view_count)::BIGINT AS total_views,
       sum(like_count)::BIGINT AS total_likes, max(run_ts) AS last_seen
FROM entries GROUP BY ALL
