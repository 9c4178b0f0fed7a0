SELECT video_id, video_title, channel_title, view_count, like_count, first_seen, run_ts AS last_seen
FROM videos
JOIN (SELECT video_id, min(run_ts) AS first_seen FROM entries GROUP BY ALL) USING (video_id)
