SELECT channel_title, count(video_id) AS total_videos, sum(view_count)::BIGINT AS total_views,
       sum(like_count)::BIGINT AS total_likes
FROM (
    SELECT channel_title, video_id, view_count, like_count
    FROM entries ANTI JOIN files USING (ingestion_date)
    UNION ALL
    SELECT channel_title, video_id, view_count, like_count FROM file_entries
)
GROUP BY ALL
