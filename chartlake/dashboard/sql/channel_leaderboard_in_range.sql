SELECT row_number() OVER (ORDER BY total_views DESC, channel_title)::INT AS place, *
FROM (
    SELECT channel_title, count(video_id) AS total_videos, sum(view_count)::BIGINT AS total_views,
           sum(like_count)::BIGINT AS total_likes
    FROM named_entries
    WHERE category_name IS NOT NULL AND ingestion_date >= (FROM newest) - 7
    GROUP BY ALL
)
QUALIFY place <= 10
