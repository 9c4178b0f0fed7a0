SELECT strftime(ingestion_date, '%B %d, %Y') AS date_label, video_id, video_title, channel_title,
       format('{:,}', like_count) AS likes_label,
       'https://video.example/watch?v=' || video_id AS watch_link
FROM most_liked WHERE ingestion_date = (FROM newest)
