SELECT publish_weekday, publish_hour, count(video_id) AS videos,
       median(view_count::DOUBLE) AS median_views
FROM (
    SELECT (cell // 24 + 1)::INT AS publish_weekday, (cell % 24)::INT AS publish_hour
    FROM range(168) AS cells (cell)
)
LEFT JOIN videos ON publish_weekday = isodow(publish_timestamp)
    AND publish_hour = hour(publish_timestamp)
GROUP BY ALL
