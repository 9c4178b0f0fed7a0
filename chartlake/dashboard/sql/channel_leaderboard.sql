SELECT (row_number() OVER (ORDER BY total_views DESC, channel_title))::INT AS place, *
FROM channels QUALIFY place <= 10
