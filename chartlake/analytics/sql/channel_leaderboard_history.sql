WITH dates AS (
    SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date) AS day_no
    FROM entries GROUP BY ingestion_date
),
boards AS (
    SELECT dates.ingestion_date, day_no, channel_title, sum(view_count)::BIGINT AS total_views,
           (row_number() OVER (PARTITION BY day_no ORDER BY total_views DESC, channel_title))::INT
               AS place
    FROM dates JOIN entries ON entries.ingestion_date <= dates.ingestion_date
    WHERE view_count IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY place <= 10
)
SELECT today.ingestion_date, today.place, today.channel_title, today.total_views,
       previous.place AS previous_place
FROM boards AS today
LEFT JOIN boards AS previous ON previous.day_no = today.day_no - 1
    AND previous.channel_title IS NOT DISTINCT FROM today.channel_title
