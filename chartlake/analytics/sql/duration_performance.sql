WITH timed AS (
    SELECT category_name, view_count,
           CASE WHEN regexp_full_match(duration, 'P(\d{1,9}D)?(T(\d{1,9}H)?(\d{1,9}M)?(\d{1,9}S)?)?')
                 AND duration[-1] NOT IN ('P', 'T')
               THEN 86400 * ('0' || regexp_extract(duration, '(\d{1,9})D', 1))::BIGINT
                   + 3600 * ('0' || regexp_extract(duration, '(\d{1,9})H', 1))::BIGINT
                   + 60 * ('0' || regexp_extract(duration, '(\d{1,9})M', 1))::BIGINT
                   + ('0' || regexp_extract(duration, '(\d{1,9})S', 1))::BIGINT
           END AS seconds
    FROM videos
)
SELECT category_name,
       CASE WHEN seconds IS NULL THEN 'unknown' WHEN seconds = 0 THEN 'live'
            WHEN seconds <= 60 THEN 'short' WHEN seconds <= 1200 THEN 'medium'
            ELSE 'long' END AS length_class,
       count(*) AS videos, sum(seconds)::BIGINT AS total_seconds, avg(view_count) AS mean_views
FROM timed GROUP BY 1, 2
