WITH delays AS (
    SELECT category_name, (epoch_us(run_ts) - epoch_us(publish_timestamp)) / 3600e6 AS hours
    FROM named_entries WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY run_ts, entry_id) = 1
)
SELECT category_name, count(*) FILTER (hours < 0) AS premieres,
       count(*) FILTER (hours >= 0) AS videos,
       count(*) FILTER (hours BETWEEN 0 AND 24) AS within_day,
       quantile_cont(hours, 0.5) FILTER (hours >= 0) AS median_hours,
       quantile_cont(hours, 0.9) FILTER (hours >= 0) AS p90_hours
FROM delays WHERE hours IS NOT NULL
GROUP BY category_name
