WITH levels AS (
    SELECT video_id, ingestion_date, max(view_count) AS level
    FROM entries WHERE view_count IS NOT NULL GROUP BY ALL
),
gains AS (
    SELECT video_id, today.ingestion_date, today.level - yesterday.level AS view_gain
    FROM levels AS today JOIN levels AS yesterday USING (video_id)
    WHERE yesterday.ingestion_date = today.ingestion_date - 1
)
SELECT video_id, today.ingestion_date, today.view_gain, avg(earlier.view_gain) AS baseline_gain,
       count(*)::INT AS baseline_days
FROM gains AS today JOIN gains AS earlier USING (video_id)
WHERE today.ingestion_date - earlier.ingestion_date BETWEEN 1 AND 3
GROUP BY 1, 2, 3
HAVING baseline_gain > 0 AND today.view_gain::HUGEINT * count(*) > 3 * sum(earlier.view_gain)
