WITH marked AS (
    SELECT *, run_ts > lag(run_ts) OVER (PARTITION BY region_code, video_id ORDER BY run_ts)
               + INTERVAL 36 HOUR AS follows_a_pause
    FROM entries WHERE video_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_a_pause) OVER (
               PARTITION BY region_code, video_id ORDER BY run_ts) AS session
    FROM marked
)
SELECT region_code, video_id, min(run_ts) AS first_seen, max(run_ts) AS last_seen,
       count(*) AS sightings, min(item_no) AS best_place
FROM numbered GROUP BY region_code, video_id, session
