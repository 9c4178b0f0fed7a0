SELECT video_id, milestone, run_ts AS reached_at, view_count
FROM (SELECT *, unnest([100000, 1000000, 10000000])::BIGINT AS milestone FROM entries)
WHERE video_id IS NOT NULL AND view_count >= milestone
QUALIFY row_number() OVER (PARTITION BY video_id, milestone ORDER BY run_ts, entry_id) = 1
