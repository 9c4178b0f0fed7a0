WITH observations AS (
    SELECT * FROM entries WHERE video_id IS NOT NULL AND video_title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, run_ts ORDER BY entry_id DESC) = 1
),
changes AS (
    SELECT * FROM observations
    WINDOW history AS (PARTITION BY video_id ORDER BY run_ts)
    QUALIFY video_title IS DISTINCT FROM lag(video_title) OVER history
         OR category_id IS DISTINCT FROM lag(category_id) OVER history
)
SELECT video_id, (row_number() OVER history)::INT AS version_no, video_title, category_id,
       run_ts AS valid_from, lead(run_ts) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY video_id ORDER BY run_ts)
