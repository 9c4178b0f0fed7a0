WITH run_items AS (
    SELECT chart_id, run_ts::DATE AS ingestion_date, strftime(run_ts, '%H%M%S') AS run_label,
           item_no, item
    FROM landed_items
),
older_files AS (
    SELECT * FROM (
        SELECT file_id, chart_id, ingestion_date, status,
               regexp_extract(file_path, '/trending_videos_([^/]*)\.json$', 1) AS run_label
        FROM files WHERE status <> 'stray'
    )
    ANTI JOIN run_items USING (chart_id, ingestion_date, run_label)
),
items AS (
    SELECT *, item ->> '$.id' AS video_id,
           TRY_CAST(regexp_extract(item ->> '$.statistics.viewCount', '^\s*([+-]?\d+)\s*$', 1)
                    AS BIGINT) AS view_count
    FROM (
        FROM run_items
        UNION ALL
        SELECT chart_id, ingestion_date, run_label, item_no, item
        FROM older_files JOIN file_items USING (file_id, chart_id, ingestion_date)
    )
),
judged AS (
    SELECT *, video_id IS NOT NULL
              AND run_label = max(run_label) OVER (PARTITION BY chart_id, ingestion_date)
              AND item_no = min(item_no) OVER (
                  PARTITION BY chart_id, ingestion_date, run_label, video_id) AS is_loaded
    FROM items
)
SELECT chart_id, ingestion_date, run_label, count(*) AS item_count,
       count(*) FILTER (is_loaded) AS silver_rows,
       coalesce(sum(view_count) FILTER (is_loaded), 0)::BIGINT AS total_views
FROM judged GROUP BY ALL
UNION ALL
SELECT chart_id, ingestion_date, run_label, CASE WHEN status = 'empty' THEN 0 END, 0, 0
FROM older_files WHERE status <> 'ok'
