SELECT chart_id, strftime(run_ts, '%Y-%m-%d') AS folder, strftime(run_ts, '%H%M%S') AS run_label,
       item_no, item ->> '$.id' AS video_id, item ->> '$.snippet.title' AS video_title, is_complete
FROM landed_items
