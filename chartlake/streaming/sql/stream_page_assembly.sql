SELECT run_id, stop_reason = 'complete' AS is_complete, pages_kept, len(items) AS items_kept,
       items[-1] ->> '$.id' AS last_video_id
FROM run_ends WHERE stop_reason <> 'missing_page'
