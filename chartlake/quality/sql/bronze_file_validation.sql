SELECT file_id, status,
       CASE WHEN status IN ('ok', 'empty') THEN count(item) END AS item_count,
       item_count - count(video_id) AS missing_ids,
       item_count - missing_ids - count(DISTINCT video_id) AS repeated_ids
FROM files LEFT JOIN file_entries USING (file_id)
GROUP BY file_id, status
