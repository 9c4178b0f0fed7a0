SELECT ingestion_date, category_name,
       CASE WHEN NOT bool_and(is_late) THEN count(video_id) FILTER (NOT is_late) END AS videos_before,
       count(video_id) AS videos_after,
       (sum(view_count) FILTER (NOT is_late))::BIGINT AS views_before,
       sum(view_count)::BIGINT AS views_after,
       bool_or(bool_or(is_late)) OVER (PARTITION BY ingestion_date) AS refreshed
FROM (SELECT *, landed_at::DATE > ingestion_date AS is_late FROM named_entries)
GROUP BY ingestion_date, category_name
