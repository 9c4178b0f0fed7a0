WITH both_histories AS (
    SELECT *, 'due' AS side FROM named_entries
    UNION ALL
    SELECT *, 'stored' FROM named_entries WHERE landed_at::DATE <= ingestion_date
),
gold_rows AS (
    SELECT side, 'daily_category_performance' AS gold_table, ingestion_date,
           category_name AS subject,
           to_json([sum(view_count), sum(like_count), sum(comment_count), count(video_id)]) AS figures
    FROM both_histories GROUP BY side, ingestion_date, category_name
    UNION ALL
    SELECT side, 'channel_performance', NULL, channel_title,
           to_json([count(video_id), sum(view_count), sum(like_count)])
    FROM both_histories GROUP BY side, channel_title
    UNION ALL
    SELECT side, 'daily_most_liked_video', ingestion_date, NULL,
           json_array(video_id, video_title, channel_title, category_name, view_count, like_count)
    FROM both_histories
    QUALIFY row_number() OVER (
        PARTITION BY side, ingestion_date ORDER BY like_count DESC, video_id, entry_id) = 1
),
pairs AS (
    SELECT gold_table, ingestion_date, subject,
           max(figures::VARCHAR) FILTER (side = 'stored') AS kept,
           max(figures::VARCHAR) FILTER (side = 'due') AS due
    FROM gold_rows GROUP BY ALL
)
SELECT gold_table, ingestion_date,
       count(*) FILTER (kept = due) AS current_rows, count(*) FILTER (kept <> due) AS stale_rows,
       count(*) FILTER (kept IS NULL) AS missing_rows, count(*) FILTER (due IS NULL) AS surplus_rows
FROM pairs GROUP BY ALL
