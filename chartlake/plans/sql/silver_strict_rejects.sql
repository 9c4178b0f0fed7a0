SELECT DISTINCT entry_id, field_name, raw_value, ingestion_date, video_id
FROM (
    SELECT *, unnest(['viewCount', 'likeCount', 'commentCount', 'publishedAt']) AS field_name,
           unnest([raw_counters.viewCount, raw_counters.likeCount, raw_counters.commentCount,
                   raw_published_at]) AS raw_value,
           unnest([view_count IS NULL, like_count IS NULL, comment_count IS NULL,
                   publish_timestamp IS NULL]) AS is_untyped
    FROM entries
)
WHERE raw_value IS NOT NULL AND is_untyped
