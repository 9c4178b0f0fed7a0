SELECT ingestion_date, region_code, video_id, video_title, channel_title, view_count, like_count
FROM entries
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, region_code ORDER BY like_count DESC, video_id, entry_id) = 1
