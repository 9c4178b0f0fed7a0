SELECT entry_id, category_id, video_id, video_title, publish_timestamp, channel_title,
       CASE WHEN tags IS NOT NULL THEN coalesce(array_to_string(tags, '|'), '') END AS tag_list,
       view_count, like_count, comment_count, category_name, ingestion_date
FROM named_entries
