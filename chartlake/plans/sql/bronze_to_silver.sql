SELECT chart_id, region_code, category_id, video_id, item ->> '$.snippet.title' AS video_title,
       CASE
           WHEN NOT regexp_matches(published_at, '^\d{4}-\d\d-\d\d') THEN NULL
           WHEN regexp_matches(published_at, 'T.*[Z+-]')
               THEN make_timestamp(epoch_us(TRY_CAST(published_at AS TIMESTAMPTZ)))
           ELSE TRY_CAST(published_at AS TIMESTAMP)
       END AS publish_timestamp,
       channel_title,
       CASE WHEN json_type(item, '$.snippet.tags') = 'ARRAY'
           THEN coalesce(array_to_string(item ->> '$.snippet.tags[*]', '|'), '')
       END AS tag_list,
       view_count, like_count, comment_count, category_name, ingestion_date
FROM (SELECT *, item ->> '$.snippet.publishedAt' AS published_at FROM file_entries)
WHERE ingestion_date = (SELECT max(ingestion_date) FROM files)
