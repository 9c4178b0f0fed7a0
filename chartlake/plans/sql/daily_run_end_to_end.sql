SELECT run_ts::DATE AS ingestion_date, category_name,
       sum(TRY_CAST(regexp_extract(item ->> '$.statistics.viewCount', '^\s*([+-]?\d+)\s*$', 1)
                    AS BIGINT))::BIGINT AS total_views,
       sum(TRY_CAST(regexp_extract(item ->> '$.statistics.likeCount', '^\s*([+-]?\d+)\s*$', 1)
                    AS BIGINT))::BIGINT AS total_likes,
       sum(TRY_CAST(regexp_extract(item ->> '$.statistics.commentCount', '^\s*([+-]?\d+)\s*$', 1)
                    AS BIGINT))::BIGINT AS total_comments,
       count(item ->> '$.id') AS video_count
FROM (SELECT *, item ->> '$.snippet.categoryId' AS category_id FROM landed_items)
LEFT JOIN categories USING (region_code, category_id)
GROUP BY ALL
