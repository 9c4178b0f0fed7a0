-- Typed views of the input tables, placed in front of every query's statement.
-- Timestamps are UTC without a zone.
WITH
categories AS (
    SELECT region_code, category ->> '$.id' AS category_id,
           category ->> '$.snippet.title' AS category_name
    FROM (
        SELECT region_code, unnest(json_extract(TRY_CAST(content AS JSON), '$.items[*]')) AS category
        FROM category_files
    )
),
entries AS (
    SELECT entry_id, chart_id, region_code, ingestion_date, item_no,
           make_timestamp(epoch_us(run_ts)) AS run_ts,
           make_timestamp(epoch_us(landed_at)) AS landed_at,
           id AS video_id, snippet.title AS video_title, snippet.tags AS tags,
           snippet.channelId AS channel_id, snippet.channelTitle AS channel_title,
           snippet.categoryId AS category_id, content_details.duration AS duration,
           list_distinct([nullif(lower(trim(tag, ' ')), '') FOR tag IN snippet.tags]) AS tag_set,
           CASE
               WHEN regexp_full_match(snippet.publishedAt,
                       '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                   THEN make_timestamp(epoch_us(TRY_CAST(snippet.publishedAt AS TIMESTAMPTZ)))
               WHEN regexp_full_match(snippet.publishedAt,
                       '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
                   THEN TRY_CAST(snippet.publishedAt AS TIMESTAMP)
           END AS publish_timestamp,
           TRY_CAST(regexp_extract(statistics.viewCount, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)
               AS view_count,
           TRY_CAST(regexp_extract(statistics.likeCount, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)
               AS like_count,
           TRY_CAST(regexp_extract(statistics.commentCount, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)
               AS comment_count,
           snippet.publishedAt AS raw_published_at, statistics AS raw_counters
    FROM bronze_items
),
named_entries AS (
    SELECT * FROM entries LEFT JOIN categories USING (region_code, category_id)
),
newest AS (
    SELECT max(ingestion_date) FROM bronze_items
),
calendar AS (
    SELECT unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))::DATE
               AS ingestion_date
    FROM bronze_items
),
videos AS (
    SELECT * FROM named_entries WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY run_ts DESC, entry_id DESC) = 1
),
video_tags AS (
    SELECT video_id, unnest(tag_set) AS tag FROM videos
),
tag_links AS (
    SELECT a.tag, b.tag AS other, count(*) AS weight
    FROM video_tags a JOIN video_tags b ON a.video_id = b.video_id AND a.tag <> b.tag
    GROUP BY ALL
),
final_charts AS (
    SELECT * FROM (
        SELECT * FROM entries QUALIFY run_ts = max(run_ts) OVER (PARTITION BY chart_id, ingestion_date)
    )
    WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY chart_id, ingestion_date, video_id ORDER BY item_no, entry_id) = 1
),
daily_categories AS (
    SELECT ingestion_date, category_name, sum(view_count)::BIGINT AS total_views,
           sum(like_count)::BIGINT AS total_likes, sum(comment_count)::BIGINT AS total_comments,
           count(video_id) AS video_count
    FROM named_entries GROUP BY ALL
),
channels AS (
    SELECT channel_title, count(video_id) AS total_videos, sum(view_count)::BIGINT AS total_views,
           sum(like_count)::BIGINT AS total_likes
    FROM entries GROUP BY ALL
),
most_liked AS (
    SELECT ingestion_date, video_id, video_title, channel_title, category_name, view_count, like_count
    FROM named_entries
    QUALIFY row_number() OVER (
        PARTITION BY ingestion_date ORDER BY like_count DESC, video_id, entry_id) = 1
),
files AS (
    SELECT *,
           CASE
               WHEN ingestion_date IS NULL THEN 'stray'
               WHEN regexp_full_match(content, '[ \t\r\n]*') THEN 'blank'
               WHEN document IS NULL THEN 'corrupt'
               WHEN json_type(document) <> 'ARRAY' THEN 'wrong_shape'
               WHEN json_array_length(document) = 0 THEN 'empty'
               WHEN list_distinct(json_type(document, '$[*]')) <> ['OBJECT'] THEN 'wrong_shape'
               ELSE 'ok'
           END AS status
    FROM (
        SELECT *, TRY_CAST(content AS JSON) AS document,
               TRY_CAST(regexp_extract(file_path, '^(\d{4}-\d\d-\d\d)/trending_videos_[^/]*\.json$', 1)
                        AS DATE) AS ingestion_date
        FROM bronze_files
    )
),
file_items AS (
    SELECT file_id, chart_id, region_code, ingestion_date,
           make_timestamp(epoch_us(landed_at)) AS landed_at,
           unnest(json_extract(document, '$[*]')) AS item,
           generate_subscripts(json_extract(document, '$[*]'), 1)::INT AS item_no
    FROM files WHERE status = 'ok'
),
file_entries AS (
    SELECT * FROM (
        SELECT *, item ->> '$.id' AS video_id, item ->> '$.snippet.categoryId' AS category_id,
               item ->> '$.snippet.channelTitle' AS channel_title,
               TRY_CAST(regexp_extract(item ->> '$.statistics.viewCount', '^\s*([+-]?\d+)\s*$', 1)
                        AS BIGINT) AS view_count,
               TRY_CAST(regexp_extract(item ->> '$.statistics.likeCount', '^\s*([+-]?\d+)\s*$', 1)
                        AS BIGINT) AS like_count,
               TRY_CAST(regexp_extract(item ->> '$.statistics.commentCount', '^\s*([+-]?\d+)\s*$', 1)
                        AS BIGINT) AS comment_count
        FROM file_items
    )
    LEFT JOIN categories USING (region_code, category_id)
),
logged_pages AS (
    SELECT run_id, page_no, make_timestamp(epoch_us(logged_at)) AS logged_at,
           json_extract(document, '$.items[*]') AS items,
           CASE
               WHEN http_status IS NULL THEN 'no_response'
               WHEN http_status >= 400 THEN 'http_error'
               WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
               WHEN (document ->> '$.nextPageToken') <> '' THEN 'continues'
               ELSE 'complete'
           END AS outcome
    FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS document FROM api_pages)
),
reached_pages AS (
    SELECT * FROM logged_pages
    QUALIFY page_no = count(*) FILTER (outcome = 'continues') OVER (
        PARTITION BY run_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
run_ends AS (
    SELECT run_id, count(*) FILTER (is_good) AS pages_kept,
           coalesce(flatten(list(items ORDER BY page_no) FILTER (is_good)), []) AS items,
           replace(arg_max(outcome, page_no), 'continues', 'missing_page') AS stop_reason
    FROM (SELECT *, outcome IN ('continues', 'complete') AS is_good FROM reached_pages)
    GROUP BY run_id
),
landed_items AS (
    SELECT chart_id, region_code, make_timestamp(epoch_us(run_ts)) AS run_ts,
           stop_reason = 'complete' AS is_complete,
           unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
    FROM (
        SELECT * FROM ingest_runs JOIN run_ends USING (run_id) WHERE len(items) > 0
        QUALIFY run_id = max(run_id) OVER (PARTITION BY chart_id, epoch_us(run_ts) // 1000000)
    )
)
