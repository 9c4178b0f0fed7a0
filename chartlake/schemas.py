"""Explicit schemas for the JSON documents, input tables and lake tables.

Schema inference is avoided because it reads the data twice and drops a column on days when no item
contains it.
"""

_SNIPPET = """struct<
    publishedAt: string, channelId: string, title: string, description: string,
    channelTitle: string, tags: array<string>, categoryId: string
>"""
_STATISTICS = "struct<viewCount: string, likeCount: string, commentCount: string>"
_CONTENT_DETAILS = "struct<duration: string, definition: string, caption: string>"

# JSON document schemas. The parser skips undeclared fields, such as the long descriptions, and
# returns the raw JSON text of any element declared as a string.
ITEM_JSON = f"""struct<
    id: string,
    snippet: struct<
        publishedAt: string, channelId: string, title: string, channelTitle: string,
        tags: array<string>, categoryId: string
    >,
    statistics: {_STATISTICS},
    contentDetails: struct<duration: string>
>"""
PAGE_JSON = "struct<items: array<string>, nextPageToken: string>"
CATEGORY_LIST_JSON = "struct<items: array<string>>"
CATEGORY_JSON = "struct<id: string, snippet: struct<title: string>>"

INPUT_TABLES = {
    "bronze_items": f"""
        entry_id bigint, chart_id bigint, region_code string, ingestion_date date,
        run_ts timestamp, landed_at timestamp, item_no int, id string,
        snippet {_SNIPPET}, statistics {_STATISTICS}, content_details {_CONTENT_DETAILS}
    """,
    "bronze_files": """
        file_id bigint, chart_id bigint, region_code string, file_path string,
        landed_at timestamp, content string
    """,
    "ingest_runs": """
        run_id bigint, chart_id bigint, region_code string, run_ts timestamp, page_size int
    """,
    "api_pages": "run_id bigint, page_no int, logged_at timestamp, http_status int, body string",
    "category_files": "region_code string, file_name string, content string",
}

BRONZE = """
    chart_id bigint, region_code string, run_label string, is_complete boolean,
    landed_at timestamp, item_no int, item string, content string, ingestion_date date
"""
SILVER = """
    entry_id bigint, chart_id bigint, region_code string, run_ts timestamp, landed_at timestamp,
    item_no int, category_id string, video_id string, video_title string,
    publish_timestamp timestamp, channel_id string, channel_title string, tags array<string>,
    duration string, view_count bigint, like_count bigint, comment_count bigint,
    category_name string, processed_timestamp timestamp, ingestion_date date
"""
QUARANTINED_FILES = (
    f"{INPUT_TABLES['bronze_files']}, reason string, ingestion_date date"
)
QUARANTINED_ITEMS = f"""
    {INPUT_TABLES['bronze_items']}, malformed array<struct<field_name: string, raw_value: string>>
"""
DAILY_CATEGORY_PERFORMANCE = """
    ingestion_date date, category_name string, total_views bigint, total_likes bigint,
    total_comments bigint, video_count bigint
"""
CHANNEL_PERFORMANCE = """
    channel_title string, total_videos bigint, total_views bigint, total_likes bigint
"""
DAILY_MOST_LIKED_VIDEO = """
    ingestion_date date, video_id string, video_title string, channel_title string,
    category_name string, view_count bigint, like_count bigint
"""
VIDEO_TITLE_HISTORY = """
    video_id string, version_no int, video_title string, category_id string,
    valid_from timestamp, valid_to timestamp, is_current boolean
"""
