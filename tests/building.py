"""Build small input tables for tests. All titles, ids and malformed documents are synthetic."""

import datetime as dt
import json
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.schemas import INPUT_TABLES


def day(day_of_month: int) -> dt.date:
    """Return the given date in March 2025."""
    return dt.date(2025, 3, day_of_month)


def at(day_of_month: int, hours: float = 5) -> dt.datetime:
    """Return the UTC timestamp ``hours`` after midnight on the given day in March 2025."""
    return dt.datetime(2025, 3, day_of_month, tzinfo=dt.UTC) + dt.timedelta(hours=hours)


def item(
    video_id: str | None, views="100", likes="10", comments="1", **snippet
) -> dict:
    """Build a raw item in the API response format."""
    defaults = {
        "title": f"Title {video_id}",
        "channelTitle": "Studio",
        "categoryId": "1",
    }
    return {
        "id": video_id,
        "snippet": {"channelId": "c1", "publishedAt": "2025-02-28T10:00:00Z"}
        | defaults
        | snippet,
        "statistics": {
            "viewCount": views,
            "likeCount": likes,
            "commentCount": comments,
        },
    }


def bronze_item(entry_id: int, run_ts: dt.datetime, raw_item: dict, **columns) -> dict:
    """Build a ``bronze_items`` row."""
    return {
        "entry_id": entry_id,
        "chart_id": 1,
        "region_code": "PL",
        "ingestion_date": run_ts.date(),
        "run_ts": run_ts,
        "landed_at": run_ts,
        "item_no": 1,
        "content_details": raw_item.get("contentDetails"),
        **raw_item,
        **columns,
    }


def bronze_file(file_id: int, path: str, content: str | list, **columns) -> dict:
    """Build a ``bronze_files`` row."""
    is_text = isinstance(content, str)
    text = content if is_text else json.dumps(content, indent=2, ensure_ascii=False)
    defaults = {"chart_id": 1, "region_code": "PL", "landed_at": at(1)}
    return {
        "file_id": file_id,
        "file_path": path,
        "content": text,
        **defaults,
        **columns,
    }


def snapshot_path(day_of_month: int, suffix: str = "050000") -> str:
    """Return the snapshot file path for the given day in March 2025."""
    return f"{day(day_of_month)}/trending_videos_{suffix}.json"


def run(
    run_id: int, run_ts: dt.datetime, chart_id: int = 1, region_code: str = "PL"
) -> dict:
    """Build an ``ingest_runs`` row."""
    chart = {"chart_id": chart_id, "region_code": region_code}
    return {"run_id": run_id, "run_ts": run_ts, "page_size": 50, **chart}


def page(
    run_id: int,
    page_no: int,
    items: list | None,
    next_page_token: str | None = None,
    **columns,
) -> dict:
    """Build an ``api_pages`` row."""
    fields = {"items": items, "nextPageToken": next_page_token}
    body = json.dumps(
        {name: value for name, value in fields.items() if value is not None}
    )
    defaults = {"logged_at": at(1), "http_status": 200, "body": body}
    return {"run_id": run_id, "page_no": page_no, **defaults, **columns}


def category_file(region_code: str, *categories: tuple[str, str | None]) -> dict:
    """Build a ``category_files`` row."""
    items = [
        {"id": id_, "snippet": {"title": title} if title else {}}
        for id_, title in categories
    ]
    file_name = f"{region_code}_category_id.json"
    content = json.dumps({"items": items}, indent=2)
    return {"region_code": region_code, "file_name": file_name, "content": content}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each input table, writing an empty file for omitted tables."""
    for name, ddl in INPUT_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)
