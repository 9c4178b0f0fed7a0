"""Assemble logged paginated API responses into runs.

A run keeps pages 0, 1, 2... through the first without a next page token, and stops before a missing
or failed page. Each response body is first reduced to a small summary. Summaries are evaluated in
blocks of consecutive page numbers, and run progress is computed from one row per block. This avoids
task skew from long runs or heavily duplicated pages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.aggregates import sum_or_zero
from chartlake.sources.documents import extract_json_elements, with_parsed_json
from chartlake.sources.snapshots import explode_items

CONTINUES = "continues"
COMPLETE = "complete"
MISSING_PAGE = "missing_page"
FAILED_OUTCOMES = ("no_response", "http_error", "bad_json")

_MIN_HTTP_ERROR_STATUS = 400


def summarise_pages(pages: DataFrame) -> DataFrame:
    """Reduce each logged response to its ``outcome``, ``item_count`` and ``last_video_id``.

    The outcome is ``no_response``, ``http_error`` or ``bad_json`` for a failed page, ``continues``
    for a page with a next page token, and ``complete`` for a final page.
    """
    outcome = (
        F.when(F.col("http_status").isNull(), "no_response")
        .when(F.col("http_status") >= _MIN_HTTP_ERROR_STATUS, "http_error")
        .when(F.col("document").isNull(), "bad_json")
        .when(F.col("document.nextPageToken") != "", CONTINUES)
        .otherwise(COMPLETE)
    )
    last_item = F.try_element_at("document.items", F.lit(-1))
    return with_parsed_json(pages, F.col("body"), schemas.PAGE_JSON).select(
        "run_id",
        "page_no",
        "logged_at",
        outcome.alias("outcome"),
        F.coalesce(F.array_size("document.items"), F.lit(0)).alias("item_count"),
        F.get_json_object(last_item, "$.id").alias("last_video_id"),
    )


def build_page_blocks(summaries: DataFrame, block_size: int = 1024) -> DataFrame:
    """Return one row per run and ``block`` of pages, evaluated assuming the run reaches the block.

    ``kept`` lists the pages that the run would keep from the block, and ``outcome`` is its status
    after those pages: ``continues`` only if it would proceed to the next block.
    """
    page = F.struct("page_no", "outcome", "item_count", "last_video_id")
    blocks = summaries.groupBy(
        "run_id", F.floor(F.col("page_no") / block_size).alias("block")
    ).agg(F.sort_array(F.collect_set(page)).alias("pages"))
    block_start = F.col("block") * block_size
    # Page numbers are distinct and sorted, so after a gap they no longer equal block_start + index.
    contiguous = F.filter(
        "pages", lambda page, index: page["page_no"] == block_start + index
    )
    stop_page = F.get(
        F.filter(contiguous, lambda page: page["outcome"] != CONTINUES), 0
    )
    stop_index = F.col("ending.page_no") - block_start
    kept_count = (
        F.when(F.col("ending").isNull(), F.col("unbroken"))
        .when(F.col("ending.outcome") == COMPLETE, stop_index + 1)
        .otherwise(stop_index)
    )
    default_outcome = F.when(F.col("unbroken") == block_size, CONTINUES).otherwise(
        MISSING_PAGE
    )
    return blocks.withColumns(
        {"unbroken": F.size(contiguous), "ending": stop_page}
    ).select(
        "run_id",
        "block",
        F.size("pages").alias("pages_logged"),
        F.slice("pages", 1, kept_count.cast("int")).alias("kept"),
        F.coalesce("ending.outcome", default_outcome).alias("outcome"),
    )


def compute_run_progress(blocks: DataFrame) -> DataFrame:
    """Return the page and item counts and ``stop_reason`` of each run with at least one page."""

    def when_reached(value: Column) -> Column:
        return F.when(F.col("is_reached"), value)

    pages_kept = sum_or_zero(when_reached(F.col("pages_kept")))
    stop_reason = F.max(when_reached(F.nullif("outcome", F.lit(CONTINUES))))
    non_empty_block = when_reached(F.when(F.col("items_kept") > 0, F.col("block")))
    return (
        _summarise_blocks(blocks)
        .groupBy("run_id")
        .agg(
            pages_kept.alias("pages_kept"),
            sum_or_zero(when_reached(F.col("items_kept"))).alias("items_kept"),
            (F.sum("pages_logged") - pages_kept).alias("pages_ignored"),
            F.coalesce(stop_reason, F.lit(MISSING_PAGE)).alias("stop_reason"),
            F.max_by("last_video_id", non_empty_block).alias("last_video_id"),
        )
    )


def get_contributing_blocks(blocks: DataFrame) -> DataFrame:
    """Return the blocks that add items to a run, with their first item's ``offset`` in the run."""
    run_window = Window.partitionBy("run_id")
    offset = F.sum("items_kept").over(run_window.orderBy("block")) - F.col("items_kept")
    is_complete = F.bool_or(F.col("outcome") == COMPLETE).over(run_window)
    return (
        _summarise_blocks(blocks)
        .filter("is_reached")
        .withColumns({"offset": offset, "is_complete": is_complete})
        .filter(F.col("items_kept") > 0)
        .select("run_id", "block", "offset", "is_complete")
    )


def explode_kept_pages(blocks: DataFrame, selected_blocks: DataFrame) -> DataFrame:
    """Explode the selected contributing blocks into one row per kept page, with its ``offset``."""
    offset_in_block = _array_sum(F.slice("kept.item_count", 1, F.col("index")))
    return (
        blocks.select("run_id", "block", "kept")
        .join(selected_blocks, ["run_id", "block"])
        .select("*", F.posexplode("kept.page_no").alias("index", "page_no"))
        .withColumn("offset", F.col("offset") + offset_in_block)
        .drop("block", "kept", "index")
    )


def extract_page_items(pages: DataFrame, selected_pages: DataFrame) -> DataFrame:
    """Return one row per item in the selected kept pages, with its JSON and position in the run.

    ``selected_pages`` provides a ``copies`` count per page, so only the few pages with duplicates
    are sorted for deduplication.
    """
    page_keys = ["run_id", "page_no"]
    is_unique = F.col("copies") == 1
    responses = pages.select(*page_keys, "logged_at", "body")
    deduped = responses.join(
        selected_pages.filter(~is_unique), page_keys
    ).dropDuplicates(page_keys)
    bodies = responses.join(selected_pages.filter(is_unique), page_keys).unionByName(
        deduped
    )
    items_json = extract_json_elements(F.col("body"), "items").alias("items")
    items = explode_items(
        bodies.select(*selected_pages.columns, "logged_at", items_json)
    )
    return items.withColumn("item_no", (F.col("offset") + F.col("item_no")).cast("int"))


def _summarise_blocks(blocks: DataFrame) -> DataFrame:
    """Compute totals per block. ``is_reached`` is true if all preceding blocks continue."""
    preceding_window = (
        Window.partitionBy("run_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    non_empty_pages = F.filter("kept", lambda page: page["item_count"] > 0)
    totals = blocks.select(
        "run_id",
        "block",
        "outcome",
        "pages_logged",
        F.size("kept").alias("pages_kept"),
        _array_sum(F.col("kept.item_count")).alias("items_kept"),
        F.try_element_at(non_empty_pages, F.lit(-1))["last_video_id"].alias(
            "last_video_id"
        ),
    )
    continuing_block_count = F.count_if(F.col("outcome") == CONTINUES).over(
        preceding_window
    )
    return totals.withColumn("is_reached", continuing_block_count == F.col("block"))


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )
