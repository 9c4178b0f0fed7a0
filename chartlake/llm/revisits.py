"""Resolve a web archive's not-modified revisit records to full responses.

A crawler that receives "304 Not Modified" stores a revisit record without a payload (ISO 28500).
Its content comes from the latest earlier full response for the same URL, provided that their
validators match, and its headers update the stored ones as they would in a cache (RFC 9111).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.expressions import let
from chartlake.operators.joins import join_on_keys
from chartlake.storage.scratch import materialize

BLOCK_SECONDS = 600
# Headers that a 304 cannot update because they are hop-by-hop or describe the stored payload.
FIXED_HEADERS = (
    "connection",
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
_TRACKING_PARAMETER = r"(?i)^(utm_\w*|gclid|fbclid|msclkid)(=|$)"
_BLANK_LINE = "\r\n\r\n"


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL for use as a join key, returning null unless it is HTTP or HTTPS.

    Strips the scheme, credentials, ``www.``, default port, trailing slash, tracking parameters and
    fragment. Lowercases the host and sorts the remaining query parameters.
    """

    def canonicalize(trimmed: Column) -> Column:
        pattern = r"(?i)^(https?://)(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
        scheme, host, path, query = (
            F.regexp_extract(trimmed, pattern, group) for group in (1, 2, 3, 4)
        )
        origin = F.lower(F.concat(scheme, host))
        normalized_origin = F.regexp_replace(
            origin, "^(?:(http:.*):80|(https:.*):443)$", "$1$2"
        )
        site = F.regexp_replace(normalized_origin, r"^https?://(www\.)?|\.$", "")
        params = F.filter(
            F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
        )
        sorted_query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
        base_url = F.concat(site, F.regexp_replace(path, "/$", ""))
        return F.when(host != "", F.concat_ws("?", base_url, sorted_query))

    return let(F.btrim(url, F.lit("<> \t")), canonicalize)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse a ``record`` column of complete, uncompressed WARC records into one capture per row.

    Returns ``record_id``, ``record_type``, ``profile``, ``target_uri``, ``captured_at``,
    ``truncated``, and the HTTP ``status``, ``headers`` and ``payload``. Fields missing from a null,
    empty or malformed record are null. Records shorter than their declared length are marked as
    truncated.
    """
    warc_header, warc_body = _split_header_and_body(F.col("record").cast("binary"))
    warc_parts = records.select(warc_header.alias("head"), warc_body.alias("rest"))

    def extract_field(name: str) -> Column:
        value = F.regexp_extract("head", rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1)
        return F.nullif(F.rtrim(value), F.lit(""))

    content_length = extract_field("Content-Length").try_cast("int")
    is_complete = F.coalesce(F.length("rest") >= content_length, F.lit(False))
    parsed_warc = warc_parts.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        F.lower(extract_field("WARC-Type")).alias("record_type"),
        extract_field("WARC-Profile").alias("profile"),
        extract_field("WARC-Target-URI").alias("target_uri"),
        extract_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        (extract_field("WARC-Truncated").isNotNull() | ~is_complete).alias("truncated"),
        F.substring("rest", F.lit(1), content_length).alias("block"),
    )
    http_header, payload = _split_header_and_body(F.col("block"))
    http_parts = parsed_warc.withColumns({"head": http_header, "payload": payload})
    status = F.regexp_extract("head", r"\AHTTP/\S+ (\d{3})\b", 1).try_cast("int")
    headers = F.transform(
        F.regexp_extract_all("head", F.lit(r"\r\n([^:\s]+:[^\r]*)")),
        lambda line: F.struct(
            F.substring_index(line, ":", 1).alias("name"),
            F.btrim(F.split(line, ":", 2)[1], F.lit(" \t")).alias("value"),
        ),
    )
    http_cols = [status.alias("status"), headers.alias("headers"), "payload"]
    return http_parts.select(*parsed_warc.columns[:-1], *http_cols)


def resolve_revisits(
    captures: DataFrame, block_seconds: int = BLOCK_SECONDS
) -> DataFrame:
    """Return one row per revisit in the output of ``parse_records``, with its ``outcome``.

    - ``resolved``: the ETags match or, if either is missing, the Last-Modified dates match.
    - ``unchecked``: the records have no validator type in common, so the response is trusted.
    - ``validator_mismatch``: the page changed in between, and that version is not in the archive.
    - ``no_earlier_response``: the canonical URL has no strictly earlier, complete 200 response.
    - ``malformed``: the revisit has no valid URL or timestamp.
    - ``other_profile``: the revisit uses another profile, such as identical-payload-digest.

    The first two outcomes include the response's ``status`` and ``payload`` and the merged
    ``headers``; the first three populate ``response_id`` and ``response_at``. Timestamp ties are
    broken by the highest record id. Responses are deduplicated, but duplicate revisits are
    preserved. Payloads may be empty or of any length, null headers are treated as empty, other
    columns are ignored, and empty input returns no rows.
    """
    is_revisit = F.col("record_type") == "revisit"
    is_complete = (F.col("status") == 200) & ~F.coalesce("truncated", F.lit(False))
    is_full_response = (F.col("record_type") == "response") & is_complete
    # Materialize so that payloads are parsed only once and the generated row ids stay stable.
    staged = materialize(
        captures.select(
            is_revisit.alias("is_revisit"),
            is_full_response.alias("is_full"),
            F.monotonically_increasing_id().alias("row"),
            canonical_url(F.col("target_uri")).alias("url"),
            F.coalesce("headers", F.array()).alias("headers"),
            F.when(is_full_response, F.col("payload")).alias("payload"),
            *("record_id", "profile", "target_uri", "captured_at", "status"),
        )
    )
    responses = staged.filter("is_full").select(
        F.col("row").alias("response_row"),
        F.col("record_id").alias("response_id"),
        F.col("captured_at").alias("response_at"),
        F.col("headers").alias("stored_headers"),
        "status",
        "payload",
    )
    revisits = staged.filter("is_revisit").drop("status", "payload")
    asof_matches = _asof_join_responses(staged, block_seconds)
    keyed_revisits = join_on_keys(
        revisits, asof_matches, ["url", "captured_at"], "left"
    )
    joined = join_on_keys(keyed_revisits, responses, ["response_row"], "left")

    validators_match = _validators_match(F.col("headers"), F.col("stored_headers"))
    not_modified = F.coalesce("profile", F.lit("")).rlike("/server-not-modified>?$")
    outcome = (
        F.when(~not_modified, "other_profile")
        .when(F.col("url").isNull() | F.col("captured_at").isNull(), "malformed")
        .when(F.col("response_row").isNull(), "no_earlier_response")
        .when(validators_match.isNull(), "unchecked")
        .when(validators_match, "resolved")
        .otherwise("validator_mismatch")
    )
    is_restored = F.col("outcome").isin("resolved", "unchecked")
    has_response = is_restored | (F.col("outcome") == "validator_mismatch")
    return joined.withColumn("outcome", outcome).select(
        *(
            "record_id",
            "target_uri",
            F.col("url").alias("canonical_url"),
            "captured_at",
            "outcome",
        ),
        *(
            F.when(has_response, F.col(name)).alias(name)
            for name in ("response_id", "response_at")
        ),
        F.when(is_restored, F.col("status")).alias("status"),
        F.when(
            is_restored, _merge_headers(F.col("stored_headers"), F.col("headers"))
        ).alias("headers"),
        F.when(is_restored, F.col("payload")).alias("payload"),
    )


def _asof_join_responses(captures: DataFrame, block_seconds: int) -> DataFrame:
    """As-of join each revisited URL and timestamp to the row id of the latest earlier response.

    To avoid sending all captures of a hot URL to one task, aggregate to one row per timestamp and
    window within time blocks. A second window over one row per block covers the earlier blocks.
    """
    valid_captures = captures.filter("is_revisit OR is_full").dropna(
        subset=["url", "captured_at"]
    )
    response_key = F.struct("captured_at", "record_id", F.xxhash64("headers"), "row")
    by_timestamp = valid_captures.groupBy("url", "captured_at").agg(
        F.max(F.when(F.col("is_full"), response_key)).alias("response"),
        F.max("is_revisit").alias("revisited"),
    )
    by_timestamp = by_timestamp.withColumn(
        "block", F.floor(F.unix_seconds("captured_at") / block_seconds)
    )

    def get_previous_response(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("response").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )["row"]

    by_block = by_timestamp.groupBy("url", "block").agg(
        F.max("response").alias("response")
    )
    prior_block_matches = by_block.select(
        "url", "block", get_previous_response("block", "url").alias("carried")
    )
    same_block_matches = by_timestamp.withColumn(
        "nearby", get_previous_response("captured_at", "url", "block")
    ).filter("revisited")
    return join_on_keys(
        same_block_matches, prior_block_matches, ["url", "block"]
    ).select(
        "url", "captured_at", F.coalesce("nearby", "carried").alias("response_row")
    )


def _split_header_and_body(message: Column) -> tuple[Column, Column]:
    """Split a message at its first blank line into unfolded header text and body bytes."""
    header = F.substring_index(message.cast("string"), _BLANK_LINE, 1)
    body = F.substr(message, F.octet_length(header) + len(_BLANK_LINE) + 1)
    return F.regexp_replace(F.make_valid_utf8(header), r"\r\n[ \t]+", " "), body


def _values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _validators_match(new_headers: Column, stored_headers: Column) -> Column:
    """Compare ETags, falling back to Last-Modified. Return null if neither can be compared.

    A strong new ETag matches only an identical strong stored ETag.
    """
    new_etag, stored_etag = (
        F.get(_values(headers, "etag"), 0) for headers in (new_headers, stored_headers)
    )
    new_date, stored_date = (
        F.get(_values(headers, "last-modified"), 0)
        for headers in (new_headers, stored_headers)
    )
    etags_match = (new_etag == stored_etag) | (
        new_etag == F.concat(F.lit("W/"), stored_etag)
    )
    return F.coalesce(etags_match, new_date == stored_date)


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Append the revisit's updatable headers, dropping stored headers with the same names."""

    def drop_headers(headers: Column, names: Column) -> Column:
        return let(
            names,
            lambda excluded: F.filter(
                headers, lambda h: ~F.array_contains(excluded, F.lower(h["name"]))
            ),
        )

    def apply_updates(updates: Column) -> Column:
        names = F.transform(updates, lambda header: F.lower(header["name"]))
        return F.concat(drop_headers(stored_headers, names), updates)

    hop_by_hop = F.split(
        F.lower(F.array_join(_values(new_headers, "connection"), ",")), r"\s*,\s*"
    )
    return let(
        drop_headers(new_headers, F.concat(F.lit(list(FIXED_HEADERS)), hop_by_hop)),
        apply_updates,
    )
