"""Test WARC revisit resolution on synthetic records."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from chartlake.llm.revisits import canonical_url, parse_records, resolve_revisits
from tests.comparing import collect_rows
from tests.llm.corpus import make_df, with_conflicting_columns

PROFILES = "http://netpreserve.org/warc/1.1/revisit"


def record(
    kind, name, url, seconds, *headers, status=200, payload=b"", **fields
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
    date = dt.datetime(2025, 1, 1) + dt.timedelta(seconds=seconds)
    warc_fields = {
        "Type": kind,
        "Record-ID": name,
        "Target-URI": url,
        "Date": f"{date.isoformat()}Z",
    }
    lines = [
        f"WARC-{field}: {value}" for field, value in (warc_fields | fields).items()
    ]
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, f"content-length: {len(block)}", "", ""]
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def response(name: str, url: str, seconds: float, *headers: str, **options) -> bytes:
    return record(
        "response", name, url, seconds, *headers, **{"payload": name.encode()} | options
    )


def revisit(name: str, url: str, seconds: float, *headers: str, **fields) -> bytes:
    fields = {"Profile": f"{PROFILES}/server-not-modified"} | fields
    return record("revisit", name, url, seconds, *headers, status=304, **fields)


def resolve(spark, records: list, **options):
    parsed_df = parse_records(
        with_conflicting_columns(make_df(spark, zip(records), "record binary"))
    )
    return resolve_revisits(with_conflicting_columns(parsed_df), **options)


def test_canonical_url_normalizes_equivalent_urls(spark):
    expected = {
        "<HTTPS://me:pw@WWW.Site.test:443/A/?b=2&utm_source=x&a=1#top>": "site.test/A?a=1&b=2",
        "http://site.test.:80/A?a=1&&b=2": "site.test/A?a=1&b=2",
        "http://site.test:443/?gclid=1": "site.test:443",
        **dict.fromkeys(["dns:site.test", "http:///A", "", None]),
    }
    urls_df = make_df(spark, zip(expected), "url string")
    assert (
        dict(collect_rows(urls_df.select("url", canonical_url(F.col("url")))))
        == expected
    )


@pytest.mark.parametrize("block_seconds", [1, 60, 10**9])
def test_revisit_resolves_to_latest_prior_response(spark, block_seconds):
    rng = random.Random(1)
    urls = [f"http://{name}.test" for name in "aaaaaabcdefg"]
    captures = [(f"n{n}", rng.choice(urls), rng.randrange(600) / 2) for n in range(500)]
    responses = captures[:100]
    revisits = captures[100:]
    expected = []
    for record_id, url, seconds in revisits:
        candidates = [
            (ts, resp_id)
            for resp_id, resp_url, ts in responses
            if resp_url == url and ts < seconds
        ]
        latest_id = max(candidates)[1] if candidates else None
        expected.append((record_id, latest_id, latest_id and latest_id.encode()))
    records = [response(*capture) for capture in responses] * 2
    records += [
        revisit(record_id, f"{url.upper()}/#x", seconds)
        for record_id, url, seconds in revisits
    ]
    resolved_df = resolve(spark, records, block_seconds=block_seconds)
    assert collect_rows(resolved_df, "record_id", "response_id", "payload") == sorted(
        expected
    )


def test_cache_validators_determine_outcome(spark):
    monday = "Last-Modified: Mon"
    tuesday = "last-modified: Tue"
    cases = [
        (['ETag: "1"', monday], ['etag:"1"', tuesday], "resolved"),
        (['ETag: "1"', monday], ['ETag: "2"', monday], "validator_mismatch"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        ([monday], ['ETag: "1"', monday], "resolved"),
        ([monday], [tuesday], "validator_mismatch"),
        ([monday], [], "unchecked"),
    ]
    records = [
        response("r", f"http://{n}.test", 0, *case[0]) for n, case in enumerate(cases)
    ]
    records += [
        revisit(f"{n}", f"http://{n}.test", 1, *case[1]) for n, case in enumerate(cases)
    ]
    assert collect_rows(resolve(spark, records), "record_id", "outcome", "payload") == [
        (f"{n}", outcome, None if outcome == "validator_mismatch" else b"r")
        for n, (_, _, outcome) in enumerate(cases)
    ]


def test_merges_allowed_headers_and_preserves_large_binary_payload(spark):
    payload = b"\xff\r\n\r\n" + random.Random(1).randbytes(3_000_000)
    url = "http://é.test"
    stored_headers = [
        "Content-Length: 9",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: é",
        "X-Hop: old",
    ]
    new_headers = [
        "content-length: 0",
        "set-cookie: c",
        "Vary: a,\r\n b",
        "Connection: X-Hop",
        "X-Hop: 1",
    ]
    records = [
        response("r", url, 0, *stored_headers, payload=payload),
        revisit("v", url, 1, *new_headers),
    ]
    (resolved_row,) = resolve(spark, records).collect()
    assert (resolved_row.status, resolved_row.payload) == (200, payload)
    assert [": ".join(header) for header in resolved_row.headers] == [
        *("Content-Length: 9", "Server: é", "X-Hop: old"),
        *("set-cookie: c", "Vary: a, b"),
    ]


def test_skips_partial_responses_and_classifies_unresolvable_revisits(spark):
    url = "http://a.test"
    records = [
        *(None, b"", b"\xff\xfe", b"WARC/1.1\r\nWARC-Type: revisit"),
        response("whole", url, 0),
        response("error", url, 1, status=503),
        response("marked", url, 2, Truncated="length"),
        response("cut off", url, 3)[:-8],
        *[revisit("twice", url, 9)] * 2,
        revisit("at once", url, 0),
        revisit("no time", url, 9, Date="soon"),
        revisit("no url", "nowhere", 9),
        revisit("digest", url, 9, Profile=f"{PROFILES}/identical-payload-digest"),
    ]
    assert collect_rows(
        resolve(spark, records), "record_id", "outcome", "response_id"
    ) == [
        ("at once", "no_earlier_response", None),
        ("digest", "other_profile", None),
        ("no time", "malformed", None),
        ("no url", "malformed", None),
        *[("twice", "unchecked", "whole")] * 2,
        (None, "other_profile", None),
    ]


def test_empty_archive_returns_no_revisits(spark):
    assert resolve(spark, []).collect() == []
