"""WARC round-trip tests across split sizes. All pages and forged records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillhouse.llm import frames, queries
from tillhouse.llm.warc_reader import CorruptArchiveError, index_pages, read_warc
from tillhouse.llm.warc_writer import write_warc

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2025, 1, 2)


def digest(payload: str | None) -> str:
    return base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()


def record(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n line\r\nContent-Length: %d\r\n\r\n"
    return header % len(block) + block + b"\r\n\r\n"


@pytest.fixture
def archive(tmp_path):
    def write_archive(content: bytes) -> str:
        (tmp_path / "an archive%20.warc").write_bytes(content)
        (tmp_path / "empty.warc").touch()
        return str(tmp_path)

    return write_archive


@pytest.mark.parametrize("split_bytes", [37, 1000, 1 << 20])
def test_ignores_records_nested_in_payloads_at_any_split_size(
    spark, archive, split_bytes
):
    nested = record(b"inner") * 3
    # The fourth payload's last nested record ends with its parent, so it points to a real record.
    adversarial_payloads = [
        nested,
        record(nested),
        b"WARC/1.1\r\n" * 9,
        nested[:-4],
        b"",
        bytes(range(256)) * 6,
    ]
    blocks = random.Random(0).choices(adversarial_payloads, k=12) + adversarial_payloads
    records_df = read_warc(
        spark, archive(b"".join(map(record, blocks))), split_bytes=split_bytes
    )
    rows = collect_sorted_rows(
        records_df.withColumn("note", F.col("fields.note")), "offset", "payload", "note"
    )
    assert [row[1:] for row in rows] == [(block, "folded line") for block in blocks]


def read_records_sequentially(content: bytes) -> list[tuple[int, bytes]]:
    """Parse the archive sequentially and return each record's offset and content block."""
    offset, records = 0, []
    while offset < len(content):
        start = content.index(b"\r\n\r\n", offset) + 4
        stop = start + int(
            re.search(rb"(?i)content-length: (\d+)", content[offset:start])[1]
        )
        records.append((offset, content[start:stop]))
        offset = stop + 4
    return records


def test_large_forged_headers_match_sequential_read_within_time_limit(spark, archive):
    unterminated = b"".join(b"f%d: WARC/1.1\r\n" % n for n in range(60_000))
    folded = b"a: WARC/1.1\r\n" + b" WARC/1.1\r\n" * 60_000
    # This suffix makes every forged header well-formed and point to the next real record.
    blocks = [
        unterminated,
        *(lines + b"Content-Length: 0\r\n\r\n" for lines in (unterminated, folded)),
    ]
    content = b"".join(map(record, [*blocks, b"last"]))
    start_time = time.monotonic()
    records_df = read_warc(spark, archive(content), split_bytes=700_000)
    assert collect_sorted_rows(
        records_df, "offset", "payload"
    ) == read_records_sequentially(content)
    assert time.monotonic() - start_time < 120


@pytest.mark.parametrize(
    ("before", "sound"), [(record(b"a") + record(b"b")[:-3], 1), (b"junk", 0)]
)
def test_corrupt_archive_raises_if_strict_else_returns_valid_prefix(
    spark, archive, before, sound
):
    archive_dir = archive(before + record(b"c"))
    with pytest.raises(CorruptArchiveError):
        read_warc(spark, archive_dir)
    assert read_warc(spark, archive_dir, strict=False).count() == sound


def test_ignores_nested_gzip_members(spark, archive):
    nested = gzip.compress(record(b"inner"))
    blocks = [
        nested * 3,
        b"\x1f\x8b\x08" * 20,
        b"",
        random.Random(0).randbytes(20_000),
        nested,
    ]
    # Level 0 stores data uncompressed, so the nested members appear verbatim in the file.
    archive_dir = archive(b"".join(gzip.compress(record(block), 0) for block in blocks))
    rows = collect_sorted_rows(
        read_warc(spark, archive_dir, split_bytes=4000), "offset", "payload"
    )
    assert [payload for _, payload in rows] == blocks
    with pytest.raises(CorruptArchiveError, match="as a whole"):
        read_warc(spark, archive(gzip.compress(record(b"a") + record(b"b"))))


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_edge_case_pages_and_revisits_round_trip(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    forged_payload = "\r\n\r\n" + record(b"x").decode()
    large_payload = "é😀" * 700_000
    payloads = {
        1: "same",
        10: "same",
        9: "same",
        None: "same",
        3: None,
        4: "",
        5: forged_payload,
        6: large_payload,
    }
    pages = [
        (page_id, None if page_id == 3 else "http://a.example/\r\nWARC-Type: x", html)
        for page_id, html in payloads.items()
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [*pages, *pages[:2]], PAGES_SCHEMA),
        "id digest payload original",
    )
    write_warc(pages_df, str(tmp_path / "out"), captured_at=CAPTURE_TIME)
    records_df = read_warc(spark, str(tmp_path / "out"), split_bytes=1 << 21)

    index_df = (
        index_pages(records_df)
        .withColumn("page_id", F.col("page_id").cast("long"))
        .cache()
    )
    original_ids = {None: "10", 1: "10", 9: "10", 3: "4"}
    assert collect_sorted_rows(index_df.drop("url")) == [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            record_type,
            original_ids.get(page_id),
            True,
        )
        for page_id in (None, 1, 1, 3, 4, 5, 6, 9, 10, 10)
        for html, record_type in [
            (payloads[page_id], "revisit" if page_id in original_ids else "response")
        ]
    ]
    assert set(collect_sorted_rows(index_df, "url")) == {
        ("about:blank",),
        ("http://a.example/%0D%0AWARC-Type:%20x",),
    }


def test_small_payloads_are_written_as_standard_response_records(spark, tmp_path):
    pages_df = create_df(
        spark, [(1, "u", "ab"), (2, "u", "ab")], PAGES_SCHEMA
    ).coalesce(1)
    write_warc(
        pages_df, str(tmp_path / "out"), captured_at=CAPTURE_TIME, min_revisit_bytes=3
    )
    content = next((tmp_path / "out").glob("part-*")).read_bytes()
    assert (
        content.count(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:")
        == 2
    )
    assert b"\r\nWARC-Date: 2025-01-02T00:00:00Z\r\n" in content
    assert content.endswith(b"\r\nContent-Length: 2\r\n\r\nab\r\n\r\n")


def test_empty_table_round_trip(spark, tmp_path):
    write_warc(
        create_df(spark, [], PAGES_SCHEMA),
        str(tmp_path / "out"),
        captured_at=CAPTURE_TIME,
    )
    assert index_pages(read_warc(spark, str(tmp_path / "out"))).isEmpty()


def test_sample_pages_round_trip(spark, samples):
    data_dir = str(samples / "sf0.01")
    pages = collect_sorted_rows(queries.read_table(spark, data_dir, "pages"))
    actual = collect_sorted_rows(
        queries.archive_pages(spark, data_dir), "page_id", "url", "payload_digest"
    )
    assert actual == [(page_id, url, digest(html)) for page_id, url, html in pages]
