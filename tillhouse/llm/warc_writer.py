"""Write pages as WARC 1.1 archives (ISO 28500), deduplicating payloads with revisit records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.binding import let
from tillhouse.llm.frames import prepare_join_side
from tillhouse.operators.joins import join_lookup

RESPONSE, REVISIT = "response", "revisit"
# WARC extension field that stores the page ID.
PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CRLF = "\r\n"
# The Base32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, the conventional encoding for WARC."""

    def encode(hex_digest: Column) -> Column:
        # Every 10 hex digits map to 8 Base32 digits.
        groups = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in (1, 11, 21, 31)
        )
        return F.concat(*(F.lpad(group, 8, "0") for group in groups))

    return F.translate(let(F.sha1(payload), encode), _SPARK_DIGITS, _BASE32_DIGITS)


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    media_type: str = "text/html; charset=utf-8",
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per row to a new directory, with one uncompressed archive per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ID becomes
    a ``response`` and the rest become ``revisit`` records that reference it. Duplicates are found
    by grouping on digests only. Spark's writer commits the files, so a failed task leaves no
    partial archive.

    The payload may be a string (stored as UTF-8) or binary; null is written as empty. A null ID
    sorts lowest and is omitted from the record. Rows with the same ID and payload share a record
    ID, and are all responses if that ID is the largest. A null URL becomes ``about:blank``, and
    whitespace in URLs is percent-encoded. Other columns are ignored, and an empty DataFrame
    produces an empty archive.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col(page_id).alias("id"),
        _target_uri(F.col(url)).alias("target"),
        content.alias("payload"),
        sha1_base32(content).alias("digest"),
    )
    duplicate_digests = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = join_lookup(
        hashed_pages, prepare_join_side(duplicate_digests.drop("copies")), "digest"
    )
    record = _format_record(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"), media_type)
    joined.select(record.cast("string")).write.text(path, lineSep=_CRLF * 2)


def _target_uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def _record_id(id_col: str) -> Column:
    """Derive a UUID from the ID and digest, so a revisit can reference its response without a lookup."""
    hex_digest = F.md5(F.concat_ws(":", "digest", F.col(id_col).cast("string")))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header as ``first_line``, the non-null fields and a trailing blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(first_line), *lines, F.lit(_CRLF)).cast("binary")


def _format_record(date: str, media_type: str) -> Column:
    """Serialize a WARC record, excluding the two terminating CRLFs."""
    is_revisit = F.isnotnull("original") & ~F.col("original").eqNullSafe(F.col("id"))
    http_fields = {
        "Content-Type": F.lit(media_type),
        "Content-Length": F.length("payload"),
    }
    http_head = _format_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id("id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("target"),
        PAGE_ID_FIELD: F.url_encode(F.col("id").cast("string")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + F.length(body),
    }
    return F.concat(_format_header("WARC/1.1", warc_fields), http_head, body)
