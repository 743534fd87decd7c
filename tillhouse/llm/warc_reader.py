"""Splittable reader for WARC archives, either uncompressed or gzipped per record.

A task that starts mid-file cannot tell whether ``WARC/1.`` marks a record boundary or is part of a
payload, which may itself be an archive. Each task therefore emits candidate records along with the
offset of each candidate's successor. The real records are those reachable from the start of the
file. They are found by pointer jumping at two levels: first within a split, to compute the offset
at which each candidate's chain exits the split, then across those exit offsets using Spark joins.
The number of iterations is logarithmic in the splits per file. Payloads are never shuffled.

Tasks read byte ranges through ``pyarrow.fs``, so archives can be on any file system it supports.
"""

from __future__ import annotations

import gzip
import io
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.warc_writer import PAGE_ID_FIELD, RESPONSE, REVISIT, sha1_base32
from tillhouse.operators.joins import join_lookup, anti_join
from tillhouse.sinks.scratch import materialize, materialize_with_metrics

_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_MAGIC_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")

_TASK_BYTES = 256 << 20
_BATCH_BYTES = 4 << 20

_LINK_TYPE = pa.struct(
    {"offset": pa.int64(), "successor": pa.int64(), "exit": pa.int64()}
)
_CANDIDATE_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "links": pa.list_(_LINK_TYPE)}
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when an archive's record chain does not terminate at the end of the file."""


@dataclass(frozen=True)
class _Header:
    """A parsed header, from ``start`` to the ``end`` of the next blank line (None if malformed).

    Lines are parsed in reverse. ``folded`` holds continuation lines not yet attached to a field.
    """

    start: int
    end: int | None = None
    fields: dict[str, str] = field(default_factory=dict)
    folded: list[str] = field(default_factory=list)


def read_warc(
    spark: SparkSession, path: str, *, split_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read WARC records as rows of ``path``, ``offset``, ``fields``, ``http_head`` and ``payload``.

    ``fields`` maps lowercased WARC header names to their values. ``http_head`` is null unless the
    record contains an HTTP message. Records may be larger than a split, and empty files produce no
    rows. A truncated or corrupt file raises ``CorruptArchiveError``; if ``strict`` is false, the
    records before the corruption are returned instead.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .where("length > 0")
        .select("path", "length")
    )
    files, metrics = materialize_with_metrics(
        files, total=F.sum("length"), longest=F.max("length")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (metrics["total"] or 0) // _TASK_BYTES
    )
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    candidates = materialize(
        files.withColumn("start", F.explode(split_starts))
        .withColumn("size", F.lit(split_bytes))
        .repartition(num_partitions)
        .mapInArrow(_scan_splits, from_arrow_schema(_CANDIDATE_SCHEMA))
    )

    splits_per_file = math.ceil((metrics["longest"] or 1) / split_bytes)
    entries = _resolve_split_entries(
        candidates.select("path", "start", F.inline("links")), splits_per_file
    )
    if strict:
        complete_files = entries.join(files, "path").where(
            F.col("exit") == F.col("length")
        )
        for corrupt_file in anti_join(files, complete_files, "path").take(1):
            raise CorruptArchiveError(
                f"{corrupt_file.path} is truncated, corrupt or gzipped as a whole"
            )
    return (
        candidates.join(entries, ["path", "start"])
        .repartition(num_partitions)
        .mapInArrow(_read_splits, from_arrow_schema(_RECORD_SCHEMA))
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return page metadata for each response and revisit record, excluding the payload.

    The columns are ``page_id`` (as a string), ``url``, ``record_type``, ``refers_to`` (the page a
    revisit duplicates), ``payload_bytes`` and ``payload_digest``. The last two are computed from
    the payload as read; revisits use the referenced response's payload. ``is_intact`` is true if
    the computed digest matches the declared one, and false for a revisit whose response is missing.
    """
    fields = F.col("fields")
    payload_stats = F.struct(
        F.length("payload").cast("long").alias("bytes"),
        sha1_base32(F.col("payload")).alias("digest"),
    )
    metadata = materialize(
        records.select(
            F.try_url_decode(fields[PAGE_ID_FIELD.lower()]).alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-type"].alias("record_type"),
            fields["warc-payload-digest"].alias("stated"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "source"
            ),
            payload_stats.alias("payload"),
        )
    )
    responses = metadata.where(F.col("record_type") == RESPONSE)
    revisits = metadata.where(F.col("record_type") == REVISIT).drop("payload")
    sources = responses.select("source", F.col("page_id").alias("refers_to"), "payload")
    resolved_revisits = join_lookup(
        revisits, sources.dropDuplicates(["source"]), "source"
    )
    is_intact = F.concat(F.lit("sha1:"), "payload.digest") == F.col("stated")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        F.col("payload.bytes").alias("payload_bytes"),
        F.col("payload.digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
        F.coalesce(is_intact, F.lit(False)).alias("is_intact"),
    )


def _resolve_split_entries(links: DataFrame, max_chain_length: int) -> DataFrame:
    """Return each split's entry point: its first candidate reachable from the start of the file.

    Each iteration marks the jump targets of reachable entries, then doubles the jump distance.
    """
    join_keys = ["path", "offset"]
    is_first = F.col("offset") == 0
    exits = links.select("path", F.col("exit").alias("offset")).distinct()
    entries = links.where(is_first).unionByName(
        links.join(exits, join_keys, "left_semi")
    )
    entries = materialize(
        entries.withColumns({"jump": F.col("exit"), "is_reached": is_first})
    )
    for _ in range(math.ceil(math.log2(max_chain_length))):
        targets = entries.where("is_reached").select(
            "path", F.col("jump").alias("offset"), F.lit(True).alias("is_marked")
        )
        next_jumps = entries.select(
            "path", F.col("offset").alias("jump"), F.col("jump").alias("next")
        )
        joined = join_lookup(
            join_lookup(entries, targets, join_keys), next_jumps, ["path", "jump"]
        )
        updates = {
            "jump": F.col("next"),
            "is_reached": F.coalesce("is_marked", "is_reached"),
        }
        entries = materialize(joined.withColumns(updates).drop("next", "is_marked"))
    return entries.where("is_reached").select("path", "start", "offset", "exit")


def _pointer_jump(
    offsets: np.ndarray, successors: np.ndarray, entry: int = -1
) -> tuple[np.ndarray, ...]:
    """Compute each candidate's exit offset and reachability from ``entry`` within one split."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    jumps = np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))
    is_reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        is_reachable[jumps[is_reachable]] = True
        jumps = jumps[jumps]
    return successors[jumps], is_reachable


def _open(path: str) -> BinaryIO:
    """Open a file for buffered reading, given its path as reported by Spark."""
    filesystem, fs_path = fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(path, safe="/:@"))
    )
    return io.BufferedReader(filesystem.open_input_file(fs_path), 1 << 16)


def _read_header(
    file: BinaryIO, offset: int, next_header: _Header | None = None
) -> _Header:
    """Parse the header of the candidate record at ``offset``.

    The header of a candidate inside a payload may overlap ``next_header``. Its parsed state is then
    reused, so each line is read only once regardless of how many candidates share it.
    """
    start, lines = offset + _MAGIC_BYTES, []
    file.seek(offset)
    if not _MAGIC.match(file.read(_MAGIC_BYTES)):
        return _Header(start)
    while next_header is None or file.tell() != next_header.start:
        if (line := file.readline()) == b"\r\n":
            next_header = _Header(file.tell(), file.tell())
        elif line.endswith(b"\r\n") and (b":" in line or line[0] in b" \t"):
            lines.append(line.decode(errors="replace"))
        else:
            return _Header(start)

    fields, folded_lines = next_header.fields, next_header.folded
    for text in reversed(lines):
        if text[0] in " \t":
            folded_lines.append(text)
            continue
        name, _, value = text.partition(":")
        # WARC-Concurrent-To is the only field the spec allows to repeat.
        if (name := name.lower()) in fields and name != "warc-concurrent-to":
            return _Header(start)
        fields.setdefault(
            name,
            " ".join(part.strip(" \t\r\n") for part in [value, *folded_lines[::-1]]),
        )
        folded_lines = []
    return _Header(start, next_header.end, fields, folded_lines)


def _find_successors(file: BinaryIO, offsets: list[int], file_length: int) -> list[int]:
    """Return the next record's offset for each candidate, or -1 for invalid or incomplete ones."""
    successors, header = [], None
    for offset in reversed(offsets):
        header = _read_header(file, offset, header)
        successors.append(_end_of_record(file, header, file_length))
    return successors[::-1]


def _end_of_record(file: BinaryIO, header: _Header, file_length: int) -> int:
    content_length = header.fields.get("content-length", "")
    if (
        header.end is None
        or header.folded
        or not re.fullmatch("[0-9]{1,18}", content_length)
    ):
        return -1
    if header.end + int(content_length) > file_length:
        return -1
    file.seek(header.end + int(content_length))
    return file.tell() if file.read(len(_BLANK_LINE)) == _BLANK_LINE else -1


def _is_gzipped(file: BinaryIO) -> bool:
    file.seek(0)
    return bool(_GZIP_MAGIC.match(file.read(_MAGIC_BYTES)))


def _open_gzip_member(file: BinaryIO, offset: int) -> BinaryIO:
    file.seek(offset)
    return gzip.GzipFile(fileobj=file, mode="rb")


def _gzip_successor(file: BinaryIO, offset: int) -> int:
    """Return the end of the gzip member at ``offset``, or -1 unless it contains exactly one record."""
    file.seek(offset)
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    size = 0
    try:
        while not decompressor.eof and (chunk := file.read(io.DEFAULT_BUFFER_SIZE)):
            size += len(decompressor.decompress(chunk))
        end = file.tell() - len(decompressor.unused_data)
        is_valid = decompressor.eof and _find_successors(
            _open_gzip_member(file, offset), [0], size
        ) == [size]
        return end if is_valid else -1
    except (zlib.error, gzip.BadGzipFile, EOFError):
        return -1


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open(split["path"]) as file:
            is_gzipped = _is_gzipped(file)
            file.seek(split["start"])
            content = file.read(split["size"] + _MAGIC_BYTES)
            matches = (_GZIP_MAGIC if is_gzipped else _MAGIC).finditer(content)
            candidate_offsets = [
                split["start"] + m.start() for m in matches if m.start() < split["size"]
            ]
            if is_gzipped:
                end_offsets = [
                    _gzip_successor(file, offset) for offset in candidate_offsets
                ]
            else:
                end_offsets = _find_successors(file, candidate_offsets, split["length"])
        links = np.array([candidate_offsets, end_offsets], np.int64)
        offsets, successors = links[:, links[1] >= 0]
        exits, _ = _pointer_jump(offsets, successors)
        links = pa.StructArray.from_arrays(
            [offsets, successors, exits], fields=list(_LINK_TYPE)
        )
        links_column = pa.ListArray.from_arrays([0, len(links)], links)
        yield pa.record_batch(
            [[split["path"]], [split["start"]], links_column], _CANDIDATE_SCHEMA
        )


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_struct_array()):
        links = split["links"].values
        offsets, successors = (
            links.field(name).to_numpy() for name in ("offset", "successor")
        )
        record_offsets = offsets[
            _pointer_jump(offsets, successors, split["offset"].as_py())[1]
        ]
        path = split["path"].as_py()
        with _open(path) as file:
            is_gzipped = _is_gzipped(file)
            for chunk in np.split(
                record_offsets,
                np.flatnonzero(np.diff(record_offsets // _BATCH_BYTES)) + 1,
            ):
                rows = [
                    {"path": path, **_read_record(file, offset, is_gzipped)}
                    for offset in chunk.tolist()
                ]
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_record(file: BinaryIO, offset: int, is_gzipped: bool) -> dict:
    file, start = (_open_gzip_member(file, offset), 0) if is_gzipped else (file, offset)
    fields = dict(reversed(_read_header(file, start).fields.items()))
    http_head = None
    payload = file.read(int(fields["content-length"]))
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = payload.partition(_BLANK_LINE)
    return {
        "offset": offset,
        "fields": fields,
        "http_head": http_head,
        "payload": payload,
    }
