"""Document fingerprinting based on locally consistent parsing.

Identical passages are split into the same phrases regardless of position (see ``phrases``), so
texts share phrase hashes in proportion to their overlap, even after earlier insertions or
deletions. No word tokenization is needed, so this works for source code and scripts without spaces
as well as prose.

A fingerprint is the hash of the full text followed by a sample of its phrase hashes. Each text is
parsed in full by the task that reads it, with no shuffle. Parsing uses about 40 bytes of memory per
byte of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.binding import let
from tillhouse.llm.arrays import counts_to_offsets
from tillhouse.llm.frames import pack_columns, unpack_columns
from tillhouse.llm.phrases import parse_phrases
from tillhouse.llm.tasks import limit_arrow_batch_size, map_text_batches
from tillhouse.llm.words import pieces
from tillhouse.operators.columns import quoted

_PHRASE_SCHEMA = "struct<level: int, first_byte: int, n_bytes: int, name: bigint>"


@dataclass(frozen=True)
class SamplingConfig:
    """Phrase sampling settings. Fingerprints are comparable only if built with the same settings.

    Attributes:
        phrases: Number of phrase hashes to keep. The error of a similarity estimate is about
            ``0.5 / sqrt(phrases)``.
        min_bytes: Preferred minimum phrase length. Shorter phrases also occur in unrelated texts,
            so they are sampled only when a text has too few longer ones.
    """

    phrases: int = 64
    min_bytes: int = 10

    def __post_init__(self) -> None:
        if self.phrases < 1:
            raise ValueError("a fingerprint needs at least one phrase")


def with_fingerprints(
    rows: DataFrame, sampling: SamplingConfig = SamplingConfig(), /, **texts: str
) -> DataFrame:
    """Add a fingerprint column for each given text column, e.g. ``fingerprint="text"``.

    A fingerprint is a string of dash-separated hexadecimal hashes. It depends only on the text, so
    identical texts and duplicate rows get the same fingerprint, and its first hash identifies the
    full text. Null texts are treated as empty, and long texts are never truncated. All rows are
    preserved, and empty input produces empty output. Existing columns of the same name are replaced.
    """
    limit_arrow_batch_size(rows.sparkSession)
    fields = [f"text_{i}" for i in range(len(texts))]

    @F.arrow_udf(", ".join(f"{field} string" for field in fields))
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # Dictionary-encode across all columns so each distinct text is parsed once per batch.
            columns = [column.cast(pa.large_string()) for column in batch.flatten()]
            encoded = pa.concat_arrays(columns).fill_null("").dictionary_encode()
            distinct_fingerprints = [
                fp
                for chunk in pieces(encoded.dictionary)
                for fp in _encode_fingerprints(chunk, sampling)
            ]
            fingerprints, n_rows = pa.array(distinct_fingerprints, pa.string()).take(
                encoded.indices
            ), len(batch)
            output_arrays = [
                fingerprints.slice(i * n_rows, n_rows) for i in range(len(fields))
            ]
            yield pa.StructArray.from_arrays(output_arrays, fields)

    text_columns = (F.make_valid_utf8(quoted(text)) for text in texts.values())
    text_struct = F.struct(
        *(text.alias(field) for text, field in zip(text_columns, fields, strict=True))
    )
    packed = pack_columns(
        rows, prints=compute_fingerprints.asNondeterministic()(text_struct)
    )
    output_columns = {
        name: F.col("prints")[field] for name, field in zip(texts, fields, strict=True)
    }
    return unpack_columns(packed, **output_columns)


def estimate_similarity(
    left: Column | str, right: Column | str, sampling: SamplingConfig = SamplingConfig()
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    The smallest hashes across both samples form a bottom-k sample of the union. Identical texts,
    including empty ones, have similarity 1. Returns null if either fingerprint is null.
    """

    def parse_hashes(fingerprint: Column | str) -> Column:
        return F.slice(F.split(fingerprint, "-"), 2, sampling.phrases)

    def estimate_jaccard(left_hashes: Column, right_hashes: Column) -> Column:
        def compute_overlap(bottom_k: Column) -> Column:
            shared = F.array_intersect(
                F.array_intersect(left_hashes, right_hashes), bottom_k
            )
            is_empty = F.array_size(bottom_k) == 0
            return F.when(is_empty, 1.0).otherwise(
                F.array_size(shared) / F.array_size(bottom_k)
            )

        return let(
            F.slice(
                F.sort_array(F.array_union(left_hashes, right_hashes)),
                1,
                sampling.phrases,
            ),
            compute_overlap,
        )

    return let(
        parse_hashes(left),
        lambda lhs: let(parse_hashes(right), lambda rhs: estimate_jaccard(lhs, rhs)),
    )


def list_phrases(
    documents: DataFrame,
    min_bytes: int = 64,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per phrase of at least ``min_bytes``, at every level of each document's parse.

    The columns are ``doc_id``, ``level`` (1-based), ``first_byte`` (0-based UTF-8 offset),
    ``n_bytes`` and ``name`` (the phrase hash). Phrases with the same hash have the same bytes, so
    grouping by ``name`` finds shared passages. Texts that are null, empty or shorter than
    ``min_bytes`` produce no rows, and duplicate input rows produce duplicate output.
    """
    extract_phrases = partial(_extract_long_phrases, min_bytes=min_bytes)
    phrases = map_text_batches(
        documents, quoted(text), extract_phrases, f"array<{_PHRASE_SCHEMA}>"
    )
    doc_phrases = documents.select(
        F.col(quoted(doc_id)).alias("doc_id"), phrases.alias("phrases")
    )
    return doc_phrases.select("doc_id", F.inline("phrases"))


def _encode_fingerprints(texts: pa.Array, sampling: SamplingConfig) -> list[str]:
    """Build fingerprints. Sampled hashes are 31 bits, plus a high bit to sort short phrases last."""
    text_hashes = np.zeros(len(texts), np.uint64)
    keys = [np.zeros(0, np.int64)]
    for level in parse_phrases(texts):
        text_hashes[level.texts] = level.names[level.firsts]
        is_short = (level.sizes < sampling.min_bytes).astype(np.int64)
        keys.append(
            level.owners() << 32 | is_short << 31 | (level.names >> 33).view(np.int64)
        )
    sorted_keys = np.sort(np.concatenate(keys))
    sorted_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
    bounds = np.searchsorted(sorted_keys, np.arange(len(texts) + 1) << 32)
    stops = np.minimum(bounds[1:], bounds[:-1] + sampling.phrases)
    return [
        f"{text_hash:016x}-{sorted_keys[start:stop].astype('>u4').tobytes().hex('-', 4)}".rstrip(
            "-"
        )
        for text_hash, start, stop in zip(
            text_hashes.tolist(), bounds[:-1], stops, strict=True
        )
    ]


def _extract_long_phrases(texts: pa.Array, min_bytes: int) -> pa.Array:
    level_tables = [np.zeros((5, 0), np.int64)]
    for level_number, level in enumerate(parse_phrases(texts), 1):
        level_numbers = np.full(len(level.names), level_number)
        hashes = level.names.view(np.int64)
        columns = (level.owners(), level_numbers, level.offsets(), level.sizes, hashes)
        level_tables.append(
            np.stack([column[level.sizes >= min_bytes] for column in columns])
        )
    table = np.hstack(level_tables)
    text_indices, *position_columns, hashes = table[
        :, np.argsort(table[0], kind="stable")
    ]
    phrases = pa.StructArray.from_arrays(
        [
            *(column.astype(np.int32) for column in position_columns),
            np.ascontiguousarray(hashes),
        ],
        ["level", "first_byte", "n_bytes", "name"],
    )
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(text_indices, minlength=len(texts))), phrases
    )
