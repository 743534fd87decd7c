"""Term frequencies per language and source, stored as a matrix split into column panels.

A term is a run of ASCII letters and non-ASCII characters; only A to Z are lowercased. The sources
of a language are numbered and grouped into panels of ``PANEL_SIZE``. A stored row holds one term's
counts in one panel, and exists only if the term occurs there. Row size is therefore independent of
the corpus size and the number of sources, and counts are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import prepare_join_side
from tillhouse.llm.tasks import limit_arrow_batch_size
from tillhouse.operators.columns import project
from tillhouse.operators.ordered import number_rows
from tillhouse.sinks.scratch import materialize

PANEL_SIZE = 32

# Translation table that lowercases term bytes and maps all other bytes to a space.
_TERM_BYTES = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class TermCounts:
    """Counts of the terms in each language's vocabulary.

    Attributes:
        groups: One row per ``lang`` and ``source``, with its zero-based ``number`` in the language
            and its ``occurrences`` of vocabulary terms; also the language's ``n_sources``,
            ``n_terms`` and ``lang_occurrences``.
        matrix: One row per ``lang``, ``term`` and ``panel``, with the ``counts`` of that panel's
            sources and the term's ``lang_count``.
    """

    groups: DataFrame
    matrix: DataFrame

    def cells(self) -> DataFrame:
        """Return nonzero cells: ``lang``, ``number``, ``term``, ``count`` and ``lang_count``."""
        return _explode_matrix(self.matrix)


def count_terms(documents: DataFrame, min_doc_freq: int) -> TermCounts:
    """Count terms in one pass. ``lang``, ``source`` and ``text`` must be non-null.

    A language's vocabulary is the terms that occur in at least ``min_doc_freq`` of its documents.
    """
    sources = materialize(documents.select("lang", "source").distinct())
    source_ids = number_rows(sources, ["lang"], [F.col("source")], "number")
    source_ids = source_ids.withColumn("number", (F.col("number") - 1).cast("int"))
    matrix = materialize(
        _build_count_matrix(documents, prepare_join_side(source_ids), min_doc_freq)
    )

    totals = (
        _explode_matrix(matrix)
        .groupBy("lang", "number")
        .agg(F.sum("count").alias("occurrences"))
    )
    vocab_stats = matrix.filter("is_first_panel").groupBy("lang")
    vocab_stats = vocab_stats.agg(
        F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_occurrences")
    )
    groups = (
        source_ids.join(totals, ["lang", "number"], "left")
        .join(sources.groupBy("lang").agg(F.count("*").alias("n_sources")), "lang")
        .join(vocab_stats, "lang", "left")
    )
    return TermCounts(materialize(groups.fillna(0)), matrix)


def _build_count_matrix(
    documents: DataFrame, source_ids: DataFrame, min_doc_freq: int
) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.join(source_ids, ["lang", "source"]).select(
        "lang", "number", "text"
    )
    partial_counts = texts.mapInArrow(
        _count_batches,
        "lang string, number int, term string, count bigint, documents bigint",
    )
    source_id, count = F.col("number"), F.col("count")
    source_counts = [
        F.sum(F.when(source_id % PANEL_SIZE == i, count).otherwise(0))
        for i in range(PANEL_SIZE)
    ]
    panels = partial_counts.groupBy(
        "lang", "term", F.floor(source_id / PANEL_SIZE).alias("panel")
    ).agg(
        F.array(*source_counts).alias("counts"),
        F.sum(count).alias("count"),
        F.sum("documents").alias("documents"),
    )
    term_window = Window.partitionBy("lang", "term")
    return project(
        panels,
        "lang",
        "term",
        "panel",
        "counts",
        lang_count=F.sum(count).over(term_window),
        documents=F.sum("documents").over(term_window),
        is_first_panel=F.col("panel") == F.min("panel").over(term_window),
    ).filter(F.col("documents") >= min_doc_freq)


def _explode_matrix(matrix: DataFrame) -> DataFrame:
    exploded = matrix.select(
        "*", F.posexplode("counts").alias("place", "count")
    ).filter("count > 0")
    source_id = (F.col("panel") * PANEL_SIZE + F.col("place")).cast("int")
    return exploded.select(
        "lang", source_id.alias("number"), "term", "count", "lang_count"
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's term and document frequencies per language, source and term."""
    for batch in batches:
        lang_ids = batch["lang"].dictionary_encode().indices.to_numpy().astype(np.int64)
        group_keys = lang_ids << 32 | batch["number"].to_numpy()
        sort_order = np.argsort(group_keys)
        batch = batch.take(sort_order)
        group_keys = group_keys[sort_order]

        tokens = pc.ascii_split_whitespace(_normalize_term_bytes(batch["text"]))
        terms = tokens.flatten().dictionary_encode()
        postings = terms.indices.to_numpy().astype(np.int64) << 32
        postings = np.sort(postings | pc.list_parent_indices(tokens).to_numpy())
        term_ids = postings >> 32
        row_ids = postings & 0xFFFFFFFF
        starts = np.flatnonzero(
            np.diff(term_ids, prepend=-1) | np.diff(group_keys[row_ids], prepend=-1)
        )
        counts = pa.record_batch(
            {
                "lang": batch["lang"].take(row_ids[starts]),
                "number": batch["number"].take(row_ids[starts]),
                "term": terms.dictionary.take(term_ids[starts]).cast(
                    batch["lang"].type
                ),
                "count": np.diff(starts, append=len(postings)),
                "documents": np.add.reduceat(
                    np.diff(postings, prepend=-1) != 0, starts, dtype=int
                ),
            }
        )
        yield counts.filter(pc.not_equal(counts["term"], ""))


def _normalize_term_bytes(texts: pa.Array) -> pa.Array:
    validity, offsets, content = texts.buffers()
    normalized = pa.py_buffer(bytes(content or b"").translate(_TERM_BYTES))
    buffers = [validity, offsets, normalized]
    return pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
