"""Measure vocabulary divergence between sources and find each source's most distinctive terms.

A term's contribution to the divergence of two sources depends only on its count in each. A pair
therefore only needs its contingency table: the number of terms with count a in one source and count
b in the other. Given an indicator matrix with one column per source and count level, multiplying it
by its transpose yields the contingency tables of all pairs at once. The product is computed in
tiles, each covering two panels of sources and a bounded subset of the terms, and the tables are
then scored cell by cell. Sources are never joined on term, and all arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import prepare_join_side
from tillhouse.llm.term_counts import PANEL_SIZE, TermCounts, count_terms
from tillhouse.operators.columns import project, quoted, union_by_name
from tillhouse.operators.picking import top_per_key
from tillhouse.operators.spreading import shuffle_partitions

# Terms per tile. Far below 2^24, so sums of indicators are exact in float32.
TILE_TERMS = 16_384
# Frequent terms each add distinct count levels. Blocks with more columns than this are halved.
_BLOCK_COLUMNS = 384

_CELL_COLUMNS = ("number", "level", "other_number", "other_level", "terms")


def audit_sources(
    documents: DataFrame,
    *,
    min_documents: int = 3,
    top_terms: int = 200,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """For each source in a language, rank the other sources and its most distinctive terms.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its
    documents. A source with N occurrences of those terms assigns each the smoothed weight
    p = 1 + floor(10^9 (count + 1) / (N + V)); language-wide weights use the same formula. Against
    a reference weight q, a term contributes floor((p - q)^2 / q).

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. When
    ``part`` is 'pair', the item is another source and the value is the sum of all contributions
    against it: a chi-squared divergence scaled by 10^9. When ``part`` is 'term', the item is one of
    the ``top_terms`` terms that occur in the source and are overrepresented relative to its
    language. Ranks start at 1, ordered by value descending, then item ascending.

    A null text, language or source is treated as empty. Sources without terms are still compared,
    and all values are 0 for a language with an empty vocabulary. Texts are never truncated,
    duplicate rows count as separate documents, extra columns are ignored, and empty input returns
    no rows.
    """
    column_mapping = {"lang": lang, "source": source, "text": text}
    normalized_cols = {
        name: F.coalesce(
            F.make_valid_utf8(F.col(quoted(column)).cast("string")), F.lit("")
        )
        for name, column in column_mapping.items()
    }
    counts = count_terms(project(documents, **normalized_cols), min_documents)
    group_keys = ["lang", "source"]
    sort_order = [F.desc("value"), F.col("item")]
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*sort_order))
    ranked_pairs = _score_source_pairs(counts).withColumns(
        {"part": F.lit("pair"), "rank": rank}
    )
    ranked_terms = top_per_key(
        _score_terms(counts), group_keys, sort_order, top_terms, "rank"
    )
    report = ranked_pairs.unionByName(ranked_terms.withColumn("part", F.lit("term")))
    return report.select(*group_keys, "part", "item", "value", "rank")


def build_contingency_tables(counts: TermCounts) -> DataFrame:
    """Count the ``terms`` that occur ``level`` times in one source and ``other_level`` in another.

    Within a ``lang``, a source pair is identified by ``number`` < ``other_number``. A cell may span
    several rows, which must be summed. The (0, 0) cell, holding all remaining terms, is omitted.
    """
    lang_sizes = prepare_join_side(
        counts.groups.select("lang", "n_sources", "n_terms").distinct()
    )
    panels = F.sequence(F.lit(0), F.ceil(F.col("n_sources") / PANEL_SIZE) - 1)
    tiles = project(
        counts.matrix.join(lang_sizes, "lang").withColumn("partner", F.explode(panels)),
        "lang",
        "n_sources",
        "term",
        "panel",
        "counts",
        low=F.least("panel", "partner"),
        high=F.greatest("panel", "partner"),
        stripe=F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / TILE_TERMS)),
    )
    tile_keys = ["lang", "n_sources", "low", "high", "stripe"]
    schema = ", ".join(["lang string", *(f"{name} bigint" for name in _CELL_COLUMNS)])
    # Tiles are small but compute-heavy, so they must not be coalesced into a few tasks.
    partitioned_tiles = tiles.repartition(
        shuffle_partitions(tiles.sparkSession), *tile_keys
    )
    return partitioned_tiles.groupBy(tile_keys).applyInArrow(
        _compute_tile_cells, schema
    )


def weight(count: Column, occurrences: Column, n_terms: Column) -> Column:
    """Compute the smoothed term weight 1 + floor(10^9 (count + 1) / (occurrences + n_terms)).

    Uses three-step long division because multiplying directly would overflow for frequent terms.
    """
    quotient = F.lit(0)
    remainder = count + 1
    divisor = occurrences + n_terms
    for _ in range(3):
        quotient = quotient * 1000 + _integer_divide(remainder * 1000, divisor)
        remainder = remainder * 1000 % divisor
    return quotient + 1


def _chi_square_contribution(observed: Column, other: Column) -> Column:
    return _integer_divide((observed - other) * (observed - other), other)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _score_terms(counts: TermCounts) -> DataFrame:
    weighted = counts.cells().join(prepare_join_side(counts.groups), ["lang", "number"])
    weighted = weighted.withColumns(
        {
            "p": weight(F.col("count"), F.col("occurrences"), F.col("n_terms")),
            "q": weight(
                F.col("lang_count"), F.col("lang_occurrences"), F.col("n_terms")
            ),
        }
    )
    contribution = _chi_square_contribution(F.col("p"), F.col("q"))
    return project(
        weighted.filter("p > q"), "lang", "source", item="term", value=contribution
    )


def _score_source_pairs(counts: TermCounts) -> DataFrame:
    """Compute each source pair's divergence in both directions from its contingency table."""
    source_stats = prepare_join_side(counts.groups)
    other_stats = project(
        source_stats,
        "lang",
        other_number="number",
        other_source="source",
        other_occurrences="occurrences",
    )

    def join_source_stats(pairs: DataFrame) -> DataFrame:
        return pairs.join(source_stats, ["lang", "number"]).join(
            other_stats, ["lang", "other_number"]
        )

    def score_cell(
        level: Column, other_level: Column, terms: Column
    ) -> dict[str, Column]:
        p = weight(level, F.col("occurrences"), F.col("n_terms"))
        q = weight(other_level, F.col("other_occurrences"), F.col("n_terms"))
        return {
            "forth": terms * _chi_square_contribution(p, q),
            "back": terms * _chi_square_contribution(q, p),
        }

    pair_keys = ["lang", "number", "other_number"]
    terms = F.col("terms")
    cells = join_source_stats(build_contingency_tables(counts))
    cells = project(
        cells,
        *pair_keys,
        "terms",
        **score_cell(F.col("level"), F.col("other_level"), terms),
    )
    # Report every pair, even if neither source has a term in the vocabulary.
    other_number = F.explode(F.sequence(F.col("number") + 1, F.col("n_sources") - 1))
    all_pairs = project(
        counts.groups.filter("number + 1 < n_sources"),
        *pair_keys[:2],
        other_number=other_number,
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("terms", "forth", "back")
    ]
    pair_totals = join_source_stats(
        union_by_name([cells, all_pairs]).groupBy(pair_keys).agg(*sums)
    )

    n_absent_terms = F.col("n_terms") - terms
    divergences = {
        name: F.col(name) + F.when(n_absent_terms > 0, contribution).otherwise(0)
        for name, contribution in score_cell(F.lit(0), F.lit(0), n_absent_terms).items()
    }
    sources = F.col("source"), F.col("other_source")
    directed_pairs = F.stack(
        F.lit(2), *sources, divergences["forth"], *sources[::-1], divergences["back"]
    )
    return pair_totals.select("lang", directed_pairs.alias("source", "item", "value"))


def _compute_tile_cells(key: tuple, rows: pa.Table) -> pa.Table:
    lang, n_sources, low_panel, high_panel, _ = key
    terms = rows["term"].combine_chunks().dictionary_encode()
    panel_counts = (
        rows["counts"].combine_chunks().flatten().to_numpy().reshape(-1, PANEL_SIZE)
    )

    def build_count_matrix(panel: int) -> np.ndarray:
        in_panel = rows["panel"].to_numpy() == panel
        levels = np.zeros((len(terms.dictionary), PANEL_SIZE), np.int64)
        levels[terms.indices.to_numpy()[in_panel]] = panel_counts[in_panel]
        return levels[:, : n_sources.as_py() - panel * PANEL_SIZE]

    left = build_count_matrix(low_panel.as_py())
    right = build_count_matrix(high_panel.as_py())
    # Terms with similar frequencies share a few count levels, so sorting keeps blocks narrow.
    frequency_order = np.argsort(left.sum(axis=1) + right.sum(axis=1))
    source_offsets = low_panel.as_py() * PANEL_SIZE, high_panel.as_py() * PANEL_SIZE
    cells = np.hstack(
        list(
            _multiply_blocks(
                left[frequency_order], right[frequency_order], source_offsets
            )
        )
    )
    return pa.table([pa.repeat(lang, cells.shape[1]), *cells], ["lang", *_CELL_COLUMNS])


def _multiply_blocks(
    left: np.ndarray, right: np.ndarray, source_offsets: tuple[int, int]
) -> Iterator[np.ndarray]:
    """Yield the nonzero contingency table cells for two term-by-source count matrices.

    ``source_offsets`` holds the number of the first source in each matrix.
    """
    (left_codes, left_indices), (right_codes, right_indices) = _encode_levels(
        left
    ), _encode_levels(right)
    if max(len(left_codes), len(right_codes)) > _BLOCK_COLUMNS:
        for half in (slice(len(left) // 2), slice(len(left) // 2, None)):
            yield from _multiply_blocks(left[half], right[half], source_offsets)
        return
    product = _build_indicator_matrix(
        left_indices, len(left_codes)
    ).T @ _build_indicator_matrix(right_indices, len(right_codes))
    levels = left_codes // PANEL_SIZE
    numbers = left_codes % PANEL_SIZE + source_offsets[0]
    other_levels = right_codes // PANEL_SIZE
    other_numbers = right_codes % PANEL_SIZE + source_offsets[1]
    keep_mask = (numbers[:, None] < other_numbers) & (
        (levels > 0)[:, None] | (other_levels > 0)
    )
    row_idx, col_idx = np.nonzero((product > 0) & keep_mask)
    terms = product[row_idx, col_idx].astype(np.int64)
    yield np.stack(
        [
            numbers[row_idx],
            levels[row_idx],
            other_numbers[col_idx],
            other_levels[col_idx],
            terms,
        ]
    )


def _encode_levels(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (level, source) codes and each entry's indicator column index."""
    codes, indices = np.unique(
        levels * PANEL_SIZE + np.arange(levels.shape[1]), return_inverse=True
    )
    return codes, indices.reshape(levels.shape)


def _build_indicator_matrix(indices: np.ndarray, n_columns: int) -> np.ndarray:
    matrix = np.zeros((len(indices), n_columns), np.float32)
    np.put_along_axis(matrix, indices, 1, axis=1)
    return matrix
