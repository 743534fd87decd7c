"""Hard negative mining for contrastive training, using exact integer scores.

A useful negative scores nearly as high as a positive. One that scores as high or higher is likely
to be mislabelled, so each positive defines a score window from which the top rows are selected.

Anchors are compared with candidates in bounded-size tiles, in two passes: same-label rows for the
positives, then all rows for the negatives. Rows are assigned to tiles by id hash, so frequent
labels or vectors do not skew tasks. Each tile is scored by ``residues`` and emits only its top k.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm import residues
from tillhouse.llm.arrays import counts_to_offsets, expand_list_indices
from tillhouse.llm.frames import prepare_join_side
from tillhouse.operators.columns import project, quoted
from tillhouse.operators.picking import top_per_key
from tillhouse.sinks.scratch import materialize, materialize_with_metrics

# Score each tile in batches of this many pairs so the working arrays fit in the CPU cache.
_PAIRS_PER_STRIP = 1 << 17
# No score reaches this magnitude, so it is a safe sentinel for unbounded windows and excluded rows.
_INT64_MAX = 2**63 - 1


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        positives: Number of same-label rows to select per anchor.
        negatives: Number of different-label rows to select per positive.
        min_percent, max_percent: Inclusive bounds on a negative's score, as percentages of the
            positive's score. A positive that scores below zero therefore has no negatives.
        scale: Quantization factor. A component x becomes the integer floor(scale * x).
        tile_rows: Approximate number of anchors, and of candidates, in a full tile. Affects
            performance but not the result.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: float = 256
    tile_rows: int = 8192

    def __post_init__(self) -> None:
        if not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError("the percentages must rise, from 0 to 100 at most")
        if min(self.positives, self.negatives, self.tile_rows) < 1:
            raise ValueError("positives, negatives and tile_rows must be at least 1")


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    *,
    row_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Mine training triplets for rows matching ``is_anchor``, using all rows as candidates.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, then by
    ascending id. The output has ``anchor_id``, ``positive_id``, ``rank`` (1-based per positive),
    ``negative_id``, ``positive_score`` and ``negative_score``. An anchor is never its own positive.
    Anchors with no positives, or with no negatives in their score windows, produce no triplets.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped.
    Rows are deduplicated by id, keeping the minimum (label, vector). Shorter vectors, including
    empty ones, are zero-padded, and there is no dimension limit. Other columns are ignored, and
    empty input returns no rows. Vectors whose scores could overflow 64 bits raise an error.
    """
    valid_df, metrics = materialize_with_metrics(
        _select_valid_rows(df, is_anchor, row_id, vector, label), size=F.count("*")
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    tile_rows = max(1, min(config.tile_rows, math.ceil(metrics["size"] / parallelism)))
    anchors = valid_df.filter("is_anchor")

    # Hash labels into shared pools so that tiles stay full even with many rare labels.
    num_pools = max(1, metrics["size"] // tile_rows)
    unbounded = _score_window(
        F.col("id"), F.lit(0), F.lit(1 - _INT64_MAX), F.lit(_INT64_MAX)
    )
    queries = anchors.withColumn("windows", F.array(unbounded))
    positives = _search_candidates(
        queries, valid_df, num_pools, tile_rows, config, same_label=True
    )

    score = F.col("score")
    low = -_percent_of(-score, config.min_percent)
    high = _percent_of(score, config.max_percent)
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(_score_window(F.col("found_id"), score, low, high)).alias(
            "windows"
        )
    )
    queries = materialize(anchors.join(windows, "id"))
    return project(
        _search_candidates(queries, valid_df, 1, tile_rows, config, same_label=False),
        "anchor_id",
        "positive_id",
        "rank",
        negative_id="found_id",
        positive_score="positive_score",
        negative_score="score",
    )


def _select_valid_rows(
    df: DataFrame, is_anchor: Column, row_id: str, vector: str, label: str
) -> DataFrame:
    projected = project(
        df,
        id=quoted(row_id),
        label=quoted(label),
        vector=quoted(vector),
        is_anchor=is_anchor,
    )
    is_finite = F.forall(
        "vector", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return (
        projected.filter(F.isnotnull("id") & F.isnotnull("label") & is_finite)
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("least"))
        .select("id", "least.*")
    )


def _score_window(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    scores = {"positive_score": positive_score, "low": low, "high": high}
    score_fields = (score.cast("bigint").alias(name) for name, score in scores.items())
    return F.struct(positive_id.alias("positive_id"), *score_fields)


def _percent_of(score: Column, percent: int) -> Column:
    """Return floor(score * percent / 100), computed exactly for any 64-bit score."""
    return F.floor(score.cast("decimal(19, 0)") * percent / 100)


def _search_candidates(
    anchors: DataFrame,
    candidates: DataFrame,
    num_pools: int,
    tile_rows: int,
    config: MiningConfig,
    *,
    same_label: bool,
) -> DataFrame:
    """Return the ranked top candidates for each of an anchor's score ``windows``.

    Labels are hashed into ``num_pools`` pools, and each anchor searches only its own pool.
    """
    pool = F.pmod(F.xxhash64("label"), num_pools)
    k = config.positives if same_label else config.negatives
    block_counts = candidates.groupBy(pool.alias("pool")).agg(
        F.ceil(F.count_if("is_anchor") / tile_rows).alias("anchor_blocks"),
        F.ceil(F.count("*") / tile_rows).alias("candidate_blocks"),
    )
    block_counts = prepare_join_side(block_counts.filter("anchor_blocks > 0"))

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        other_blocks = F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1))
        tiled = (
            df.withColumn("pool", pool)
            .join(block_counts, "pool")
            .withColumn(block_col, F.pmod(F.xxhash64("id"), F.col(f"{block_col}s")))
            .withColumn(other_block_col, other_blocks)
            .drop("is_anchor", "anchor_blocks", "candidate_blocks")
        )
        # Both sides share lineage, so re-alias the columns to avoid ambiguous references.
        return tiled.toDF(*tiled.columns).groupBy(
            "pool", "anchor_block", "candidate_block"
        )

    def search_tile(tile_anchors: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _top_k_in_tile(
            tile_anchors, tile_candidates.sort_by("id"), k, config.scale, same_label
        )

    id_type = candidates.schema["id"].dataType.simpleString()
    schema = f"anchor_id {id_type}, positive_id {id_type}, positive_score long, found_id {id_type}, score long"
    tile_matches = (
        group_by_tile(anchors, "anchor_block", "candidate_block")
        .cogroup(group_by_tile(candidates, "candidate_block", "anchor_block"))
        .applyInArrow(search_tile, schema)
    )
    order = [F.desc("score"), "found_id"]
    return top_per_key(tile_matches, ["anchor_id", "positive_id"], order, k, "rank")


def _top_k_in_tile(
    anchors: pa.Table, candidates: pa.Table, k: int, scale: float, same_label: bool
) -> pa.Table:
    """Return the top ``k`` candidates per score window. ``candidates`` must be sorted by id."""
    left, right = _to_integer_matrices(anchors["vector"], candidates["vector"], scale)
    primes = residues.select_primes(left, right)
    left = residues.compute_residues(left, primes)
    right = residues.compute_residues(right, primes)
    anchor_labels, candidate_labels = _factorize(anchors["label"], candidates["label"])
    anchor_ids, candidate_ids = _factorize(anchors["id"], candidates["id"])

    windows = pc.list_flatten(anchors["windows"])
    window_counts = pc.list_value_length(anchors["windows"]).to_numpy()
    (anchor_idx, _), offsets = expand_list_indices(window_counts), counts_to_offsets(
        window_counts
    )
    lows, highs = (
        pc.struct_field(windows, name).to_numpy() for name in ("low", "high")
    )

    matches = [np.zeros((3, 0), np.int64)]
    batch_size = max(1, _PAIRS_PER_STRIP // max(1, len(candidates)))
    for start in range(0, len(anchors) if len(candidates) else 0, batch_size):
        batch = slice(start, min(start + batch_size, len(anchors)))
        scores = residues.inner_products(left[:, batch], right, primes)
        is_excluded = (anchor_labels[batch, None] == candidate_labels) != same_label
        scores[is_excluded | (anchor_ids[batch, None] == candidate_ids)] = -_INT64_MAX
        span = slice(offsets[batch.start], offsets[batch.stop])
        window_idx, *hits = _top_k_in_windows(
            scores, anchor_idx[span] - start, lows[span], highs[span], k
        )
        matches.append(np.stack([window_idx + span.start, *hits]))
    window_idx, candidate_idx, score = np.hstack(matches)
    return pa.table(
        {
            "anchor_id": anchors["id"].take(anchor_idx[window_idx]),
            "positive_id": pc.struct_field(windows, "positive_id").take(window_idx),
            "positive_score": pc.struct_field(windows, "positive_score").take(
                window_idx
            ),
            "found_id": candidates["id"].take(candidate_idx),
            "score": score,
        }
    )


def _top_k_in_windows(
    scores: np.ndarray, row_idx: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window index, column index and score of each window's top ``k`` entries.

    Window ``i`` covers the scores in row ``row_idx[i]`` between ``lows[i]`` and ``highs[i]``,
    inclusive. Ties go to the lowest column index.
    """
    window_scores = scores[row_idx]
    window_scores[window_scores > highs[:, None]] = -_INT64_MAX
    kth = max(0, window_scores.shape[1] - k)
    thresholds = np.maximum(lows, np.partition(window_scores, kth, axis=1)[:, kth])
    window_idx, col_idx = np.nonzero(window_scores >= thresholds[:, None])
    score = window_scores[window_idx, col_idx]
    _, rank = expand_list_indices(np.bincount(window_idx, minlength=len(row_idx)))
    top_k = np.lexsort((-score, window_idx))[rank < k]
    return window_idx[top_k], col_idx[top_k], score[top_k]


def _to_integer_matrices(
    left: pa.ChunkedArray, right: pa.ChunkedArray, scale: float
) -> list[np.ndarray]:
    """Quantize two vector columns into integer matrices, zero-padded to the same width."""
    vectors = pa.chunked_array([*left.chunks, *right.cast(left.type).chunks], left.type)
    lengths = pc.list_value_length(vectors).to_numpy()
    components = np.floor(pc.list_flatten(vectors).to_numpy().astype(float) * scale)
    if np.abs(components).max(initial=0) >= 2**63:
        raise OverflowError("a component does not fit 64 bits; use a smaller scale")
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return np.split(matrix, [len(left)])


def _factorize(left: pa.ChunkedArray, right: pa.ChunkedArray) -> list[np.ndarray]:
    """Encode both arrays with shared integer codes, using -1 for values missing from ``right``."""
    uniques = pc.unique(right)
    return [
        pc.index_in(side, uniques).fill_null(-1).to_numpy() for side in (left, right)
    ]
