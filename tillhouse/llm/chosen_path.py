"""Candidate generation for a Jaccard similarity join, using the Chosen Path algorithm.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). As in the
paper, each set is first reduced to a sketch of sampled tokens. For each bucket, about 1 / threshold
sketch positions are chosen at random, and the bucket is split by the token at each position. Small
buckets are compared pairwise and large ones are split recursively. A single run finds a pair at the
threshold with a known probability, so runs are repeated until the target recall is reached.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.binding import let
from tillhouse.llm.arrays import label_connected_components, expand_list_indices
from tillhouse.llm.frames import uniform
from tillhouse.llm.shingles import SKETCH_SIZE, sketch_matrix
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import join_lookup, disable_broadcast
from tillhouse.operators.spreading import sized_for
from tillhouse.sinks.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Computing bucket sizes needs a shuffle but splitting does not, so do several splits per level.
_SPLITS_PER_LEVEL = 3
# Depth assumed for the initial run count. More runs are added if the recursion goes deeper.
_PLANNED_DEPTH = 12
# Fraction of pairs at the threshold that may be rejected for having too few sketch matches.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-4
# A large bucket is dense if its mean sampled similarity exceeds this fraction of the threshold.
_DENSITY_THRESHOLD = 0.85
_DENSITY_SAMPLE_SIZE = 24
_BUCKETS_PER_BATCH = 256


@dataclass
class _LeafBuckets:
    """Leaf buckets collected so far, and the maximum recursion depth reached."""

    small: list[DataFrame] = field(default_factory=list)
    dense: list[DataFrame] = field(default_factory=list)
    depth: int = 0


def find_candidate_links(
    sketches: DataFrame, *, threshold: float, recall: float, bucket_size: int, seed: int
) -> DataFrame:
    """Return edges (``node``, ``anchor``) connecting a similar pair with probability >= ``recall``.

    ``sketches`` has a unique ``node`` and its ``sketch``. The output consists of star graphs rather
    than explicit pairs: one per connected component of candidate pairs in a small bucket, and one
    per large bucket whose sets are too similar for splitting to shrink it. Both nodes of a detected
    pair therefore belong to the same star.
    """
    leaves, completed_runs = _LeafBuckets(), 0
    while completed_runs < (
        required_runs := runs_needed(
            threshold, recall, max(leaves.depth, _PLANNED_DEPTH)
        )
    ):
        root_bucket = F.xxhash64(F.lit(seed), "run").alias("bucket")
        runs = sketches.withColumn(
            "run",
            F.explode(F.sequence(F.lit(completed_runs), F.lit(required_runs - 1))),
        )
        _split_buckets_recursively(
            runs.select("node", "sketch", root_bucket),
            sketches,
            leaves,
            threshold,
            bucket_size,
        )
        completed_runs = required_runs
    log.info(
        "chosen-path join: %d runs, at most %d splits deep",
        completed_runs,
        leaves.depth,
    )

    small_bucket_edges = (
        union_by_name(leaves.small)
        .join(disable_broadcast(sketches), "node")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list(F.struct("node", "sketch"))).alias("members"))
        .mapInArrow(
            partial(_compare_within_buckets, agreements=_min_sketch_matches(threshold)),
            "node long, anchor long",
        )
    )
    return union_by_name([small_bucket_edges, *leaves.dense])


def expected_recall(threshold: float, runs: int, depth: int) -> float:
    """Return the recall for pairs at the threshold, given ``runs`` runs of ``depth`` splits."""
    match_rate = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    survival_prob = np.ones(SKETCH_SIZE + 1)
    for _ in range(depth):
        miss_prob = 1 - match_rate * survival_prob
        survival_prob = 1 - miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * miss_prob
        )
    detection_prob = _sketch_match_pmf(threshold) * (1 - (1 - survival_prob) ** runs)
    return float(detection_prob[_min_sketch_matches(threshold) :].sum())


def runs_needed(threshold: float, recall: float, depth: int) -> int:
    if (
        not 0.1 <= threshold <= 1
        or not 0 < recall <= 1 - 2 * _SKETCH_FALSE_NEGATIVE_RATE
    ):
        raise ValueError(
            "the threshold must be from 0.1 to 1, and the recall at most 0.9998"
        )
    runs = 1
    while expected_recall(threshold, runs, depth) < recall:
        runs += 1
    return runs


def _sketch_match_pmf(similarity: float) -> np.ndarray:
    """Return the binomial PMF of the number of matching positions in two sketches."""
    match_counts = np.arange(SKETCH_SIZE + 1)
    coefficients = np.array([float(math.comb(SKETCH_SIZE, n)) for n in match_counts])
    return (
        coefficients
        * similarity**match_counts
        * (1 - similarity) ** (SKETCH_SIZE - match_counts)
    )


def _min_sketch_matches(threshold: float) -> int:
    return int(
        np.searchsorted(
            np.cumsum(_sketch_match_pmf(threshold)), _SKETCH_FALSE_NEGATIVE_RATE
        )
    )


def _split_buckets_recursively(
    paths: DataFrame,
    sketches: DataFrame,
    leaves: _LeafBuckets,
    threshold: float,
    bucket_size: int,
) -> None:
    """Split buckets level by level into ``leaves``. Only ids are shuffled to compute sizes."""
    is_large = F.col("size") > bucket_size
    depth = 0
    while True:
        for _ in range(_SPLITS_PER_LEVEL):
            paths = _split_buckets(paths, threshold)
        depth += _SPLITS_PER_LEVEL
        leaves.depth = max(leaves.depth, depth)

        members = paths.select("bucket", "node")
        sizes = (
            members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        )
        members, metrics = materialize_with_metrics(
            join_lookup(members, disable_broadcast(sizes), "bucket", "inner"),
            large=F.count_if(is_large),
        )
        leaves.small.append(members.filter(~is_large).drop("size"))
        if not metrics["large"]:
            return

        large = members.filter(is_large).join(disable_broadcast(sketches), "node")
        densities = disable_broadcast(_estimate_bucket_densities(large, threshold))
        large = sized_for(join_lookup(large, densities, "bucket"), metrics["large"])
        large, metrics = materialize_with_metrics(
            large, sparse=F.count_if(~F.col("dense"))
        )
        leaves.dense.append(large.filter("dense").select("node", "anchor"))
        if not metrics["sparse"]:
            return
        paths = large.filter(~F.col("dense"))
        sketches = paths.select("node", "sketch").distinct()


def _get_sketch_token(sketch: Column, position: Column) -> Column:
    return F.substring(sketch, 2 * position + 1, 2)


def _split_buckets(paths: DataFrame, threshold: float) -> DataFrame:
    """Split each bucket once. Random choices derive from the bucket hash, so all members agree."""
    n_branches = F.floor(1 / threshold + uniform("bucket")).cast("int")
    branch_hash = F.xxhash64("bucket", "branch")
    token = _get_sketch_token(F.col("sketch"), F.pmod(branch_hash, SKETCH_SIZE))
    return paths.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), n_branches))
    ).select("node", "sketch", F.xxhash64(branch_hash, token).alias("bucket"))


def _estimate_bucket_densities(large: DataFrame, threshold: float) -> DataFrame:
    """Return each bucket's ``dense`` flag, based on a sample, and minimum node as ``anchor``."""

    def count_matches(left: Column, right: Column) -> Column:
        positions = F.sequence(F.lit(0), F.lit(SKETCH_SIZE - 1))
        return F.size(
            F.filter(
                positions,
                lambda pos: _get_sketch_token(left, pos)
                == _get_sketch_token(right, pos),
            )
        )

    def is_dense(sample: Column) -> Column:
        adjacent_matches = F.transform(
            sample, lambda sketch, i: count_matches(sketch, F.get(sample, i + 1))
        )
        total = F.aggregate(adjacent_matches, F.lit(0), lambda acc, x: acc + x)
        return total > _DENSITY_THRESHOLD * threshold * SKETCH_SIZE * F.greatest(
            F.size(sample) - 1, F.lit(1)
        )

    random_key = uniform("bucket", "node")
    sampled_sketch = F.when(
        random_key * F.col("size") < _DENSITY_SAMPLE_SIZE,
        F.struct(random_key, "sketch"),
    )
    samples = large.groupBy("bucket").agg(
        F.min("node").alias("anchor"),
        F.sort_array(F.collect_list(sampled_sketch)).alias("sample"),
    )
    return samples.select(
        "bucket", "anchor", let(F.col("sample.sketch"), is_dense).alias("dense")
    )


def _compare_within_buckets(
    batches: Iterator[pa.RecordBatch], agreements: int
) -> Iterator[pa.RecordBatch]:
    """Compare sketches pairwise within each small bucket, vectorized across buckets."""
    for batch in batches:
        for start in range(0, len(batch), _BUCKETS_PER_BATCH):
            buckets = batch["members"][start : start + _BUCKETS_PER_BATCH]
            members = buckets.flatten()
            sizes = buckets.value_lengths().to_numpy()
            nodes = members.field("node").to_numpy()
            sketches = sketch_matrix(members.field("sketch"))
            bucket_indices, positions = expand_list_indices(sizes)
            n_following = sizes[bucket_indices] - positions - 1

            pairs = []
            for offset in range(1, sizes.max()):
                left = np.flatnonzero(n_following >= offset)
                left = left[
                    (sketches[left] == sketches[left + offset]).sum(axis=1)
                    >= agreements
                ]
                pairs.append(np.stack([left, left + offset]))
            anchors = nodes[
                label_connected_components(len(nodes), *np.concatenate(pairs, axis=1))
            ]
            is_linked = anchors != nodes
            yield pa.record_batch(
                {"node": nodes[is_linked], "anchor": anchors[is_linked]}
            )
