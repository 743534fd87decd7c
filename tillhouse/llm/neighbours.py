"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The top of the tree is fitted on a bounded sample and broadcast, and every row is assigned to a
leaf. Oversized leaves are split further on the executors. A sample of queries is answered by brute
force, and the number of leaves to visit is increased until that sample reaches the target recall.
Each query then traverses the tree in best-bin-first order and is routed to the index shards that
hold its leaves. Every task processes a bounded number of rows and queries, even for hot leaves.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import expand_list_indices
from tillhouse.llm.frames import prepare_join_side, uniform
from tillhouse.llm.kmeans_tree import KMeansTree, fit_tree
from tillhouse.llm.tasks import broadcast_value
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import anti_join, semi_join
from tillhouse.sinks.scratch import materialize

_MATCH_SCHEMA = "query_id long, id long, score double, leaf int"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Lower bound on the target leaf size, in sampled vectors, when fitting a tree.
_SAMPLES_PER_LEAF = 16
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class TreeSearchConfig:
    """Configuration for building and searching the index.

    The initial tree is fitted on at most ``sample_rows`` rows, with up to ``branching`` children
    per node. It grows until each leaf holds up to about ``leaf_rows`` rows of the full table, or
    more if needed to stay within ``tree_bytes``. Leaf visits are increased until a sample of at
    most ``calibration_queries`` queries meets the target ``recall`` with a margin of two standard
    errors. Each task compares about ``task_rows`` rows with about ``task_queries`` queries.
    """

    recall: float = 0.95
    branching: int = 32
    leaf_rows: int = 128
    sample_rows: int = 65_536
    calibration_queries: int = 256
    task_rows: int = 8192
    task_queries: int = 8192
    seed: int = 0
    tree_bytes: int = 256 << 20


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The matched ``rows``, the number of leaf ``visits`` per query, and the measured ``recall``."""

    rows: DataFrame
    visits: int
    recall: float


def find_nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    search: TreeSearchConfig = TreeSearchConfig(),
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> NeighbourSearchResult:
    """Find each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs need an integer id and a vector. The output has ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, which is summed in double precision in component order. Ties go to
    the smaller id, and a query never matches its own id.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Vectors are grouped by dimension and each group is searched with its own tree; the
    maximum visits and minimum recall across groups are reported. Duplicate candidates are returned
    separately, while queries are deduplicated by id, keeping the minimum vector. Other columns are
    ignored, and empty input returns no rows.
    """
    rows, query_df = _select_valid_vectors(
        candidates, vec_id, vector
    ), _select_valid_vectors(queries, vec_id, vector)
    query_df = materialize(query_df.groupBy("id").agg(F.min("vector").alias("vector")))
    dim = F.size("vector")
    n_rows, n_queries = (
        dict(df.groupBy(dim).count().collect()) for df in (rows, query_df)
    )
    results = [
        _search_same_dimension(
            rows.filter(dim == n),
            n_rows[n],
            query_df.filter(dim == n),
            n_queries[n],
            k,
            search,
        )
        for n in sorted(n_rows.keys() & n_queries.keys())
    ]
    if not results:
        return NeighbourSearchResult(
            candidates.sparkSession.createDataFrame([], _RESULT_SCHEMA), 0, 1.0
        )
    visits = max(r.visits for r in results)
    recall = min(r.recall for r in results)
    return NeighbourSearchResult(union_by_name(r.rows for r in results), visits, recall)


def _search_same_dimension(
    rows: DataFrame,
    n_rows: int,
    queries: DataFrame,
    n_queries: int,
    k: int,
    search: TreeSearchConfig,
) -> NeighbourSearchResult:
    """Build, calibrate and search an index over vectors of the same dimension."""
    sample = _to_matrix(_sample_by_hash(rows, n_rows, search.sample_rows, search.seed))
    # The tree has at most about four nodes per ``leaf_rows`` rows.
    min_leaf_rows = math.ceil(4 * n_rows * sample[0].nbytes / search.tree_bytes)
    search = replace(search, leaf_rows=max(search.leaf_rows, min_leaf_rows))
    tree, index, leaf_sizes = _grow(
        _fit_tree(sample, n_rows, search), _limit_duplicate_vectors(rows, k), search
    )

    query_sample = _sample_by_hash(
        queries, n_queries, search.calibration_queries, search.seed + 1
    )
    visits, recall = _calibrate_leaf_visits(
        tree, query_sample, _brute_force_search(index, query_sample, k), search.recall
    )
    top_k = _top_k_per_query(
        _search_index(index, queries, tree, leaf_sizes, visits, k, search), k
    )
    result = top_k.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
    return NeighbourSearchResult(result, visits, recall)


def _select_valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    projected = rows.select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return projected.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(rows["vector"]).to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)


def _sample_by_hash(rows: DataFrame, total: int, size: int, seed: int) -> pa.Table:
    """Sample at most ``size`` rows by hash from a non-empty DataFrame."""
    sample_key = uniform(F.lit(seed), "id", "vector")
    sample = (
        rows.filter(sample_key * total < 1.2 * size)
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )
    # Duplicate rows share a hash, so a heavily duplicated table may produce an empty sample.
    return sample if len(sample) else rows.limit(1).toArrow()


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Identical vectors tie for every query, so only their ``k`` + 1 lowest ids can be returned, each
    at most ``k`` times. Dropping the rest means a heavily duplicated vector costs no more to search
    than any other. Only vectors with more than ``k`` + 1 occurrences are shuffled.
    """
    hashed = rows.withColumn("digest", F.xxhash64("vector"))
    hot_keys = prepare_join_side(
        hashed.groupBy("digest").count().filter(F.col("count") > k + 1)
    )
    occurrence = F.row_number().over(Window.partitionBy("vector", "id").orderBy("id"))
    id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    capped = (
        semi_join(hashed, hot_keys, "digest")
        .withColumn("repeat", occurrence)
        .filter(F.col("repeat") <= k)
        .withColumn("copy", id_rank)
        .filter(F.col("copy") <= k + 1)
    )
    return (
        anti_join(hashed, hot_keys, "digest")
        .union(capped.select(hashed.columns))
        .drop("digest")
    )


def _fit_tree(sample: np.ndarray, n_rows: int, search: TreeSearchConfig) -> KMeansTree:
    """Fit a tree for ``n_rows`` rows from a sample, whose size limits the tree's depth."""
    leaf_size = max(search.leaf_rows * len(sample) / n_rows, _SAMPLES_PER_LEAF)
    return fit_tree(sample, search.branching, leaf_size, search.seed)


def _grow(
    tree: KMeansTree, rows: DataFrame, search: TreeSearchConfig
) -> tuple[KMeansTree, DataFrame, np.ndarray]:
    """Split oversized leaves and return the tree, the indexed rows and the row count per node.

    Each leaf with more than twice ``leaf_rows`` rows gets a subtree, fitted in its own task on a
    bounded sample of its rows. This repeats until no leaf is oversized or the tree stops growing.
    """

    def fit_subtree(sample: pa.Table) -> pa.Table:
        subtree = astuple(
            _fit_tree(_to_matrix(sample), sample["count"][0].as_py(), search)
        )
        return sample.select(["leaf"])[:1].append_column(
            "subtree", [[pickle.dumps(subtree)]]
        )

    while True:
        rows = _build_index(rows, tree)
        leaf_sizes = np.zeros(len(tree.children), int)
        counts = rows.groupBy("leaf").count().toArrow()
        leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
        oversized = counts.filter(pc.field("count") > 2 * search.leaf_rows)
        if not len(oversized):
            return tree, rows, leaf_sizes
        rows_to_split = rows.join(
            F.broadcast(rows.sparkSession.createDataFrame(oversized)), "leaf"
        )
        is_sampled = uniform("leaf", "id", "vector") * F.col("count") < search.task_rows
        samples = rows_to_split.filter(is_sampled).groupBy("leaf")
        subtrees = samples.applyInArrow(
            fit_subtree, "leaf int, subtree binary"
        ).collect()
        tree = tree.grafted(
            {leaf: KMeansTree(*pickle.loads(blob)) for leaf, blob in subtrees}
        )
        if len(tree.children) == len(leaf_sizes):
            return tree, rows, leaf_sizes


def _build_index(rows: DataFrame, tree: KMeansTree) -> DataFrame:
    """Assign each row to a leaf and materialize the result."""
    get_tree = broadcast_value(rows.sparkSession, tree)

    @F.arrow_udf("int")
    def assign_leaf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_tree = get_tree()
        for vectors in batches:
            yield pa.array(
                local_tree.leaves_of(_to_matrix(pa.record_batch({"vector": vectors})))
            )

    return materialize(rows.select("id", "vector", assign_leaf("vector").alias("leaf")))


def _brute_force_search(index: DataFrame, query_sample: pa.Table, k: int) -> list:
    """Collect the query id and leaf of each exact neighbour for a bounded sample of queries."""
    get_queries = broadcast_value(index.sparkSession, query_sample)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batches = get_queries().combine_chunks().to_batches(_QUERY_BATCH_SIZE)
        for rows in batches:
            for queries in query_batches:
                yield _top_k_from_scores(
                    _to_matrix(queries) @ _to_matrix(rows).T, queries, rows, k
                )

    return (
        _top_k_per_query(index.mapInArrow(scan_partition, _MATCH_SCHEMA), k)
        .select("query_id", "leaf")
        .collect()
    )


def _calibrate_leaf_visits(
    tree: KMeansTree, query_sample: pa.Table, ground_truth: list, target_recall: float
) -> tuple[int, float]:
    """Increase the number of leaf visits until the sampled queries reach the target recall."""
    vectors = dict(
        zip(query_sample["id"].to_pylist(), _to_matrix(query_sample), strict=True)
    )
    required_visits = []
    for query_id, neighbours in groupby(sorted(ground_truth), lambda row: row.query_id):
        rank_by_leaf = {
            leaf: n for n, leaf in enumerate(tree.best_bins(vectors[query_id]), 1)
        }
        required_visits.append(np.array([rank_by_leaf[row.leaf] for row in neighbours]))
    visits = 1
    while True:
        recalls = np.array(
            [(required <= visits).mean() for required in required_visits] or [1.0]
        )
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            target_recall, 1
        ):
            return visits, float(recalls.mean())
        visits = math.ceil(visits * 1.05)


def _search_index(
    index: DataFrame,
    queries: DataFrame,
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    visits: int,
    k: int,
    search: TreeSearchConfig,
) -> DataFrame:
    """Return each query's top ``k`` rows from every tile it is routed to.

    Consecutive leaves are packed into shards. Within a shard, rows are hashed into ``block``
    buckets and queries into ``lane`` buckets. A tile is one (block, lane) pair.
    """
    shard_by_leaf = _pack_leaves_into_shards(leaf_sizes, search.task_rows)
    routed = materialize(
        _route_queries(queries, tree, leaf_sizes, shard_by_leaf, visits, k)
    )

    # The shard layout has one row per leaf, so its size is bounded by the tree's.
    leaves = pa.table(
        {"leaf": np.arange(len(leaf_sizes)), "shard": shard_by_leaf, "size": leaf_sizes}
    )
    leaves = index.sparkSession.createDataFrame(leaves.filter(leaf_sizes > 0))
    blocks = leaves.groupBy("shard").agg(
        F.ceil(F.sum("size") / search.task_rows).alias("blocks")
    )
    lanes = routed.groupBy("shard").agg(
        F.ceil(F.count("*") / search.task_queries).alias("lanes")
    )
    shards = F.broadcast(materialize(blocks.join(lanes, "shard")))

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), count_col)

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    tile_keys = ["shard", "block", "lane"]
    rows = index.join(F.broadcast(leaves.drop("size")), "leaf").join(shards, "shard")
    rows = rows.select(
        "*",
        hash_bucket("blocks").alias("block"),
        explode_buckets("lanes").alias("lane"),
    )
    # Re-alias the shard columns, since the two sides of a cogroup cannot share a column reference.
    query_df = routed.join(shards.toDF(*shards.columns), "shard")
    query_df = query_df.select(
        "*",
        explode_buckets("blocks").alias("block"),
        hash_bucket("lanes").alias("lane"),
    )

    def score_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_rows, k)

    return (
        query_df.groupBy(tile_keys)
        .cogroup(rows.groupBy(tile_keys))
        .applyInArrow(score_tile, _MATCH_SCHEMA)
    )


def _pack_leaves_into_shards(leaf_sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the shard id of each leaf. A leaf larger than ``capacity`` gets its own shard."""
    shard_by_leaf = np.zeros(len(leaf_sizes), np.int64)
    shard = 0
    shard_size = 0
    for leaf, size in enumerate(leaf_sizes):
        if shard_size + size > capacity:
            shard, shard_size = shard + 1, 0
        shard_by_leaf[leaf], shard_size = shard, shard_size + size
    return shard_by_leaf


def _route_queries(
    queries: DataFrame,
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    shard_by_leaf: np.ndarray,
    visits: int,
    k: int,
) -> DataFrame:
    """Return one row per query and ``shard``, listing the ``leaves`` to search in that shard."""
    get_routing_data = broadcast_value(
        queries.sparkSession, (tree, leaf_sizes.tolist(), shard_by_leaf.tolist())
    )
    route_type = pa.struct({"shard": pa.int64(), "leaves": pa.list_(pa.int32())})

    @F.arrow_udf("array<struct<shard: long, leaves: array<int>>>")
    def route_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_tree, local_sizes, shards = get_routing_data()

        def route_query(query: np.ndarray) -> list[tuple[int, list[int]]]:
            leaves, n_candidates = [], 0
            for visit, leaf in enumerate(local_tree.best_bins(query), 1):
                if local_sizes[leaf]:
                    leaves.append(leaf)
                    n_candidates += local_sizes[leaf]
                if visit >= visits and n_candidates > k:
                    break
            return [
                (shard, list(group))
                for shard, group in groupby(sorted(leaves), shards.__getitem__)
            ]

        for vectors in batches:
            query_vectors = _to_matrix(pa.record_batch({"vector": vectors}))
            yield pa.array(
                [route_query(query) for query in query_vectors], pa.list_(route_type)
            )

    routes = route_batches.asNondeterministic()("vector").alias("stops")
    return queries.select("*", routes).select("id", "vector", F.inline("stops"))


def _search_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` rows in a tile, scoring only the leaves it visits."""
    types = {
        "query_id": pa.int64(),
        "id": pa.int64(),
        "score": pa.float64(),
        "leaf": pa.int32(),
    }
    matches = []
    if len(rows) and len(queries):
        (rows,) = rows.sort_by("leaf").combine_chunks().to_batches()
        vectors = _to_matrix(rows)
        leaves, starts, counts = np.unique(
            rows["leaf"], return_index=True, return_counts=True
        )
        for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
            query_vectors = _to_matrix(batch)
            visited_leaves = batch["leaves"].flatten().to_numpy()
            query_idx, _ = expand_list_indices(
                batch["leaves"].value_lengths().to_numpy()
            )
            scores = np.full((len(batch), len(rows)), -np.inf)
            for leaf, start, stop in zip(leaves, starts, starts + counts, strict=True):
                leaf_queries = query_idx[visited_leaves == leaf]
                scores[leaf_queries, start:stop] = (
                    query_vectors[leaf_queries] @ vectors[start:stop].T
                )
            matches.append(_top_k_from_scores(scores, batch, rows, k))
    return pa.Table.from_batches(matches, pa.schema(types))


def _top_k_from_scores(
    scores: np.ndarray, queries: pa.RecordBatch, rows: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Select the top ``k`` rows per query from a score matrix where -inf marks unscored pairs.

    Rounding error in a matrix product depends on a row's position in the matrix. All rows near the
    top are therefore rescored in a fixed summation order, so identical vectors tie in every task.
    """
    query_vectors = _to_matrix(queries)
    vectors = _to_matrix(rows)
    query_ids = queries["id"].to_numpy()
    ids = rows["id"].to_numpy()
    scores[query_ids[:, None] == ids] = -np.inf
    kth = max(len(ids) - k, 0)
    tolerance = (
        1e-12
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    thresholds = np.partition(scores, kth, axis=1)[:, kth] - tolerance
    query_idx, row_idx = np.nonzero(
        (scores >= thresholds[:, None]) & (scores > -np.inf)
    )

    final_scores = np.zeros(len(query_idx))
    for component in range(vectors.shape[1]):
        final_scores += (
            query_vectors[query_idx, component] * vectors[row_idx, component]
        )
    order = np.lexsort((ids[row_idx], -final_scores, query_idx))
    top_k = order[expand_list_indices(np.bincount(query_idx))[1] < k]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_k]],
            "id": ids[row_idx[top_k]],
            "score": final_scores[top_k],
            "leaf": rows["leaf"].take(row_idx[top_k]),
        }
    )
