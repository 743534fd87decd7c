"""Tree traversal and connected components, with iteration counts logarithmic in graph depth.

Each iteration is materialized to shared storage, so query plans stay small and losing an executor
costs only a task retry. A node's neighbours are never collected into a list: they are either
aggregated to a minimum or joined row by row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import join_lookup, disable_broadcast
from tillhouse.operators.spreading import sized_for
from tillhouse.sinks.scratch import materialize, materialize_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Resolve each node's root by pointer jumping along parent links.

    ``nodes`` has a unique ``node``, its ``parent``, an integer ``weight`` and any other columns. A
    node whose parent is null or unknown is a root. The result replaces parent and weight with
    ``root``, ``root_parent`` (the unknown parent, if any), ``depth`` (edges to the root) and
    ``path_weight`` (including both endpoints). Nodes in or descending from a cycle are dropped.

    In log data, most nodes are stored near their parents. Links are therefore first resolved
    locally within each batch, and only cross-batch links require iterative joins.
    """
    paths = nodes.withColumnsRenamed(
        {"parent": "above", "weight": "path_weight"}
    ).withColumns(
        {
            "root": F.col("node"),
            "root_parent": F.col("above"),
            "depth": F.lit(0).cast("bigint"),
            "path_weight": null_to_zero(F.col("path_weight")).cast("bigint"),
            "is_reported": F.lit(False),
        }
    )
    paths = paths.mapInArrow(_extend_paths_within_batches, paths.schema.toNullable())
    is_newly_resolved = F.col("above").isNull() & ~F.col("is_reported")
    resolved_dfs = []
    while True:
        paths, metrics = materialize_with_metrics(
            paths,
            climbing=F.count("above"),
            arrived=F.count(F.when(is_newly_resolved, True)),
        )
        resolved_dfs.append(
            paths.filter(is_newly_resolved).drop("above", "is_reported")
        )
        # Tree depths are contiguous, so if an iteration resolves no nodes, only cycles remain.
        only_cycles_left = len(resolved_dfs) > 1 and not metrics["arrived"]
        if only_cycles_left or not metrics["climbing"]:
            return union_by_name(resolved_dfs)
        paths = _double_paths(paths)


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    The result maps each ``node`` to its ``component``, the smallest node connected to it. That
    smallest node has no row of its own. Uses the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014); the number of edges never grows.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges, metrics = materialize_with_metrics(
        edges.filter("high != low").distinct(), n=F.count("*")
    )
    while not _is_star_forest(edges):
        edges = materialize(sized_for(_small_star(_large_star(edges)), metrics["n"]))
    return edges.toDF("node", "component")


def _extend_paths_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extend each node's path to its highest ancestor reachable within the same batch."""
    for batch in batches:
        parent_indices = pc.index_in(batch["above"], batch["node"], skip_nulls=True)
        pointers = parent_indices.fill_null(-1).to_numpy().copy()
        root_indices = np.arange(len(batch))
        depth, weight = (
            batch[name].to_numpy().copy() for name in ("depth", "path_weight")
        )
        for _ in range(len(batch).bit_length()):
            unresolved = np.flatnonzero(pointers >= 0)
            ancestors = pointers[unresolved]
            depth[unresolved] += depth[ancestors] + 1
            weight[unresolved] += weight[ancestors]
            root_indices[unresolved], pointers[unresolved] = (
                root_indices[ancestors],
                pointers[ancestors],
            )
        # Paths still unresolved contain a cycle. Reset their weights, which would eventually overflow.
        weight[pointers >= 0] = 0
        root_parents = batch["above"].take(root_indices)
        updates = {
            "root": batch["node"].take(root_indices),
            "root_parent": root_parents,
            "above": root_parents,
        }
        columns = dict(zip(batch.column_names, batch.columns, strict=True))
        yield pa.record_batch(
            columns | updates | {"depth": depth, "path_weight": weight}
        )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration, extending each unresolved path by its next ancestor's path.

    Until a path is resolved, ``root`` is its highest node. Resolved paths are not extended and are
    retained only while another path references them, so the working set shrinks each iteration.
    """
    unresolved = paths.filter(F.col("above").isNotNull())
    referenced_nodes = unresolved.select(F.col("above").alias("node")).distinct()
    referenced_paths = paths.filter(F.col("above").isNull()).join(
        referenced_nodes, "node", "left_semi"
    )
    ancestor_paths = paths.select(
        F.col("node").alias("above"),
        F.struct("root", "root_parent", "above", "depth", "path_weight").alias("upper"),
    )
    ancestor = F.col("upper")
    updates = {
        "root": F.coalesce(ancestor["root"], "root"),
        "root_parent": F.nvl2(ancestor["root"], ancestor["root_parent"], "root_parent"),
        "above": ancestor["above"],
        "depth": F.col("depth") + null_to_zero(ancestor["depth"] + 1),
        "path_weight": F.col("path_weight") + null_to_zero(ancestor["path_weight"]),
    }
    extended_paths = (
        join_lookup(unresolved, ancestor_paths, "above")
        .withColumns(updates)
        .drop("upper")
    )
    return extended_paths.unionByName(
        referenced_paths.withColumn("is_reported", F.lit(True))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that is the high endpoint of an edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 and n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("high").alias("end")).agg(
        F.min("low").alias("lowest")
    )
    joined = join_lookup(
        edges.withColumnRenamed("low", "end"), disable_broadcast(min_neighbours), "end"
    )
    return joined.select("high", F.coalesce("lowest", "end").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    endpoint = F.when(F.col("low") != F.col("lowest"), F.col("low")).otherwise(
        F.col("high")
    )
    joined = join_lookup(edges, disable_broadcast(min_neighbours), "high")
    return joined.select(endpoint, "lowest").toDF("high", "low").distinct()
