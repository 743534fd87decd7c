"""Count exact Jaccard links within connected components without writing out the pairs.

Each component is split into blocks of bounded size, and each pair of blocks forms a tile processed
by one task. A large component usually consists of near duplicates of a single text, which need no
pairwise comparison: two texts close enough to the centroid are guaranteed to be linked. These core
texts take linear time, and only the remaining (rim) texts are compared with the others.

A component can also be sparse, such as page revisions that each resemble only a few others. Its
texts are replicated only to blocks containing their candidates, so cost scales with the number of
candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import label_connected_components
from tillhouse.llm.frames import prepare_join_side
from tillhouse.llm.shingles import (
    SimilarityConfig,
    distinct_shingles,
    jaccard,
    compute_shingles,
)
from tillhouse.operators.joins import join_lookup, disable_broadcast
from tillhouse.sinks.scratch import materialize, materialize_with_metrics

_MEMBER_COLUMNS = ["component", "node", "copies", "text"]


def compute_exact_links(
    rows: DataFrame,
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``node``, ``links`` and ``anchor`` rows, with partial link counts to sum per node.

    ``links`` counts the texts linked to the node, weighted by ``copies``. The node-to-anchor edges
    have the same connected components as the full link graph. ``members`` holds each text's
    ``node``, ``component``, ``copies`` and ``bytes``, plus the ``digest`` and ``id`` used to look
    up its ``text`` in ``rows``. ``candidates`` holds the star graphs from ``find_candidate_links``
    that the components were built from.
    """
    block_counts = members.groupBy("component").agg(
        _count_blocks(F.col("bytes"), similarity).alias("blocks")
    )
    members_with_counts = join_lookup(
        members, disable_broadcast(block_counts), "component"
    ).drop("bytes")
    # Use a weight of 2 because these rows are twice as wide as an (id, digest) row.
    member_lookup = prepare_join_side(
        members_with_counts.withColumnRenamed("id", "first_id"), 2
    )
    member_texts, metrics = materialize_with_metrics(
        join_lookup(rows, member_lookup, "digest", "inner")
        .filter(F.col("id").eqNullSafe(F.col("first_id")))
        .select(*_MEMBER_COLUMNS, "blocks")
        .withColumn("text", F.make_valid_utf8("text"))
        .dropDuplicates(["node"]),
        crowded=F.count_if(F.col("blocks") > 1),
    )
    single_block_columns = {
        "is_core": F.lit(False),
        "rim_blocks": F.lit(1),
        "core_blocks": F.lit(0),
    }
    single_block = (
        member_texts.filter("blocks = 1")
        .drop("blocks")
        .withColumns(single_block_columns)
    )
    if not metrics["crowded"]:
        return _compare_tiles(_replicate_to_all_blocks(single_block), similarity)

    flagged = _flag_core_members(member_texts.filter("blocks > 1"), similarity)
    component_stats = prepare_join_side(_summarize_components(flagged, similarity))
    multi_block = join_lookup(flagged, component_stats, "component")
    core_links = multi_block.filter("is_core").select(
        "node", "anchor", (F.col("core_copies") - F.col("copies")).alias("links")
    )
    is_sparse = F.col("rim_blocks") > similarity.full_blocks
    replicas = _replicate_to_all_blocks(
        single_block.union(multi_block.filter(~is_sparse).select(single_block.columns))
    )
    if not component_stats.filter(is_sparse).isEmpty():
        replicas = replicas.union(
            _replicate_to_candidate_blocks(multi_block.filter(is_sparse), candidates)
        )
    return _compare_tiles(replicas, similarity).union(core_links)


def _count_blocks(byte_sizes: Column, similarity: SimilarityConfig) -> Column:
    """Aggregate text sizes into the number of blocks required, ignoring nulls."""
    min_size = F.lit(similarity.block_bytes // similarity.block_texts)
    effective_sizes = F.nvl2(byte_sizes, F.greatest(byte_sizes, min_size), F.lit(0))
    return F.ceil(F.sum(effective_sizes) / similarity.block_bytes)


def _hash_to_block(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), block_count_column)


def _explode_block_ids(n_blocks: Column) -> Column:
    return F.explode(F.when(n_blocks > 0, F.sequence(F.lit(0), n_blocks - 1)))


def _flag_core_members(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Flag the core texts of each multi-block component.

    The centroid is the set of shingles found in a majority of the first block's texts. It affects
    only performance, not results. If two texts together lack ``m`` of its ``p`` shingles and add
    ``e`` others, their similarity is at least ``(p - m) / (p + e)``. A core text deviates from the
    centroid by less than half of what this bound allows at the threshold.
    """
    width = similarity.shingle_words
    threshold = similarity.threshold

    def compute_centroid(block: pa.Table) -> pa.Table:
        hashes, shingle_ids, _ = distinct_shingles(
            compute_shingles(block["text"].combine_chunks(), width)
        )
        centroid = hashes[np.bincount(shingle_ids) > len(block) / 2].tobytes()
        return block.select(["component", "blocks"])[:1].append_column(
            "centre", [[centroid]]
        )

    def flag_core_texts(block: pa.Table, centroids: pa.Table) -> pa.Table:
        centroid = np.frombuffer(b"".join(centroids["centre"].to_pylist()), np.uint64)
        hashes, shingle_ids, text_indices = distinct_shingles(
            compute_shingles(block["text"].combine_chunks(), width)
        )
        n_shared = np.bincount(
            text_indices, np.isin(hashes, centroid)[shingle_ids], len(block)
        )
        n_extra = np.bincount(text_indices, minlength=len(block)) - n_shared
        deviation = len(centroid) - n_shared + threshold * n_extra
        is_core = deviation < (1 - threshold) * len(centroid) / 2 - 1e-6
        return block.select(_MEMBER_COLUMNS).append_column("is_core", [is_core])

    blocks = members.withColumn("block", _hash_to_block("blocks"))
    centroids = (
        blocks.filter("block = 0")
        .groupBy("component")
        .applyInArrow(compute_centroid, "component long, blocks long, centre binary")
    )
    centroids = materialize(centroids).withColumn(
        "block", _explode_block_ids(F.col("blocks"))
    )
    return materialize(
        blocks.groupBy("component", "block")
        .cogroup(centroids.groupBy("component", "block"))
        .applyInArrow(
            flag_core_texts,
            "component long, node long, copies long, text string, is_core boolean",
        )
    )


def _summarize_components(
    flagged: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each component's rim and core sizes, and its minimum core node as ``anchor``."""
    is_core = F.col("is_core")
    size = F.octet_length("text")
    return flagged.groupBy("component").agg(
        _count_blocks(F.when(~is_core, size), similarity).alias("rim_blocks"),
        _count_blocks(F.when(is_core, size), similarity).alias("core_blocks"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(is_core, F.col("node"))).alias("anchor"),
    )


def _assign_block() -> Column:
    """Assign each text a ``block`` id. Rim blocks are numbered before core blocks."""
    core_block = F.col("rim_blocks") + _hash_to_block("core_blocks")
    return (
        F.when(F.col("is_core"), core_block)
        .otherwise(_hash_to_block("rim_blocks"))
        .alias("block")
    )


def _replicate_to_all_blocks(members: DataFrame) -> DataFrame:
    """Emit a row per text and ``other`` block in its component (only rim blocks for core texts)."""
    rim_blocks = F.col("rim_blocks")
    target_block = _explode_block_ids(
        F.when(F.col("is_core"), rim_blocks).otherwise(
            rim_blocks + F.col("core_blocks")
        )
    )
    return members.select(
        *_MEMBER_COLUMNS, _assign_block(), target_block.alias("other")
    )


def _replicate_to_candidate_blocks(
    members: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Like ``_replicate_to_all_blocks``, but only to blocks sharing a star graph with the text."""
    stars = candidates.select(
        "anchor", F.explode(F.array("node", "anchor")).alias("node")
    )
    star_members = disable_broadcast(stars.distinct()).join(
        members.select("node", "is_core", _assign_block()), "node"
    )
    star_members = materialize(star_members)
    is_core = F.col("is_core")
    star_blocks = star_members.groupBy("anchor").agg(
        F.collect_set("block").alias("anywhere"),
        F.collect_set(F.when(~is_core, F.col("block"))).alias("on_rim"),
    )
    target_block = F.explode(
        F.when(is_core, F.col("on_rim")).otherwise(F.col("anywhere"))
    )
    targets = join_lookup(
        star_members, disable_broadcast(star_blocks), "anchor"
    ).select("node", target_block.alias("other"))
    return members.join(disable_broadcast(targets.distinct()), "node").select(
        *_MEMBER_COLUMNS, _assign_block(), "other"
    )


def _compare_tiles(visits: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count links per tile. Two texts replicated to each other's blocks are compared just once."""
    tiles = visits.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, similarity)

    return tiles.groupBy("component", "low", "high").applyInArrow(
        compare, "node long, anchor long, links long"
    )


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    left = slice(0, np.searchsorted(blocks, low, "right"))
    right = slice(np.searchsorted(blocks, high), len(blocks))

    shingles = compute_shingles(tile["text"].combine_chunks(), similarity.shingle_words)
    src, dst = np.nonzero(jaccard(shingles, left, right) >= similarity.threshold)
    dst += right.start
    src, dst = src[src < dst], dst[src < dst]

    n_nodes = len(nodes)
    link_counts = np.bincount(src, copies[dst], n_nodes) + np.bincount(
        dst, copies[src], n_nodes
    )
    anchors = nodes[label_connected_components(n_nodes, src, dst)]
    result = pa.table(
        {"node": nodes, "anchor": anchors, "links": link_counts.astype(np.int64)}
    )
    return result.filter(link_counts > 0)
