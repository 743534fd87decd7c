"""Size-balanced sharding by range partitioning on sampled splitters.

The table starts as one range. Each oversized range is sampled in proportion to row size and split
at the sample quantiles, until none is oversized. The ranges, which are much smaller than a shard,
are then measured exactly and assigned to shards in key order. Rows are numbered within each range,
so no task sorts a whole shard. Only built-in functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.binding import let
from tillhouse.llm.frames import (
    prepare_join_side,
    pack_columns,
    uniform,
    unpack_columns,
)
from tillhouse.sinks.scratch import materialize, materialize_with_metrics

# The maximum number of subranges per range at each level, and the sample size per subrange.
_FAN_OUT = 64
_SAMPLES_PER_SUBRANGE = 32
# A range is oversized if it exceeds this multiple of the target size.
_OVERLOAD_FACTOR = 2
# Splitters are broadcast if their JSON encoding fits within this size.
_BROADCAST_BYTES = 32 << 20


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    *,
    key: Column,
    size: Column,
    row_id: str = "doc_id",
    ranges_per_shard: int = 64,
    max_range_size: int = 256 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot``, the gapless row index in the shard by key and id.

    The target range size is 1 / ``ranges_per_shard`` of a shard, capped at ``max_range_size``. A
    shard deviates from the mean size by at most about two ranges or the largest row. Rows with
    equal keys share a shard unless that would cause more skew; then they are split by ``row_id``.

    Null keys and ids sort first. A null size, or one below 1, counts as 1. Rows with the same key
    and id get consecutive slots, and are also split if they overflow a range. With few or very
    large rows some shards stay empty, and empty input gives empty output. Existing ``shard`` and
    ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(size.cast("long"), F.lit(1))
    sort_key = F.struct(key.alias("key"), F.col(row_id).alias("id"))
    # The root range id is empty. A literal would turn the first hash join into a nested loop join.
    packed = pack_columns(
        rows, position=sort_key, size=size, range=F.left(size.cast("string"), F.lit(0))
    )
    keys, metrics = materialize_with_metrics(
        packed.drop("row"), total=F.sum("size"), largest=F.max("size")
    )
    total = metrics["total"] or 1
    target_size = min(total / (n_shards * ranges_per_shard), max_range_size)

    # A row cannot be split, so cap its weight at one range.
    weight = F.least(F.col("size") / target_size, F.lit(1.0))
    levels, ranges, max_load = _subdivide_ranges(
        keys.withColumn("weight", weight), seed
    )
    if max_load > _OVERLOAD_FACTOR:
        packed = _add_unique_tiebreaker(packed)
        levels, ranges, _ = _subdivide_ranges(
            packed.drop("row").withColumn("weight", weight), seed
        )

    range_window = Window.partitionBy("range").orderBy("position")
    tolerance = max(_OVERLOAD_FACTOR * target_size, metrics["largest"] or 0)
    assigned = reduce(_assign_subranges, levels, packed).join(
        _assign_ranges_to_shards(ranges, n_shards, total, tolerance), "range"
    )
    slot = F.col("first_slot") + F.row_number().over(range_window) - 1
    return unpack_columns(
        assigned.withColumn("slot", slot), shard=F.col("shard"), slot=F.col("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _add_unique_tiebreaker(packed: DataFrame) -> DataFrame:
    """Append a unique number to each id, since no splitter can separate equal sort keys.

    The result is materialized so that retried tasks see the same numbers.
    """
    unique_id = F.struct("position.id", F.monotonically_increasing_id().alias("number"))
    return materialize(
        packed.withColumn("position", F.col("position").withField("id", unique_id))
    )


def _subdivide_ranges(
    keys: DataFrame, seed: int
) -> tuple[list[DataFrame], DataFrame, float]:
    """Split oversized ranges; return per-level splitters, final range stats and maximum load."""
    is_oversized = (F.sum("weight") > _OVERLOAD_FACTOR) & (
        F.min("position") != F.max("position")
    )
    levels: list[DataFrame] = []
    prev_range_count = 0
    while True:
        range_stats = keys.groupBy("range").agg(
            F.count("*").alias("rows"),
            F.sum("size").alias("size"),
            F.sum("weight").alias("load"),
            F.min("position")["key"].alias("first_key"),
            F.max("position")["key"].alias("last_key"),
            is_oversized.alias("overfull"),
        )
        ranges, metrics = materialize_with_metrics(
            range_stats, n=F.count("*"), more=F.max("overfull"), heaviest=F.max("load")
        )
        if not metrics["more"] or metrics["n"] == prev_range_count:
            return levels, ranges, metrics["heaviest"] or 0
        prev_range_count = metrics["n"]
        oversized = prepare_join_side(ranges.filter("overfull").select("range", "load"))
        levels.append(
            _compute_splitters(keys.join(oversized, "range"), seed + len(levels))
        )
        keys = materialize(_assign_subranges(keys, levels[-1]))


def _compute_splitters(keys: DataFrame, seed: int) -> DataFrame:
    """Compute each range's ``cuts`` from at most about 2,000 samples, regardless of its size."""
    # Round so that the result does not depend on the order in which Spark summed the weights.
    load = F.round("load", 3)
    n_subranges = F.least(F.ceil(load), F.lit(_FAN_OUT)).cast("int")
    expected_draws = F.col("weight") / load * n_subranges * _SAMPLES_PER_SUBRANGE
    draws = F.floor(expected_draws + uniform(F.lit(seed), "position")).cast("int")
    samples = (
        keys.select(
            "range", "position", n_subranges.alias("pieces"), draws.alias("draws")
        )
        .filter("draws > 0")
        .groupBy("range", "pieces", "position")
        .agg(
            F.least(F.sum("draws"), F.lit(_SAMPLES_PER_SUBRANGE))
            .cast("int")
            .alias("draws")
        )
        .groupBy("range", "pieces")
        .agg(
            F.flatten(F.collect_list(F.array_repeat("position", "draws"))).alias(
                "sample"
            )
        )
    )
    cuts = let(
        F.sort_array("sample"), lambda sample: _quantile_cuts(sample, F.col("pieces"))
    )
    splitters, metrics = materialize_with_metrics(
        samples.select("range", cuts.alias("cuts")),
        size=F.sum(F.octet_length(F.to_json("cuts"))),
    )
    return (
        F.broadcast(splitters)
        if (metrics["size"] or 0) <= _BROADCAST_BYTES
        else splitters
    )


def _quantile_cuts(sample: Column, n_subranges: Column) -> Column:
    """Split before each quantile's key, or within the key if it spans an adjacent quantile."""

    def quantile(index: Column) -> Column:
        return F.get(
            sample, F.floor((F.size(sample) - 1) * index / n_subranges).cast("int")
        )

    def build_splitter(index: Column) -> Column:
        current = quantile(index)
        lower = quantile(index - 1)
        upper = quantile(index + 1)
        is_hot_key = current["key"].eqNullSafe(lower["key"]) | current[
            "key"
        ].eqNullSafe(upper["key"])
        return F.struct(
            current["key"].alias("key"), F.when(is_hot_key, current["id"]).alias("id")
        )

    return F.transform(F.sequence(F.lit(1), n_subranges - 1), build_splitter)


def _assign_subranges(rows: DataFrame, splitters: DataFrame) -> DataFrame:
    """Assign rows to subranges. Appending two digits keeps the range ids in key order."""
    subrange_idx = F.array_size(F.filter("cuts", lambda cut: cut <= F.col("position")))
    range_id = F.concat_ws("", "range", F.lpad(subrange_idx.cast("string"), 2, "0"))
    return (
        rows.join(splitters, "range", "left").withColumn("range", range_id).drop("cuts")
    )


def _assign_ranges_to_shards(
    ranges: DataFrame, n_shards: int, total: int, tolerance: float
) -> DataFrame:
    """Assign each range to the shard that contains its midpoint. This sorts ranges, not rows.

    Ranges that share a key are assigned as one group if their total size is within ``tolerance``.
    """
    running_window = Window.partitionBy(F.lit(0)).orderBy("range")
    group_window = Window.partitionBy("bundle")
    is_new_key = ~F.lag("last_key").over(running_window).eqNullSafe(F.col("first_key"))
    grouped = ranges.withColumns(
        {"end": F.sum("size").over(running_window), "starts_key": is_new_key}
    )
    grouped = grouped.withColumn(
        "bundle", F.count_if("starts_key").over(running_window)
    )

    group_size = F.sum("size").over(group_window)
    group_midpoint = F.when(
        group_size <= tolerance, F.max("end").over(group_window) - group_size / 2
    )
    midpoint = F.coalesce(group_midpoint, F.col("end") - F.col("size") / 2)
    assigned = grouped.withColumn(
        "shard", F.floor(midpoint / total * n_shards).cast("int")
    )
    first_slot = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("rows")
    return prepare_join_side(
        assigned.select("range", "shard", first_slot.alias("first_slot"))
    )
