"""Order-preserving salting for operations that process each group's rows in sequence.

A window or ordered aggregate sends each group to a single task. This module splits a skewed group
into contiguous slices, so each slice can be sorted by its own task and needs only one aggregate
from the preceding slices. Boundaries are chosen by sampling; every row still belongs to exactly
one slice, so results do not depend on the sample. Slice assignment is a pure function of the row,
so a retried task sees the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.flags import null_to_false
from tillhouse.operators.columns import with_costly
from tillhouse.operators.spreading import shuffle_partitions
from tillhouse.sinks.scratch import materialize, materialize_with_metrics

SLICE = "_slice"
CARRIED = "_carried"

# Groups with fewer rows than this are not worth splitting.
SLICE_ROWS = 10_000

# Slice size scales with the table, leaving only a few slices per shuffle partition. The sample,
# boundary list and slice aggregates are therefore bounded by configuration, not by input size.
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 20

# Number of binary search steps used to assign a row to its slice.
_SEARCH_STEPS = 18

_PLACE = "_place"


def nulls_last(col_name: str) -> list[Column]:
    """Return plain ascending sort keys that order a column's nulls last."""
    return [F.isnull(col_name), F.col(col_name)]


def sort_key(order_by: Sequence[Column]) -> Column:
    """Combine ascending sort keys into a single comparable struct."""
    return F.struct(*[column.alias(f"key_{i}") for i, column in enumerate(order_by)])


@dataclass(frozen=True)
class SliceBoundaries:
    """The boundaries at which skewed groups are split.

    ``cuts`` is one materialized row holding the sorted boundary values of the key ``place``. Tasks
    read it through a scalar subquery, so the query plan is independent of the number of boundaries.
    """

    place: Column
    cuts: DataFrame

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column, which is null for groups that are not split.

        Slice ``2n + 1`` starts at boundary ``n``. If that is the group's first boundary, the rows
        before it form slice ``2n``. Slice ids thus follow the sort order and are unique across groups.
        """
        range_key = F.col(_PLACE)
        index = F.col(SLICE)
        boundaries = self.cuts.scalar()
        df = df.withColumns({_PLACE: self.place, SLICE: F.lit(0)})
        # Binary search for the number of boundaries at or before the row, one bit per projection.
        # A higher-order function would not use codegen and would be ten times slower.
        for step in (2**bit for bit in reversed(range(_SEARCH_STEPS))):
            should_advance = null_to_false(
                F.get(boundaries, index + (step - 1)) <= range_key
            )
            df = df.withColumn(SLICE, index + step * should_advance.cast("int"))
        has_lower_bound = F.get(boundaries, index - 1)["group"] == range_key["group"]
        has_upper_bound = F.get(boundaries, index)["group"] == range_key["group"]
        slice_id = F.when(has_lower_bound, 2 * index - 1).when(
            has_upper_bound, 2 * index
        )
        # The optimizer traces join keys back through projections, doubling the expression each time.
        return with_costly(df, SLICE, slice_id).drop(_PLACE)

    def carried_in(
        self,
        df: DataFrame,
        agg_expr: Column,
        merge: Callable[[str], Column],
        *,
        descending: bool,
    ) -> DataFrame:
        """For each ``SLICE``, compute ``agg_expr`` over its group's preceding slices as ``CARRIED``.

        ``merge`` combines the partial aggregates. The result is broadcast because the number of
        slices is bounded.
        """
        totals_df = self.assign(df).groupBy(SLICE).agg(agg_expr.alias("total"))
        group_key = F.get(self.cuts.scalar(), F.shiftright(SLICE, 1))["group"]
        window = Window.partitionBy("group").orderBy(
            F.desc(SLICE) if descending else SLICE
        )
        prefix_agg = merge("total").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_df = totals_df.withColumn("group", group_key).select(
            SLICE, prefix_agg.alias(CARRIED)
        )
        return F.broadcast(materialize(prefix_df))


def slice_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    slice_rows: int = SLICE_ROWS,
) -> SliceBoundaries | None:
    """Compute slice boundaries, or return None if no group is large enough to split.

    Reads only the key and sort columns.
    """
    row_count = df.count()
    if row_count <= slice_rows:
        return None
    target_slices = _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    # The search supports four times the target boundary count, leaving room for sampling variance.
    slice_rows = max(
        slice_rows, row_count / min(target_slices, 2 ** (_SEARCH_STEPS - 2))
    )
    group_key = F.struct(*keys) if keys else F.lit(0)
    range_key = F.struct(group_key.alias("group"), sort_key(order_by).alias("order"))
    sample_df = df.select(range_key.alias(_PLACE)).sample(
        min(1.0, _SAMPLES_PER_SLICE / slice_rows), 0
    )
    group_boundaries = F.filter(
        F.sort_array(F.collect_list(_PLACE)),
        lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0,
    )
    boundaries_df, metrics = materialize_with_metrics(
        sample_df.groupBy(F.col(_PLACE)["group"])
        .agg(group_boundaries.alias("cuts"))
        .select(F.explode("cuts").alias("cut"))
        .agg(F.sort_array(F.collect_list("cut")).alias("cuts")),
        count=F.max(F.size("cuts")),
    )
    return SliceBoundaries(range_key, boundaries_df) if metrics["count"] else None
