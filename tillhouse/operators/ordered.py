"""Row numbering, as-of matching and ordered concatenation, with skewed groups split across tasks.

``order_by`` is always a list of plain ascending columns that ends in a unique tiebreaker; see
``nulls_last``. ``slice_rows`` is the row count threshold for splitting a group into slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.slices import (
    CARRIED,
    SLICE,
    SLICE_ROWS,
    slice_hot_groups,
    sort_key,
)

# An aggregate function that can merge its own partial results (sum, min, max), and its input column.
AggregateSpec = tuple[Callable[[Column], Column], Column]

# Without keys, the whole table is a single hot group, so it uses a much lower slicing threshold.
_TABLE_SLICE_ROWS = 100


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_column: str,
    *,
    descending: bool = False,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add consecutive 1-based row numbers per key, or across the whole table if ``keys`` is empty."""
    sort_columns = [column.desc() for column in order_by] if descending else order_by
    slices = slice_hot_groups(
        df, keys, order_by, slice_rows if keys else _TABLE_SLICE_ROWS
    )
    if slices is None:
        window = Window.partitionBy(*keys).orderBy(*sort_columns)
        return df.withColumn(output_column, F.row_number().over(window).cast("bigint"))
    slice_offsets = slices.carried_in(df, F.count("*"), F.sum, descending=descending)
    slice_row_number = F.row_number().over(
        Window.partitionBy(*keys, SLICE).orderBy(*sort_columns)
    )
    sliced = slices.assign(df).join(slice_offsets, SLICE, "left")
    return sliced.withColumn(
        output_column, null_to_zero(CARRIED) + slice_row_number
    ).drop(SLICE, CARRIED)


def match_next_end(
    events: DataFrame, keys: Sequence[str], *, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Find the earliest end event at or after each timestamp per key (a forward as-of match).

    ``events`` has the keys, ``ts`` and the flags ``is_start`` and ``is_end``. The result has one
    such row per distinct key and timestamp, plus ``next_end``. A running minimum in reverse time
    order avoids joining start events to end events.
    """
    end_ts = F.when(F.col("is_end"), F.col("ts"))
    deduplicated = events.groupBy(*keys, "ts").agg(
        F.max("is_start").alias("is_start"), F.max("is_end").alias("is_end")
    )

    def find_next_end(*partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(F.desc("ts"))
        return F.min(end_ts).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    slices = slice_hot_groups(events, keys, [F.col("ts")], slice_rows)
    if slices is None:
        return deduplicated.withColumn("next_end", find_next_end(*keys))
    later_slice_ends = slices.carried_in(events, F.min(end_ts), F.min, descending=True)
    next_end = F.least(find_next_end(*keys, SLICE), CARRIED)
    sliced = slices.assign(deduplicated).join(later_slice_ends, SLICE, "left")
    return sliced.withColumn("next_end", next_end).drop(SLICE, CARRIED)


def concat_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    text_columns: Mapping[str, Column],
    separator: str,
    *,
    totals: Mapping[str, AggregateSpec] | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return one row per key, concatenating each text column in order and aggregating ``totals``.

    Nulls are skipped, and the result is null if all values are null. Skewed groups are sorted and
    concatenated per slice first, so the final task receives only the partial strings.
    """
    totals = totals or {}
    slices = slice_hot_groups(df, keys, order_by, slice_rows)
    if slices is not None:
        df = _concat_texts(
            slices.assign(df), [*keys, SLICE], order_by, text_columns, separator, totals
        )
        order_by = [F.col(SLICE)]
        text_columns = {name: F.col(name) for name in text_columns}
        totals = {
            name: (agg_func, F.col(name)) for name, (agg_func, _) in totals.items()
        }
    return _concat_texts(df, keys, order_by, text_columns, separator, totals)


def _concat_texts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    text_columns: Mapping[str, Column],
    separator: str,
    totals: Mapping[str, AggregateSpec],
) -> DataFrame:
    item = F.struct(
        sort_key(order_by),
        *[column.alias(name) for name, column in text_columns.items()],
    )
    grouped = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(item)).alias("_items"),
        *[agg_func(column).alias(name) for name, (agg_func, column) in totals.items()],
    )

    def concat_values(name: str) -> Column:
        values = F.col("_items")[name]
        return F.when(
            F.array_max(values).isNotNull(), F.array_join(values, separator)
        ).alias(name)

    return grouped.select(*keys, *map(concat_values, text_columns), *totals)
