"""Data quality tests, declared alongside the models and evaluated together.

Each test counts failures and passes if the count is zero. A failing test never stops the others.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.flags import null_to_false
from tillhouse.functions.numbers import null_to_zero, safe_divide
from tillhouse.operators.columns import union_by_name
from tillhouse.quality import checks
from tillhouse.relations import Model, Relation, Run

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Expectation:
    """A data quality test on the first relation in ``relations``.

    ``failures`` returns an aggregate expression, which is evaluated on the output of ``prepare``.
    Tests without ``prepare`` run directly on the table under test and share a single scan of it.
    """

    relations: tuple[Relation, ...]
    test: str
    column: str
    failures: Callable[[], Column]
    prepare: Callable[..., DataFrame] | None = None


def not_null(relation: Relation, column: str) -> Expectation:
    """Expect no nulls in the column. Each null counts as a failure."""
    return Expectation(
        (relation,), "not_null", column, lambda: F.count_if(F.isnull(column))
    )


def not_null_proportion(
    relation: Relation, column: str, at_least: float
) -> Expectation:
    """Report one failure if the proportion of non-null values is below ``at_least``."""

    def failures() -> Column:
        return null_to_false(safe_divide(F.count(column), F.count("*")) < at_least)

    return Expectation((relation,), "not_null_proportion", column, failures)


def min_rows(relation: Relation, min_count: int) -> Expectation:
    """Report one failure if the row count is below ``min_count``, e.g. after a partial load."""
    return Expectation((relation,), "min_rows", "*", lambda: F.count("*") < min_count)


def accepted_values(
    relation: Relation, column: str, values: Sequence[object]
) -> Expectation:
    """Report a failure for each row whose non-null value is not in ``values``."""

    def failures() -> Column:
        return F.count_if(checks.not_in_accepted_values(F.col(column), values))

    return Expectation((relation,), "accepted_values", column, failures)


def accepted_range(
    relation: Relation, column: str, low: float | None = None, high: float | None = None
) -> Expectation:
    """Report a failure for each row whose value is outside the given bounds."""

    def failures() -> Column:
        return F.count_if(checks.out_of_range(F.col(column), low, high))

    return Expectation((relation,), "accepted_range", column, failures)


def both_values(relation: Relation, column: str) -> Expectation:
    """Report one failure unless the column contains both true and false."""

    def failures() -> Column:
        return ~null_to_false(F.max(column) & ~F.min(column))

    return Expectation((relation,), "both_values", column, failures)


def unique(relation: Relation, column: str) -> Expectation:
    """Expect unique values. Each duplicated non-null value counts as one failure."""

    def prepare(df: DataFrame) -> DataFrame:
        return checks.find_duplicate_values(df, column)

    return Expectation((relation,), "unique", column, lambda: F.count("*"), prepare)


def relationships(
    relation: Relation, column: str, parent: Relation, parent_key: str | None = None
) -> Expectation:
    """Fail each row with an orphaned non-null foreign key. ``parent_key`` defaults to ``column``."""

    def prepare(df: DataFrame, parent_df: DataFrame) -> DataFrame:
        return checks.orphan_values(df, column, parent_df, parent_key or column)

    def failures() -> Column:
        return null_to_zero(F.sum("orphan_rows"))

    return Expectation((relation, parent), "relationships", column, failures, prepare)


def orphan_percent(
    relation: Relation, column: str, parent: Relation, parent_key: str | None = None
) -> Expectation:
    """Report one failure per whole percent of orphaned rows; a lenient ``relationships``."""

    def prepare(df: DataFrame, parent_df: DataFrame) -> DataFrame:
        return checks.orphan_share(df, column, parent_df, parent_key or column)

    def failures() -> Column:
        return F.max("missing_percent")

    return Expectation((relation, parent), "orphan_percent", column, failures, prepare)


def equal_rowcount(relation: Relation, other: Relation) -> Expectation:
    """Report one failure if the two tables have different row counts."""

    def prepare(df: DataFrame, other_df: DataFrame) -> DataFrame:
        return df.select(F.lit(1).alias("surplus")).union(other_df.select(F.lit(-1)))

    def failures() -> Column:
        return null_to_zero(F.sum("surplus")) != 0

    return Expectation((relation, other), "equal_rowcount", "*", failures, prepare)


def evaluate(run: Run, expectations: Sequence[Expectation]) -> DataFrame:
    """Return one row per test: ``model``, ``test``, ``column_name``, ``failures``, ``passed``."""
    expectations_by_input = defaultdict(list)
    for expectation in expectations:
        expectations_by_input[expectation.relations, expectation.prepare].append(
            expectation
        )
    outcomes = []
    for (relations, prepare), group in expectations_by_input.items():
        input_dfs = [run.read(relation) for relation in relations]
        df = prepare(*input_dfs) if prepare else input_dfs[0]
        outcomes.append(df.agg(F.array(*map(_outcome, group)).alias("outcomes")))
    return (
        union_by_name(outcomes)
        .select(F.inline("outcomes"))
        .withColumn("passed", F.col("failures") == 0)
    )


def record_outcomes(run: Run, name: str, outcomes: DataFrame) -> DataFrame:
    """Log failures and write outcomes to table ``name``, with overall status as commit metadata."""
    arrow_table = outcomes.toArrow()
    failed = [outcome for outcome in arrow_table.to_pylist() if not outcome["passed"]]
    for outcome in failed:
        log.warning(
            "%(model)s.%(column_name)s fails %(test)s: %(failures)d failures", outcome
        )
    df = run.spark.createDataFrame(arrow_table, outcomes.schema).coalesce(1)
    return run.table(name).replace(
        df, {"passed": not failed, "failed_tests": len(failed)}
    )


def build_and_test(
    run: Run, model: Model, expectations: Sequence[Expectation]
) -> DataFrame:
    """Rebuild a model, write its test outcomes to ``<model>_tests`` and return the model's rows."""
    df = run.build(model)
    record_outcomes(run, f"{model.name}_tests", evaluate(run, expectations))
    return df


def _outcome(expectation: Expectation) -> Column:
    return F.struct(
        F.lit(expectation.relations[0].name).alias("model"),
        F.lit(expectation.test).alias("test"),
        F.lit(expectation.column).alias("column_name"),
        expectation.failures().cast("bigint").alias("failures"),
    )
