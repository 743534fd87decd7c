"""Mixing a corpus to target shares of tokens in several dimensions at once.

Tokens are summed per cell, which is a combination of, say, source, language and topic. Iterative
proportional fitting (Deming and Stephan, 1940) scales the cells to one dimension's targets after
the other until they meet all of them. A cell's scale is the probability with which its documents
are drawn. Only built-in functions are used, and only cells are iterated over.
"""

from __future__ import annotations

import logging
import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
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
from tillhouse.operators.joins import join_lookup
from tillhouse.sinks.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Lower-case strings that give away the topic of a text, for corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved", "terms of use"),
    "technical": ("api_key", "password", "function(", "import ", "#include"),
    "web": ("http://", "https://", "www.", "@"),
}
GENERAL_TOPIC = "general"

_CELLS_PER_TASK = 1_000_000
_ITERATIONS_PER_JOB = 4
# A job that leaves more than this share of the largest miss has made no headway.
_STALL_RATIO = 0.99


@dataclass(frozen=True)
class TemperedTarget:
    """Shares in proportion to a power of the tokens at hand: 1 keeps them, 0 makes them equal."""

    exponent: float


Target = TemperedTarget | Mapping[str | None, float]


def count_tokens(text: Column) -> Column:
    """The number of tokens between white space. A null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def classify_topic(
    text: Column, cues: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """The first topic with a cue anywhere in the text; ``general`` for other and null texts."""

    def first_topic(lowered: Column) -> Column:
        found = [
            F.when(reduce(operator.or_, map(lowered.contains, strings)), topic)
            for topic, strings in cues.items()
        ]
        return F.coalesce(*found, F.lit(GENERAL_TOPIC))

    return let(F.lower(text), first_topic)


def rake_probabilities(
    rows: DataFrame,
    targets: Mapping[str, Target],
    *,
    tokens: Column,
    keep_share: float,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Calibrate a ``probability`` for each ``cell``, given with its ``documents`` and ``tokens``.

    ``targets`` maps a column to the shares wanted for its values, and a cell is the array of those
    values as text. The draw is to hold ``keep_share`` of all tokens. Stated weights are scaled to
    sum to 1 over the values that have tokens; a value without a weight is left out of the mix.
    Null is a value like any other, and null or negative tokens count as 0.

    No document is drawn twice, so probabilities stop at 1 and other cells make up for that where
    they can. The fit goes on until every value is within ``tolerance`` of its target or is taken
    whole. If the targets conflict, it ends when it stops moving, closest to the last dimension's.
    Targets that are missed are logged, and ``marginals`` shows them. An empty table has no cells.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "give at least one dimension, and a share above 0 and at most 1"
        )
    counted = rows.groupBy(_cell_key(list(targets)).alias("cell")).agg(
        F.count("*").alias("documents"),
        F.sum(F.greatest(tokens, F.lit(0))).alias("tokens"),
    )
    cells, found = materialize_with_metrics(
        counted, n=F.count("*"), tokens=F.sum("tokens")
    )
    budget = keep_share * (found["tokens"] or 0)

    fit = cells.withColumns(
        {"scale": F.lit(keep_share), "wanted": F.array().cast("array<double>")}
    )
    for dimension, target in enumerate(targets.values()):
        wanted = _allocate_token_budget(cells, dimension, target, budget)
        joined = fit.join(wanted, F.col("cell")[dimension].eqNullSafe(F.col("value")))
        fit = joined.withColumn("wanted", F.array_append("wanted", F.col("goal")))
        fit = fit.drop("value", "goal")

    tasks = max(1, math.ceil(found["n"] / _CELLS_PER_TASK))
    fit = _iterate_until_converged(fit, range(len(targets)), tasks, tolerance)
    return fit.select(
        "cell", "documents", "tokens", "wanted", _probability().alias("probability")
    )


def sample_rows(
    rows: DataFrame,
    cells: DataFrame,
    dimensions: Sequence[str],
    *,
    identity: Column,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``probability`` from the cells of ``rake``, and whether it is ``selected``.

    The draw depends on ``seed`` and ``identity`` alone, so it is the same in every run, and
    repeated rows share their fate. A row of an unknown cell has probability 0. Columns of those two
    names are replaced.
    """

    def digest(cell: Column) -> Column:
        return F.unhex(F.md5(F.to_json(cell)))

    chances = prepare_join_side(
        cells.select(digest(F.col("cell")).alias("cell"), "probability")
    )
    drawn = pack_columns(
        rows, cell=digest(_cell_key(dimensions)), luck=uniform(F.lit(seed), identity)
    )
    probability = F.coalesce("probability", F.lit(0.0))
    return unpack_columns(
        join_lookup(drawn, chances, "cell"),
        probability=probability,
        selected=F.col("luck") < probability,
    )


def compute_marginals(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Per dimension and value, the tokens that are ``available``, ``wanted`` and ``expected``."""
    values = cells.select("*", F.posexplode("cell").alias("place", "value"))
    return values.groupBy(
        F.get(F.lit(list(dimensions)), "place").alias("dimension"), "value"
    ).agg(
        F.sum("tokens").alias("available"),
        F.max(F.get("wanted", "place")).alias("wanted"),
        F.sum(F.col("tokens") * F.col("probability")).alias("expected"),
    )


def _cell_key(dimensions: Sequence[str]) -> Column:
    return F.array(*(F.col(name).cast("string") for name in dimensions))


def _probability() -> Column:
    return F.least("scale", F.lit(1.0))


def _allocate_token_budget(
    cells: DataFrame, dimension: int, target: Target, budget: float
) -> DataFrame:
    """Divide the budget among the values of one dimension."""
    values = cells.groupBy(F.col("cell")[dimension].alias("value")).agg(
        F.sum("tokens").alias("n")
    )
    if isinstance(target, TemperedTarget):
        weight = F.pow("n", F.lit(target.exponent))
    elif all(share >= 0 for share in target.values()):
        stated = (
            F.when(F.col("value").eqNullSafe(v), float(s)) for v, s in target.items()
        )
        weight = F.coalesce(*stated, F.lit(0.0))
    else:
        raise ValueError("target weights cannot be negative")
    weighted = values.select(
        "value", F.when(F.col("n") > 0, weight).otherwise(0.0).alias("weight")
    )
    weighted, found = materialize_with_metrics(weighted, total=F.sum("weight"))
    goal = F.col("weight") * budget / (found["total"] or 1.0)
    return weighted.select("value", goal.alias("goal"))


def _iterate_until_converged(
    fit: DataFrame, dimensions: range, tasks: int, tolerance: float
) -> DataFrame:
    def largest_miss(goal: Callable[[int], Column]) -> Column:
        misses = (
            F.abs(F.try_divide(_expected_tokens(n), goal(n)) - 1) for n in dimensions
        )
        return F.greatest(F.lit(0.0), *misses)

    measures = {
        "move": F.abs(_probability() - F.col("before")),
        "miss": largest_miss(_achievable_tokens),
        "shortfall": largest_miss(lambda dimension: F.col("wanted")[dimension]),
    }
    largest = {name: F.coalesce(F.max(name), F.lit(0.0)) for name in measures}
    miss = math.inf
    while miss > tolerance:
        fit = fit.coalesce(tasks)
        for _ in range(_ITERATIONS_PER_JOB):
            fit = reduce(
                _scale_to_target, dimensions, fit.withColumn("before", _probability())
            )
        fit, now = materialize_with_metrics(fit.withColumns(measures), **largest)
        if now["move"] <= tolerance and now["miss"] > _STALL_RATIO * miss:
            break
        miss = now["miss"]
    if now["shortfall"] > tolerance:
        log.warning("the mix misses a target by %.3g%%", 100 * now["shortfall"])
    return fit


def _expected_tokens(dimension: int) -> Column:
    same_value = Window.partitionBy(F.col("cell")[dimension])
    return F.sum(F.col("tokens") * _probability()).over(same_value)


def _achievable_tokens(dimension: int) -> Column:
    """A value all of whose cells are taken whole can get no more."""
    same_value = Window.partitionBy(F.col("cell")[dimension])
    return F.least(F.col("wanted")[dimension], F.sum("tokens").over(same_value))


def _scale_to_target(fit: DataFrame, dimension: int) -> DataFrame:
    """One step of the fit."""
    factor = F.coalesce(
        F.try_divide(_achievable_tokens(dimension), _expected_tokens(dimension)),
        F.lit(0.0),
    )
    return fit.withColumn("scale", F.col("scale") * factor)
