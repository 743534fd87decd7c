"""Tests that residue-based scores are exact and mined triples match a brute-force ranking."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    run_sql_definition,
    plans_run,
    collect_sorted_rows,
)
from tillhouse.llm import queries, residues
from tillhouse.llm.negatives import MiningConfig, mine_hard_negatives

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label string"
IS_ANCHOR = "vec_id % 5 = 0"


def reference_hard_negatives(
    rows: list[tuple], config: MiningConfig = MiningConfig()
) -> list[tuple]:
    quantized = {
        n: ([math.floor(config.scale * x) for x in v], label) for n, v, label in rows
    }
    triples = []
    for anchor_id, (anchor_vector, anchor_label) in quantized.items():
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector, strict=False)),
                candidate_id,
                label == anchor_label,
            )
            for candidate_id, (vector, label) in quantized.items()
            if candidate_id != anchor_id and anchor_id % 5 == 0
        )
        positives = [
            (candidate_id, -score)
            for score, candidate_id, is_positive in ranked
            if is_positive
        ]
        for positive_id, positive_score in positives[: config.positives]:
            eligible_negatives = [
                (candidate_id, positive_score, -score)
                for score, candidate_id, is_positive in ranked
                if not is_positive
                and config.min_percent * positive_score
                <= -100 * score
                <= config.max_percent * positive_score
            ]
            ranked_negatives = enumerate(eligible_negatives[: config.negatives], 1)
            triples += [
                (anchor_id, positive_id, rank, *negative)
                for rank, negative in ranked_negatives
            ]
    return sorted(triples)


def collect_hard_negatives(
    spark, rows: list[tuple], config: MiningConfig = MiningConfig()
) -> list[tuple]:
    df = with_conflicting_columns(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), "id vector pool score rank is_anchor"
    )
    return collect_sorted_rows(mine_hard_negatives(df, F.expr(IS_ANCHOR), config))


@pytest.mark.parametrize(
    ("largest", "width"),
    [(0, 3), (5, 0), (3, 4), (125, 5000), (10**5, 64), (2 * 10**9, 2)],
)
def test_residue_inner_products_match_python_integer_arithmetic(largest, width):
    left, right = np.random.default_rng(0).integers(
        -largest, largest + 1, (2, 12, width)
    )
    left[0], right[0], right[1] = largest, largest, -largest
    primes = residues.select_primes(left, right)
    operands = (residues.compute_residues(matrix, primes) for matrix in (left, right))
    actual = residues.inner_products(*operands, primes)
    assert actual.tolist() == (left.astype(object) @ right.astype(object).T).tolist()


def test_rejects_inner_products_that_overflow_int64():
    with pytest.raises(OverflowError, match="smaller scale"):
        residues.select_primes(np.array([[2**32]]), np.array([[2**31]]))


@pytest.mark.parametrize(
    "rules",
    [
        MiningConfig(),
        MiningConfig(2, 3, 0, 100, scale=2, tile_rows=7),
        MiningConfig(scale=2**28),
    ],
)
def test_triples_match_brute_force_with_skewed_labels_and_duplicate_vectors(
    spark, rules
):
    rng = random.Random(1)
    vectors = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(150)]
    labels = ["common"] * 8 + list("abcdefgh")
    rows = [
        (n - 20, vectors[n if n % 3 else 0], rng.choice(labels)) for n in range(150)
    ]
    assert (
        collect_hard_negatives(spark, rows, rules)
        == reference_hard_negatives(rows, rules)
        != []
    )


def test_score_range_bounds_are_inclusive(spark):
    scores = {1: 91, 2: 90, 3: 90, 4: 30, 6: 29}
    rows = [(0, [1.0], "a"), (7, [100.0], "a"), (8, [-100.0], "a"), (9, [-50.0], "b")]
    rows += [(n, [float(score)], "b") for n, score in scores.items()]
    assert collect_hard_negatives(spark, rows, MiningConfig(scale=1)) == [
        (0, 7, 1, 2, 100, 90),
        (0, 7, 2, 3, 100, 90),
        (0, 7, 3, 4, 100, 30),
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 1.0], "a"),
        (1, [1.0, 1.0, 9.0], "a"),
        (2, [1.0], "b"),
        (3, [], "a"),
    ]
    valid_rows += [(4, [0.0, 0.0], "b"), (5, [0.5] * 3000, "alone")]
    invalid_rows = [
        (None, [1.0], "b"),
        (10, None, "a"),
        (11, [1.0], None),
        (12, [1.0, None], "b"),
    ]
    invalid_rows += [(13, [1.0, math.nan], "b"), (14, [1.0, -math.inf], "b")]
    duplicates = [*valid_rows, (2, [1.5], "c")]
    assert (
        collect_hard_negatives(spark, [*valid_rows, *invalid_rows, *duplicates])
        == reference_hard_negatives(valid_rows)
        != []
    )
    assert (
        collect_hard_negatives(spark, invalid_rows)
        == collect_hard_negatives(spark, [])
        == collect_hard_negatives(spark, valid_rows[1:3])
        == []
    )


def test_triples_match_sql_on_sample_embeddings(spark, samples):
    with plans_run(spark) as plans:
        actual = queries.training_triples(spark, str(samples / "sf0.1")).toArrow()
    assert_same_rows(actual, run_sql_definition("training_triples", samples / "sf0.1"))
    assert actual.num_rows > 0
    assert_scalable_plan("\n".join(plans))
