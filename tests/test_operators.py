"""Test the generic operators against brute-force Python implementations."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    parse_datetime,
    configured,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tillhouse.operators import (
    columns,
    expanding,
    flatten,
    graphs,
    joins,
    ordered,
    picking,
)
from tillhouse.operators.slices import nulls_last
from tillhouse.sinks.scratch import materialize

# The first size splits no groups; the others split hot groups into small and large slices.
SLICE_SIZES = [1_000_000, 5, 150]


@pytest.fixture(scope="module")
def steps():
    """Return (key, weight, id, text) rows, about a third with a hot key and a third with null."""
    rng = random.Random(7)
    return [
        (
            rng.choice(["hot", None, f"cold-{rng.randrange(200)}"]),
            rng.choice([None, 0, 1, 1, 1, 2]),
            f"{rng.random():.9f}",
            rng.choice([None, "", "a", "b", "ü"]),
        )
        for _ in range(1500)
    ]


def group_sorted_steps(steps) -> dict:
    groups = defaultdict(list)
    for step in sorted(steps, key=lambda s: (s[1] is None, s[1] or 0, s[2])):
        groups[step[0]].append(step)
    return groups


def create_steps_df(spark, steps):
    return spark.createDataFrame(
        steps, "key string, weight int, id string, text string"
    )


@pytest.mark.parametrize("slice_rows", SLICE_SIZES)
@pytest.mark.parametrize("descending", [False, True])
def test_number_rows_within_groups(spark, steps, slice_rows, descending):
    order_by = [*nulls_last("weight"), F.col("id")]
    numbered_df = ordered.number_rows(
        create_steps_df(spark, steps),
        ["key"],
        order_by,
        "n",
        descending=descending,
        slice_rows=slice_rows,
    )
    groups = [
        group[:: -1 if descending else 1]
        for group in group_sorted_steps(steps).values()
    ]
    expected = [(step[2], n) for group in groups for n, step in enumerate(group, 1)]
    assert collect_sorted_rows(numbered_df, "id", "n") == sorted(expected)


def test_number_rows_without_partition_keys(spark, steps):
    numbered_df = ordered.number_rows(
        create_steps_df(spark, steps), [], [F.col("id")], "n"
    )
    assert collect_sorted_rows(numbered_df, "n", "id") == list(
        enumerate(sorted(step[2] for step in steps), 1)
    )


@pytest.mark.parametrize("slice_rows", SLICE_SIZES)
def test_strings_are_concatenated_in_order(spark, steps, slice_rows):
    concatenated_df = ordered.concat_in_order(
        create_steps_df(spark, steps),
        ["key"],
        [*nulls_last("weight"), F.col("id")],
        {"texts": F.col("text"), "heavy": F.when(F.col("weight") == 2, F.col("id"))},
        "|",
        totals={"size": (F.sum, F.lit(1))},
        slice_rows=slice_rows,
    )

    def concat_non_null(texts):
        texts = [text for text in texts if text is not None]
        return "|".join(texts) if texts else None

    expected = {
        (
            key,
            concat_non_null(s[3] for s in group),
            concat_non_null(s[2] for s in group if s[1] == 2),
            len(group),
        )
        for key, group in group_sorted_steps(steps).items()
    }
    assert Counter(collect_sorted_rows(concatenated_df)) == Counter(expected)


@pytest.mark.parametrize("slice_rows", SLICE_SIZES)
@pytest.mark.parametrize("share_of_ends", [0.5, 0.01])
def test_start_events_match_next_end_event(spark, slice_rows, share_of_ends):
    rng = random.Random(11)
    events = [
        (
            rng.choice(["robot", f"shop-{rng.randrange(80)}"]),
            parse_datetime("2025-01-01") + timedelta(microseconds=rng.randrange(900)),
            rng.random() < share_of_ends,
        )
        for _ in range(1200)
    ]
    events_df = spark.createDataFrame(
        events, "key string, ts timestamp_ntz, is_end boolean"
    )
    events_df = events_df.withColumn("is_start", ~F.col("is_end"))
    matched_df = ordered.match_next_end(
        events_df, ["key"], slice_rows=slice_rows
    ).filter("is_start")
    expected = {
        (
            key,
            ts,
            min(
                (t for k, t, end in events if end and k == key and t >= ts),
                default=None,
            ),
        )
        for key, ts, is_end in events
        if not is_end
    }
    assert Counter(collect_sorted_rows(matched_df, "key", "ts", "next_end")) == Counter(
        expected
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_nth_per_key_is_independent_of_partitioning(spark, steps, partitions):
    df = create_steps_df(spark, steps).repartition(partitions)
    result_df = picking.nth_per_key(df, ["key"], [F.asc_nulls_last("weight"), "id"], 3)
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        g[2] for g in group_sorted_steps(steps).values() if len(g) > 2
    )


def test_joins_never_match_null_keys(spark):
    left_df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    right_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    duplicated_df = right_df.union(right_df)
    assert collect_sorted_rows(joins.join_lookup(left_df, right_df, "key")) == [
        (None, None),
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]
    assert collect_sorted_rows(joins.semi_join(left_df, duplicated_df, "key")) == [
        ("a",),
        ("a",),
    ]
    assert collect_sorted_rows(joins.anti_join(left_df, duplicated_df, "key")) == [
        ("b",)
    ]
    flagged_df = joins.with_match_flag(left_df, duplicated_df, "key", "known")
    assert collect_sorted_rows(flagged_df) == [
        (None, False),
        ("a", True),
        ("a", True),
        ("b", False),
    ]


def test_rows_are_repeated_across_chunks(spark):
    counts = [("none", 0), ("one", 1), ("chunk", 10_000), ("many", 25_001)]
    repeated_df = expanding.repeat_rows(
        spark.createDataFrame(counts, "name string, n bigint"), "n"
    )
    assert collect_sorted_rows(repeated_df.groupBy("name").count()) == sorted(
        counts[1:]
    )


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_trace_to_roots_handles_deep_wide_and_malformed_trees(spark, batch_rows):
    rng = random.Random(3)
    parents = {0: None} | {node: node - 1 for node in range(1, 70)}
    parents |= {100: 999} | {
        node: rng.choice([100, rng.randrange(100, node)]) for node in range(101, 300)
    }
    cycles = {400: 400, 401: 402, 402: 403, 403: 401, 404: 401}
    nodes = [(node, parent, node % 7) for node, parent in (parents | cycles).items()]
    nodes_df = spark.createDataFrame(nodes, "node int, parent int, weight bigint")
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        traced_df = graphs.trace_to_roots(nodes_df)

    def get_path_to_root(node):
        return [node, *get_path_to_root(parents[node])] if node in parents else []

    paths = [get_path_to_root(node) for node in parents]
    expected = [
        (p[0], p[-1], parents[p[-1]], len(p) - 1, sum(n % 7 for n in p)) for p in paths
    ]
    assert (
        collect_sorted_rows(
            traced_df, "node", "root", "root_parent", "depth", "path_weight"
        )
        == expected
    )


def test_trees_within_one_batch_are_traced_without_shuffle(spark):
    nodes_df = spark.range(4000, numPartitions=4).selectExpr(
        "id as node", "if(id % 500 > 0, id - 1, null) as parent", "2 as weight"
    )
    results = []
    assert (
        count_shuffled_rows(
            spark, lambda: results.append(graphs.trace_to_roots(nodes_df))
        )
        == 0
    )
    expected = [(n, n - n % 500, n % 500, 2 * (n % 500 + 1)) for n in range(4000)]
    assert (
        collect_sorted_rows(results[0], "node", "root", "depth", "path_weight")
        == expected
    )


def test_connected_components_of_long_path_star_and_random_edges(spark):
    rng = random.Random(5)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((250, n) for n in range(200, 300)),
        (900, 900),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    min_labels = {node: node for edge in edges for node in edge}
    for _ in min_labels:
        for a, b in edges:
            min_labels[a] = min_labels[b] = min(min_labels[a], min_labels[b])
    labels_df = graphs.connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    )
    assert collect_sorted_rows(labels_df) == sorted(
        (node, label) for node, label in min_labels.items() if node != label
    )


def test_groom_matches_column_names_and_prefixes_literally(spark):
    df = spark.range(1).select(
        *[F.lit(1).alias(c) for c in ("utm_a", "utmXa", "UTM_b", "Skip", "a.b")]
    )
    assert columns.groom(df, ["sKIP", "absent"], ["utm_"]).columns == [
        "utmXa",
        "UTM_b",
        "a.b",
    ]


def test_prefix_columns_preserves_types(spark):
    df = spark.createDataFrame(
        [("k", parse_datetime("2025-01-01"), "", " ", 0, 1)],
        "k t Empty blank n id".split(),
    )
    prefixed_df = columns.prefix_columns(
        df, "p", key="k", local_time="t", exclude=["ID"]
    )
    expected = {
        "k": "k",
        "p_at_pt": parse_datetime("2025-01-01"),
        "p_empty": None,
        "p_blank": " ",
        "p_n": 0,
    }
    assert prefixed_df.first().asDict() == expected


@pytest.fixture(scope="module")
def documents(spark):
    # Synthetic test data, including the malformed documents.
    json_strings = [
        '{"a-b":null,"a_b":"later","A":{"b":1.50},"it\'s":[[true],{}]}',
        '{"a":{"B":null,"b":null},"big":1e400}',
        '{"d":' * 40 + '"deep"' + "}" * 40,
        '{"a":{"b":1}',
        '{"a":NaN}',
        '[{"a":1}]',
        None,
    ]
    return spark.createDataFrame(list(enumerate(json_strings)), "id int, doc string")


def test_paths_are_counted_once_per_document(documents):
    assert collect_sorted_rows(flatten.count_paths(documents, "doc")) == [
        ("a-b", "a_b", 1, 1),
        ("a.b", "a_b", 2, 1),
        ("a_b", "a_b", 1, 0),
        ("big", "big", 1, 0),
        (".".join("d" * 40), "_".join("d" * 40), 1, 0),
        ("it's[0][0]", "its_0_0", 1, 0),
    ]


def test_flatten_preserves_row_count_and_number_formatting(documents):
    flattened = flatten.FlattenedJson(documents, "id", "doc")
    assert flattened.wide().count() == documents.count()
    assert collect_sorted_rows(flattened.filled_cells()) == [
        (0, "a_b", "1.50"),
        (0, "its_0_0", "true"),
        (1, "big", "1e400"),
        (2, "_".join("d" * 40), "deep"),
        (5, "0_a", "1"),
    ]


def test_keys_with_special_characters_can_be_flattened_and_materialized(spark):
    # Synthetic test data: edge-case keys and a string truncated inside a surrogate pair.
    json_str = json.dumps({"": 1, "a b,c": 2, "x[y]": [3], "`": 4, "é": "cut \ud83d"})
    documents_df = spark.createDataFrame([(0, json_str)], "id int, doc string")
    materialized_df = materialize(
        flatten.FlattenedJson(documents_df, "id", "doc").wide()
    )
    expected = {"": "1", "a b,c": "2", "x[y]_0": "3", "`": "4", "é": "cut ?"}
    assert materialized_df.first().asDict() == {"id": 0, **expected}
    assert ("x[y][0]", "x_y_0", 1, 0) in collect_sorted_rows(
        flatten.count_paths(documents_df, "doc")
    )


def test_deeply_nested_json_keeps_all_paths_unless_malformed(spark):
    depth = 20_000
    nested = '"d":[{' * depth + '"end":1.0' + "}]" * depth
    doc = '{"top":"[\\"{","same":[1],"same":[],' + nested + "}"
    docs = [
        doc,
        doc[:-1],
        doc + "]",
        doc + "{}",
        doc.replace("1.0", "1.0,"),
        doc[:-1] + "]",
    ]
    documents_df = spark.createDataFrame(list(enumerate(docs)), "id int, doc string")
    cells_df = flatten.FlattenedJson(documents_df, "id", "doc").filled_cells()
    assert collect_sorted_rows(cells_df) == [
        (0, "d_0_" * depth + "end", "1.0"),
        (0, "top", '["{'),
    ]
    paths = collect_sorted_rows(
        flatten.count_paths(documents_df, "doc"), "path", "documents"
    )
    assert paths == [("d[0]." * depth + "end", 1), ("top", 1)]
