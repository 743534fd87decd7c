"""Tests for shape-based JSON path discovery and wide tables, on synthetic, often malformed JSON."""

from __future__ import annotations

import json
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import plans_run, collect_sorted_rows
from tillhouse.operators.flatten import OVERFLOW_CELLS, FlattenedJson
from tillhouse.operators.shapes import extract_shapes

SCALARS = [
    0,
    7,
    -120,
    0.05,
    1.5e300,
    True,
    None,
    "",
    "12",
    "a:",
    '",',
    "\\",
    "é\n",
    "x,]}",
]


def generate_json_value(rng: random.Random, depth: int):
    members = [
        generate_json_value(rng, depth - 1)
        for _ in range(rng.randrange(4) if depth else 0)
    ]
    json_object = {str(rng.choice(SCALARS)): member for member in members}
    return (
        rng.choice([json_object, json_object, members])
        if depth
        else rng.choice(SCALARS)
    )


def outline(text: str | None):
    """Return the structure that determines a document's JSON paths: containers, keys and types."""

    def infer_structure(value):
        if isinstance(value, dict):
            return {key: infer_structure(member) for key, member in value.items()}
        return (
            list(map(infer_structure, value))
            if isinstance(value, list)
            else type(value)
        )

    try:
        root = json.loads(text or "", parse_int=float)
    except ValueError:
        return None
    return infer_structure(root) if isinstance(root, dict | list) else None


def test_extract_shapes_preserves_json_paths_and_validity():
    rng = random.Random(0)
    documents = [None, "", "12", '3{"a":1}', '{"a":007}', '"open', ',"b"}']
    for _ in range(20_000):
        separators = rng.choice([(",", ":"), (", ", ": "), (" ,\n", " : ")])
        text = json.dumps(
            generate_json_value(rng, rng.randrange(4)), separators=separators
        )
        pos = rng.randrange(len(text))
        mutated = (
            text[:pos]
            + rng.choice(['"', "\\", "0", "5", "\t", "é", ",", ""])
            + text[pos + 1 :]
        )
        documents.append(rng.choice([text, mutated]))
    shapes = extract_shapes(pa.array(["before", *documents, "after"])[1:-1]).to_pylist()
    assert list(map(outline, shapes)) == list(map(outline, documents))
    assert len(extract_shapes(pa.array([], pa.string()))) == 0


def test_task_metadata_has_few_distinct_shapes(samples):
    documents = pq.read_table(samples / "sf0.1" / "workflow_tasks.parquet")["metadata"]
    assert (
        len(extract_shapes(documents.combine_chunks()).unique()) < len(documents) / 20
    )


def test_wide_view_stores_overflow_columns_in_map(spark):
    df = spark.createDataFrame(
        [(1, '{"c":3,"a":1,"d":[4]}'), (2, '{"b":2}'), (3, None)]
    )
    wide_df = FlattenedJson(df, "_1", "_2", width=2).wide()
    assert wide_df.columns == ["_1", "a", "b", OVERFLOW_CELLS]
    assert sorted(map(tuple, wide_df.collect())) == [
        (1, "1", None, {"c": "3", "d_0": "4"}),
        (2, None, "2", {}),
        (3, None, None, {}),
    ]
    assert FlattenedJson(df, "_1", "_2", width=4).wide().columns == [
        "_1",
        "a",
        "b",
        "c",
        "d_0",
    ]


def test_column_groups_use_partition_pruning(spark, tmp_path):
    documents = [json.dumps({f"k{n:02d}": n, "a": "x"}) for n in range(11)]
    pq.write_table(
        pa.table({"id": range(11), "doc": documents}), tmp_path / "given.parquet"
    )
    with plans_run(spark) as plans:
        df = spark.read.parquet(str(tmp_path / "given.parquet"))
        groups = [
            group.toArrow()
            for group in FlattenedJson(df, "id", "doc", 3).column_groups()
        ]
    assert [len(group) for group in groups] == [11, 3, 3, 3]
    assert groups[1].column_names == ["id", "k02", "k03", "k04"]
    assert collect_sorted_rows(groups[1]) == [
        (2, "2", None, None),
        (3, None, "3", None),
        (4, None, None, "4"),
    ]
    assert len(re.findall(r"FileScan .*given\.parquet", "".join(plans))) == 2
    assert (
        len(re.findall(r"PartitionFilters: \[[^]]*group#\d+ = \d", "".join(plans))) == 4
    )
