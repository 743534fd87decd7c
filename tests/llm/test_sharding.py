"""Tests that shards are balanced, sorted and contiguous for any key distribution."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_no_python_udfs, create_df, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillhouse.llm import frames, queries, sharding
from tillhouse.llm.sharding import assign_shards, write_shards

RECORDS_SCHEMA = "doc_id long, key string, size long"


def shard_records(df, num_shards=4, **options):
    return assign_shards(
        df, num_shards, key=F.col("key"), size=F.col("size"), **options
    )


def validate_and_get_shard_sizes(sharded_df) -> list[int]:
    """Assert that slots are contiguous and ordered by key and ID, then return the shard sizes."""
    shards = defaultdict(list)
    for shard, slot, *record in collect_sorted_rows(
        sharded_df, "shard", "slot", "key", "doc_id", "size"
    ):
        assert slot == len(shards[shard])
        shards[shard].append(record)
    sort_keys = [tuple(record[:2]) for records in shards.values() for record in records]
    assert sort_keys == collect_sorted_rows(sharded_df, "key", "doc_id")
    return [sum(record[2] or 0 for record in records) for records in shards.values()]


def test_only_the_skewed_key_is_split_across_shards(spark):
    rng = random.Random(0)
    keys = [
        "m-hot" if n % 3 == 0 else f"{rng.choice('az')}{rng.randrange(900)}"
        for n in range(6000)
    ]
    rows = [
        (n, key, rng.randint(1, 2000 if key < "m" else 400))
        for n, key in enumerate(keys)
    ]
    sharded_df = shard_records(
        create_df(spark, rows, RECORDS_SCHEMA), 8, ranges_per_shard=16
    ).cache()
    sizes = validate_and_get_shard_sizes(sharded_df)
    assert len(sizes) == 8 and max(sizes) < 1.15 * sum(sizes) / 8
    split_keys_df = (
        sharded_df.groupBy("key")
        .agg(F.count_distinct("shard").alias("n"))
        .filter("n > 1")
    )
    assert collect_sorted_rows(split_keys_df, "key") == [("m-hot",)]
    assert_no_python_udfs(sharded_df)


def test_shard_boundaries_approximate_size_weighted_quantiles(spark):
    rng = random.Random(1)
    rows = [(n, f"{rng.random():.9f}", rng.randint(1, 100)) for n in range(4000)]
    total_size = sum(size for *_, size in rows)
    cumulative_size = 0
    exact_positions = {}
    for doc_id, _, size in sorted(rows, key=lambda row: row[1]):
        exact_positions[doc_id], cumulative_size = (
            5 * cumulative_size / total_size,
            cumulative_size + size,
        )
    assignments = collect_sorted_rows(
        shard_records(create_df(spark, rows, RECORDS_SCHEMA), 5), "doc_id", "shard"
    )
    assert all(
        shard - 2 / 64 < exact_positions[doc_id] < shard + 1 + 2 / 64
        for doc_id, shard in assignments
    )


@pytest.mark.parametrize("repeated", [(7, "k5", 10), (None, None, 10)])
def test_heavily_duplicated_row_is_split_across_shards(spark, repeated):
    records = [repeated if n % 3 == 0 else (n, f"k{n}", 10) for n in range(3000)]
    records = with_conflicting_columns(
        create_df(spark, records, RECORDS_SCHEMA), "number position"
    )
    sharded_df = shard_records(records, 8, ranges_per_shard=16).cache()
    sizes = validate_and_get_shard_sizes(sharded_df)
    assert (
        len(sizes) == 8 and sum(sizes) == 30_000 and max(sizes) < 1.15 * sum(sizes) / 8
    )
    assert sharded_df.columns == [*records.columns, "shard", "slot"]


def test_edge_case_rows_are_assigned_with_and_without_broadcast(spark, monkeypatch):
    edge_cases = [
        (None, None, None),
        (None, "k", 0),
        (1, None, -5),
        (2, "", 10**7),
        *[(3, "k", 50)] * 40,
    ]
    df = create_df(
        spark, [*edge_cases, *((n, f"k{n}", 10**5) for n in range(200))], RECORDS_SCHEMA
    )
    df = with_conflicting_columns(df, "shard slot range position cuts")
    sharded_df = shard_records(df, ranges_per_shard=4).cache()
    validate_and_get_shard_sizes(sharded_df)
    assert sharded_df.count() == 244 and sharded_df.columns == df.columns
    assert set(collect_sorted_rows(sharded_df, "range", "a.b")) == {("range", "a.b")}
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(sharding, "_BROADCAST_BYTES", 0)
    assert collect_sorted_rows(
        shard_records(df.repartition(5), ranges_per_shard=4)
    ) == collect_sorted_rows(sharded_df)


def test_key_spanning_ranges_is_not_split_when_smaller_than_largest_row(spark):
    rows = [(n, f"k{n // 3}", 100) for n in range(150)] + [(150, "k7+", 700)]
    sharded_df = shard_records(create_df(spark, rows, RECORDS_SCHEMA), 7)
    assert (
        len(validate_and_get_shard_sizes(sharded_df)) == 7
        and len(set(collect_sorted_rows(sharded_df, "key", "shard"))) == 51
    )


@pytest.mark.parametrize("count", [0, 1])
def test_tables_with_fewer_rows_than_shards(spark, count):
    assert (
        collect_sorted_rows(
            shard_records(create_df(spark, [(1, "a", 5)] * count, RECORDS_SCHEMA)),
            "slot",
        )
        == [(0,)] * count
    )


def test_sample_corpus_is_written_as_balanced_shards(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.1")
    write_shards(
        queries.assign_balanced_shards(spark, data_dir), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    documents = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in documents
    ]
    assert collect_sorted_rows(written_df, "doc_id", "size", "text_crc32") == expected
    sizes = [
        size for _, size in collect_sorted_rows(written_df.groupBy("shard").sum("size"))
    ]
    tolerance = sum(sizes) / 24 / 32 + max(size for _, size, _ in expected)
    assert len(sizes) == 24 and all(
        abs(size - sum(sizes) / 24) <= tolerance for size in sizes
    )
