"""Tests that each corpus pipeline stage removes exactly the expected documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.prose import TextGenerator
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import plans_run, collect_sorted_rows
from tillhouse.llm import frames
from tillhouse.sinks.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NUM_CLEAN_DOCUMENTS = 120


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return a benchmark directory and clean, duplicate, contaminated and edge-case documents."""
    generators = {
        "aa": TextGenerator(0),
        "bb": TextGenerator(1, "zé vu rrö þi ush ib".split()),
    }
    benchmark_text = generators["aa"].text(30)
    rows = [
        (n, generators[lang].text(150), lang, f"source{min(n % 5, 2)}")
        for n, lang in enumerate(["aa", "aa", "bb"] * (NUM_CLEAN_DOCUMENTS // 3))
    ]
    rows += [
        (200, None, "aa", "source0"),
        (201, "", None, None),
        (202, "12 34 !!", "aa", "source0"),
        (300, *rows[0][1:]),
        (301, generators["aa"].edited(rows[1][1], 1), "aa", "source1"),
        rows[2],
        (400, f"{generators['aa'].text(100_000)} {benchmark_text}", "aa", "source0"),
        (None, generators["bb"].text(50), None, None),
    ]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    create_df(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    documents_df = create_df(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    return data_dir, with_conflicting_columns(
        documents_df, "score lang_pred digest leaks topic tokens selected size"
    )


def test_each_stage_keeps_expected_rows_and_preserves_schema(spark, corpus):
    data_dir, documents_df = corpus
    input_dtypes = documents_df.dtypes
    ids_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = materialize(stage(spark, documents_df, data_dir))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(documents_df, "doc_id")
        ]
        assert documents_df.filter(
            "lang is null or score != 'score' or topic != 'topic'"
        ).isEmpty()

    clean_ids = [None, *range(NUM_CLEAN_DOCUMENTS)]
    assert ids_by_stage["language_id"] == [
        None,
        0,
        1,
        2,
        *range(2, NUM_CLEAN_DOCUMENTS),
        300,
        301,
        400,
    ]
    assert ids_by_stage["near_duplicates"] == [*clean_ids, 400]
    assert ids_by_stage["decontamination"] == clean_ids
    assert (
        set(ids_by_stage["mixing"]) < set(clean_ids)
        and 0.35 < len(ids_by_stage["mixing"]) / NUM_CLEAN_DOCUMENTS < 0.65
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert len(set(collect_sorted_rows(documents_df, "shard", "slot"))) == len(
        ids_by_stage["mixing"]
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [None, 4, 4, 5]),
        ("near_duplicates", [None, 0, 1, 2, 4, 5]),
        ("decontamination", [None, 0, 1, 2, 3, 4, 4, 5]),
        ("mixing", None),
        ("sharding", [None, 0, 1, 2, 3, 4, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, corpus, name, expected):
    generator = TextGenerator(9)
    texts = [*enumerate([None, None, "", ""]), *[(4, generator.text(40))] * 2]
    texts += [(5, generator.text(150_000)), (None, generator.text(9))]
    rows = [
        (n, text, "aa" if n else None, "web" if n else None, None) for n, text in texts
    ]
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, create_df(spark, rows, DOCUMENTS_SCHEMA), corpus[0]
    )
    doc_ids = [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")]
    assert doc_ids == expected if expected else doc_ids.count(4) in (0, 2)


def test_drops_mislabelled_foreign_text_but_keeps_unlabelled_corpus(
    spark, corpus, caplog
):
    data_dir, documents_df = corpus
    italian_text = (
        "Domani andiamo al mare con la nonna e poi torniamo a casa per la cena"
    )
    documents_df = documents_df.filter("doc_id < 300").select("doc_id", "text", "lang")
    with_foreign_df = documents_df.union(
        create_df(
            spark, [(-1, italian_text, "aa")], "doc_id long, text string, lang string"
        )
    )
    assert (
        corpus_pipeline.keep_identified(spark, with_foreign_df, data_dir)
        .filter("doc_id < 1")
        .count()
        == 1
    )
    unlabelled_df = documents_df.selectExpr("doc_id", "text", "string(null) as lang")
    result_df = corpus_pipeline.keep_identified(spark, unlabelled_df, data_dir)
    assert collect_sorted_rows(result_df.groupBy("lang").count()) == [
        ("und", NUM_CLEAN_DOCUMENTS + 1)
    ]
    assert "none is judged" in caplog.text


def test_cli_rejects_existing_output_dir_before_reading_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main(
            ["--data-dir", str(tmp_path / "absent"), "--out-dir", str(tmp_path)]
        )
    assert "already exists" in capsys.readouterr().err


def test_empty_corpus_produces_no_shards(spark, corpus):
    data_dir, documents_df = corpus
    documents_df.limit(0).write.parquet(f"{data_dir}/documents.parquet")
    result_df = corpus_pipeline.run_pipeline(spark, data_dir)
    assert result_df.isEmpty() and result_df.columns == [
        *documents_df.columns,
        "shard",
        "slot",
    ]


def test_deduplication_does_not_broadcast_above_row_limit(spark, monkeypatch):
    generator = TextGenerator(2)
    texts = [generator.text(150) for _ in range(20)]
    documents_df = create_df(
        spark,
        enumerate([*texts, *(generator.edited(text, 1) for text in texts), texts[0]]),
    )
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    with plans_run(spark) as plans:
        actual = collect_sorted_rows(
            corpus_pipeline.keep_one_per_class(spark, documents_df, ""), "doc_id"
        )
    assert actual == [(n,) for n in range(20)]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
