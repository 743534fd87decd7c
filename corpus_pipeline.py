"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the corpus
tables. All stages but the last preserve the input columns, regardless of their names.
No stage truncates long texts, and empty input always produces empty output.

    spark-submit corpus_pipeline.py --data-dir CORPUS --out-dir SHARDS
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import queries
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.duplicates import drop_duplicates
from tillhouse.llm.frames import pack_columns, unpack_columns
from tillhouse.llm.language import (
    UNDETERMINED_LANGUAGE,
    fit_language_model,
    identify_language,
)
from tillhouse.llm.sharding import assign_shards, write_shards
from tillhouse.session import start_session
from tillhouse.sinks.folder import Folder
from tillhouse.sinks.scratch import new_scratch_path

log = logging.getLogger("tillhouse.corpus_pipeline")

# The predicted language must be more probable than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently identified as one of the labelled languages.

    Texts that are null, empty, contain no letters or tie between languages are dropped. Duplicate
    rows are kept or dropped together. A null ``lang`` is filled with the prediction. If no document
    is labelled, log a warning and keep every text that contains a letter, with ``lang`` as ``und``.
    """
    packed_df = pack_columns(docs, text=F.col("text"))
    model = fit_language_model(docs)
    if model.languages == [UNDETERMINED_LANGUAGE]:
        log.warning(
            "no document has a text and a language, so none is judged by its language"
        )
        return unpack_columns(
            packed_df.filter(F.col("text").rlike(r"\p{L}")),
            lang=F.lit(UNDETERMINED_LANGUAGE),
        )
    predictions_df = identify_language(packed_df, model, reject_foreign=True)
    is_identified = (F.col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        F.col("score") > MIN_LANGUAGE_SCORE
    )
    return unpack_columns(
        predictions_df.filter(is_identified), lang=F.coalesce("row.lang", "lang_pred")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster.

    Ties are broken by text digest. Empty texts count as duplicates; null texts are all kept.
    """
    return drop_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are always kept.

    Only the text is checked, so duplicate rows are kept or dropped together and no tie-breaking is
    needed. A document is not dropped just for mentioning an item that is only a few words long.
    """
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return decontaminate(docs, benchmark_df, answer=queries.answer_column(benchmark_df))


def keep_drawn(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix. A null source, language or topic is treated as its own category.

    Null and empty texts have zero tokens and are sampled like the rest of their stratum. Sampling
    hashes id and text, so duplicate rows are kept or dropped together with no tie-breaking.
    """
    return unpack_columns(
        queries.sample_mix(pack_columns(docs, **queries.mix_columns(docs))).filter(
            "selected"
        )
    )


def into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, ordering rows pseudo-randomly by hash.

    No rows are dropped. Identical texts, including null and empty ones, are ordered by id, and
    duplicate rows get consecutive slots. A text larger than one shard leaves other shards empty.
    """
    return assign_shards(
        docs, queries.NUM_SHARDS, key=F.xxhash64("text"), size=queries.record_size()
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", keep_drawn),
    ("sharding", into_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Each output is deleted once the next is written, so at most two copies of the corpus exist.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in PIPELINE_STAGES:
        stage_dir = Folder(spark, new_scratch_path(spark))
        stage(spark, docs, sf_dir).write.parquet(stage_dir.path)
        if previous_dir:
            previous_dir.delete()
        docs = spark.read.parquet(stage_dir.path)
        previous_dir = stage_dir
        log.info("%s kept %d documents", name, docs.count())
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Prepare a corpus for training and write one directory per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="folder of the documents and benchmark"
    )
    parser.add_argument("--out-dir", required=True, help="new folder for the shards")
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = start_session()
    # Fail fast: Spark would only reject an existing output directory after all stages have run.
    if Folder(spark, options.out_dir).exists():
        parser.error(f"{options.out_dir} already exists")
    write_shards(run_pipeline(spark, options.data_dir), options.out_dir)


if __name__ == "__main__":
    main()
