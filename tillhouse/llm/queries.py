"""Queries that run the corpus operators with production parameters on a directory of tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text and
optionally answer), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label),
each stored as ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import chat, mixing
from tillhouse.llm.decontamination import MENTION, LeakRules, find_leaks
from tillhouse.llm.divergence import audit_sources
from tillhouse.llm.duplicates import find_duplicate_clusters
from tillhouse.llm.fingerprints import with_fingerprints
from tillhouse.llm.language import fit_language_model, identify_language
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.lines import delete_repeated_runs
from tillhouse.llm.negatives import mine_hard_negatives
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.warc_reader import index_pages, read_warc
from tillhouse.llm.warc_writer import write_warc
from tillhouse.operators.columns import project
from tillhouse.settings import Settings
from tillhouse.sinks.scratch import materialize, new_scratch_path

NUM_SHARDS = 24
# The mix samples this fraction of all tokens, and upweights small sources, languages and topics.
MIX_SHARE = 0.5
MIX_TARGETS = {
    "source": mixing.TemperedTarget(0.5),
    "lang": mixing.TemperedTarget(0.7),
    "topic": mixing.TemperedTarget(0.9),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def answer_column(benchmark: DataFrame) -> str | None:
    return "answer" if "answer" in benchmark.columns else None


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its text plus an 8-byte id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8


def mix_columns(documents: DataFrame) -> dict[str, Column]:
    """Return the columns needed for mixing. ``topic`` is inferred if that column is missing."""
    return {
        "source": F.col("source"),
        "lang": F.col("lang"),
        "topic": (
            F.col("topic")
            if "topic" in documents.columns
            else mixing.classify_topic(F.col("text"))
        ),
        "tokens": mixing.count_tokens(F.col("text")),
        "identity": F.xxhash64("doc_id", "text"),
    }


def sample_mix(features: DataFrame) -> DataFrame:
    """Calibrate and sample the production mix from rows that have the ``mix_columns``."""
    strata = mixing.rake_probabilities(
        features, MIX_TARGETS, tokens=F.col("tokens"), keep_share=MIX_SHARE
    )
    return mixing.sample_rows(
        features, strata, list(MIX_TARGETS), identity=F.col("identity")
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the evidence for the best match.

    Items short enough to be ordinary text are counted separately as mentions, not contamination.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    rules = LeakRules(mentions=True)
    answer_col = answer_column(benchmark)
    overlaps = F.transform(
        "leaks",
        lambda leak: F.when(leak["verdict"] != MENTION, leak["common_share"]).otherwise(
            0
        ),
    )
    best_match = F.get(
        "leaks", F.array_position(overlaps, F.array_max(overlaps)).cast("int") - 1
    )
    n_items = F.size(F.array_remove("leaks.verdict", MENTION))
    return find_leaks(documents, benchmark, rules, answer=answer_col).select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "verdict", "common_share", "has_answer")
        ),
        F.round(best_match["cosine"], 3).alias("cosine"),
        (F.size("leaks") - n_items).alias("n_mentions"),
    )


def assign_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("key"),
    )
    return assign_shards(
        materialize(records), NUM_SHARDS, key=F.col("key"), size=F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def build_calibrated_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated inclusion probability and whether it was sampled."""
    documents = read_table(spark, data_dir, "documents")
    features = project(documents, "doc_id", **mix_columns(documents))
    return sample_mix(materialize(features)).drop("identity")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and index the pages."""
    pages = read_table(spark, data_dir, "pages")
    warc_dir = new_scratch_path(spark)
    write_warc(pages, warc_dir, captured_at=Settings().as_of)
    id_type = pages.schema["page_id"].dataType
    id_columns = {name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")}
    return index_pages(read_warc(spark, warc_dir)).withColumns(id_columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of links."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents"))


def compute_chat_digests(events: DataFrame) -> DataFrame:
    """Replay and render a chat event log, then parse and hash each rendered conversation."""
    formatted = F.col("formatted")
    parsed = chat.render_conversations(chat.replay_events(events)).select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        F.concat_ws("", chat.extract_span_text(formatted, F.col("loss_spans"))).alias(
            "loss"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def find_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    result = find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), 20
    )
    return result.rows.withColumns(
        {"leaf_visits": F.lit(result.visits), "measured_recall": F.lit(result.recall)}
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    )
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_language(documents.drop("lang"), model).drop("text")


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of three lines or 50 words, keeping the first occurrence."""
    return delete_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def label_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions by name or whose notices it contains."""

    def format_labels(labels: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(labels)))

    hit_labels = F.col("phrase_hits.label")
    positions = F.col("phrase_hits.word")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(positions).cast("long").alias("n_base"),
        F.array_min(positions).alias("first_word"),
        F.array_max(positions).alias("last_word"),
        format_labels(hit_labels).alias("base_labels"),
        format_labels(F.concat(hit_labels, "matches.label")).alias("labels"),
        F.greatest(F.array_max("matches.containment"), F.sign(F.size(positions))).alias(
            "score"
        ),
    )


def compute_document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint, for use with ``fingerprints.estimate_similarity``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_fingerprints(documents, fingerprint="text").drop("text")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise source distances and each source's most distinctive terms, per language."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def mine_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five positives with ten hard negatives each, for rows whose id is divisible by 100."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (anchor, positive, hard negative) triples using the embeddings' existing labels."""
    return mine_triples(read_table(spark, data_dir, "embeddings"))


# DuckDB equivalent of the phrase-based columns of ``label_document_licenses``.
NAMED_LICENSES_SQL = r"""
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM texts
),
hits AS (
    SELECT doc_id, place, if(one = 'general', 'gpl', one) AS label
    FROM places
    WHERE one IN ('mit', 'apache') AND two = 'license'
       OR one = 'general' AND two = 'public' AND three = 'license'
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY ALL
"""
