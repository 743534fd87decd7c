"""Cluster near-duplicate documents with an n-gram Jaccard similarity self-join.

Exact duplicates are collapsed first. The Chosen Path join then links texts that are likely to be
similar, and exact similarities are computed on full shingle sets within each connected component.
Links are counted in the task that finds them, so the pairs are never written out.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.chosen_path import find_candidate_links
from tillhouse.llm.exact_links import compute_exact_links
from tillhouse.llm.frames import prepare_join_side, pack_columns, unpack_columns
from tillhouse.llm.shingles import SimilarityConfig, sketch
from tillhouse.llm.tasks import map_text_batches
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import join_lookup, disable_broadcast
from tillhouse.sinks.scratch import materialize


def find_duplicate_clusters(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    A cluster is a connected component of linked rows, and its ``class_id`` is its minimum id.
    ``n_links`` is the number of other rows directly linked to the row, including exact duplicates.

    A text shorter than the shingle width forms a single shingle. A text with no words, such as the
    empty string, links only to its exact duplicates, and a null text links to nothing. Repeated
    rows count as exact duplicates. Null and duplicate ids are preserved; ``class_id`` is null only
    if every id in the cluster is null. Texts are never truncated, other columns are ignored, and
    empty input produces empty output.
    """
    doc_digests, text_clusters = _cluster_documents(documents, similarity, doc_id, text)
    has_text = F.isnotnull("digest")
    # Exclude null texts from the join to avoid skew: they would all land in one partition.
    clustered = join_lookup(
        doc_digests.filter(has_text),
        disable_broadcast(text_clusters.drop("id")),
        "digest",
    )
    null_text_docs = doc_digests.filter(~has_text).withColumns(
        {"class_id": F.col("id"), "class_size": F.lit(1), "n_links": F.lit(0)}
    )
    output_columns = [F.col("id").alias(doc_id), "class_id", "class_size", "n_links"]
    return clustered.select(output_columns).unionByName(
        null_text_docs.select(output_columns)
    )


def drop_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from ``find_duplicate_clusters``.

    The row with the minimum id is kept. Ties between different texts are broken by digest, and ties
    between rows with the same id and text are broken arbitrarily. All rows with null text are kept.
    """
    _, text_clusters = _cluster_documents(documents, similarity, doc_id, text)
    duplicate_texts = prepare_join_side(
        text_clusters.filter("class_size > 1").select(
            "digest", F.col("id").alias("first_id"), "is_first"
        )
    )
    packed = pack_columns(documents, id=F.col(doc_id), digest=_digest(text))
    flagged = join_lookup(packed, duplicate_texts, "digest")
    representatives = flagged.filter(
        F.col("is_first") & F.col("id").eqNullSafe(F.col("first_id"))
    )
    return unpack_columns(
        flagged.filter(F.isnull("is_first")).union(
            representatives.dropDuplicates(["digest"])
        )
    )


def _digest(text_column: str) -> Column:
    return F.unhex(F.substring(F.sha2(text_column, 256), 1, 32))


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``id`` and ``digest``, and each distinct text's cluster and link count."""
    rows = documents.select(
        F.col(doc_id).alias("id"),
        _digest(text).alias("digest"),
        F.col(text).alias("text"),
    )
    sketches = map_text_batches(
        rows, "text", partial(sketch, width=similarity.shingle_words), "binary"
    )
    sketched = materialize(
        rows.select(
            "id",
            "digest",
            F.octet_length("text").alias("bytes"),
            sketches.alias("sketch"),
        )
    )
    distinct_texts = materialize(
        sketched.filter(F.isnotnull("digest"))
        .groupBy("digest", "bytes", "sketch")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = find_candidate_links(
        distinct_texts.filter(F.isnotnull("sketch")).select("node", "sketch"),
        threshold=similarity.threshold,
        recall=similarity.recall,
        bucket_size=similarity.bucket_size,
        seed=similarity.seed,
    )
    distinct_texts = distinct_texts.drop("sketch")
    components = connected_components(candidates)
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    members = distinct_texts.join(disable_broadcast(components.union(roots)), "node")
    links = materialize(compute_exact_links(rows, members, candidates, similarity))
    return sketched.select("id", "digest"), _build_clusters(distinct_texts, links)


def _build_clusters(distinct_texts: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links.select("node", "anchor"))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = (
        distinct_texts.join(disable_broadcast(components), "node", "left")
        .join(disable_broadcast(link_counts), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters = labelled.groupBy("component").agg(
        F.min(F.struct(F.isnull("id"), "id", "digest")).alias("first"),
        F.sum("copies").alias("class_size"),
    )
    return join_lookup(labelled, disable_broadcast(clusters), "component").select(
        "digest",
        "id",
        F.col("first.id").alias("class_id"),
        "class_size",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("digest") == F.col("first.digest")).alias("is_first"),
    )
