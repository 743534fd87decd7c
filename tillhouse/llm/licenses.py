"""License notice detection using an exact containment join between text blocks and templates.

Tokens are ordered by corpus frequency, rarest first. A block that meets the threshold must contain
one of the template's first few tokens, so only that prefix is indexed. The length and positional
filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), prune most
candidates, and the rest are verified by counting the exact overlap in a window about as long as
the template. Texts are read once and never shuffled. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.binding import let
from tillhouse.llm.license_texts import NOTICES, PHRASES, VARIANTS
from tillhouse.operators.columns import project, with_costly
from tillhouse.sinks.scratch import materialize

# Matches a word after A-Z are lowercased: ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PHRASE_HITS_SCHEMA = "array<struct<word:bigint,label:string>>"
_MATCHES_SCHEMA = (
    "array<struct<word:bigint,template:int,label:string,containment:double>>"
)


def scan_licenses(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    templates: Sequence[tuple[str, str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    step: int | None = None,
    spread: float = 1.25,
    variants: Mapping[str, str] = VARIANTS,
) -> DataFrame:
    """Scan for licenses and return each row's id, ``n_words``, ``phrase_hits`` and ``matches``.

    A phrase hit gives the zero-based offset (``word``) and ``label`` of an exact phrase match.
    ``templates`` are (label, text) pairs. Blocks start every ``step`` words and are two steps long;
    by default they are long enough that any notice fits entirely within one. A block matches a
    template if a window of ``spread`` times the template's length contains at least ``threshold``
    of the template's distinct words. A match gives the block's offset (``word``), the ``template``
    index, its ``label`` and the ``containment``. All matching pairs are returned, except that a
    label in ``variants`` suppresses its base license within the same block.

    Null or empty texts have no words, hits or matches, and long texts are never truncated. Ids may
    be null or duplicated, since rows are scanned independently. Other columns are ignored, and
    empty input produces empty output.
    """
    notices = [(label, _tokenize(notice)) for label, notice in templates]
    if not 0 < threshold <= 1 or not notices or not all(words for _, words in notices):
        raise ValueError(
            "give templates that have words, and a threshold above 0 and at most 1"
        )
    if spread < 1:
        raise ValueError("a stretch cannot be shorter than its template")
    step = step or max(int(spread * len(words)) for _, words in notices)
    vocabulary = sorted({word for _, words in notices for word in words})

    def extract_features(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _find_phrase_hits(words, phrases).alias("phrase_hits"),
            _chunk_template_words(words, vocabulary, step).alias("steps"),
        )

    lowered = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    features = F.transform(
        F.array(F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)), extract_features
    )
    scanned = materialize(
        documents.select(F.col(doc_id).alias("id"), F.inline(features)).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    vocab_by_freq = _sort_vocabulary_by_frequency(scanned, vocabulary)
    index = _build_prefix_index(
        documents.sparkSession, notices, vocab_by_freq, threshold, spread
    )
    match = F.struct("word", "template", "label", "containment")
    matches_by_row = (
        _match_blocks_to_templates(
            _build_token_blocks(scanned, vocab_by_freq, step), index
        )
        .groupBy("row", "word")
        .agg(
            let(
                F.collect_list(match), partial(_keep_most_specific_matches, variants)
            ).alias("matches")
        )
        .groupBy("row")
        .agg(F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches"))
    )
    return scanned.join(matches_by_row, "row", "left").select(
        F.col("id").alias(doc_id),
        "n_words",
        "phrase_hits",
        F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA)).alias("matches"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_ASCII_LOWERCASE_TABLE))


def _find_phrase_hits(words: Column, phrases: Mapping[str, str]) -> Column:
    no_hits = F.array().cast(_PHRASE_HITS_SCHEMA)

    def find_hits(phrase: list[str], label: str) -> Column:
        def match_at(_: Column, pos: Column) -> Column:
            conditions = (
                F.get(words, pos + offset) == word for offset, word in enumerate(phrase)
            )
            hit = F.struct(pos.cast("long").alias("word"), F.lit(label).alias("label"))
            return F.when(reduce(operator.and_, conditions), hit)

        may_match = F.array_contains(words, phrase[-1])
        return F.when(
            may_match, F.array_compact(F.transform(words, match_at))
        ).otherwise(no_hits)

    hits_per_phrase = (
        find_hits(_tokenize(phrase), label) for phrase, label in phrases.items()
    )
    return F.sort_array(F.concat(no_hits, *hits_per_phrase))


def _chunk_template_words(words: Column, vocabulary: list[str], step: int) -> Column:
    """Split into chunks of ``step`` words, keeping only template words and their positions."""

    def build_chunk(start: Column) -> Column:
        def with_words(positions: Column) -> Column:
            chunk_words = F.transform(positions, lambda pos: F.get(words, pos))
            return F.struct(positions.alias("places"), chunk_words.alias("words"))

        positions = F.sequence(start, start + (step - 1))
        return let(
            F.filter(positions, lambda pos: F.get(words, pos).isin(vocabulary)),
            with_words,
        )

    last_pos = F.greatest(F.size(words) - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last_pos, F.lit(step)), build_chunk)


def _sort_vocabulary_by_frequency(
    scanned: DataFrame, vocabulary: list[str]
) -> list[str]:
    """Sort the template vocabulary by descending corpus frequency."""
    tokens = scanned.select(F.explode(F.flatten("steps.words")).alias("token"))
    counts = dict(tokens.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda word: -counts.get(word, 0))


def _build_token_blocks(
    scanned: DataFrame, vocab_by_freq: list[str], step: int
) -> DataFrame:
    """Return each block's word ``ranks``, positions (``places``) and sorted distinct ``tokens``.

    Only template words are included. The rarest word has rank 0.
    """

    # Frequent words come first, so most lookups finish within a few comparisons.
    def get_rank(word: Column) -> Column:
        return (len(vocab_by_freq) - F.array_position(F.lit(vocab_by_freq), word)).cast(
            "int"
        )

    def pair_adjacent_chunks(ranks: Column) -> Column:
        def build_block(i: Column) -> Column:
            block_ranks = F.slice(ranks, i + 1, 2)
            positions = F.slice("steps", i + 1, 2)["places"]
            return F.struct(
                F.flatten(block_ranks).alias("ranks"),
                F.flatten(positions).alias("places"),
            )

        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(ranks) - 2, F.lit(0))), build_block
        )

    ranked = F.transform("steps", lambda chunk: F.transform(chunk["words"], get_rank))
    return project(
        scanned.select(
            "row",
            F.posexplode(let(ranked, pair_adjacent_chunks)).alias("number", "block"),
        ),
        "row",
        "block.*",
        word=F.col("number").cast("long") * step,
        tokens=F.sort_array(F.array_distinct("block.ranks")),
    )


def _build_prefix_index(
    spark: SparkSession,
    notices: list[tuple[str, list[str]]],
    vocab_by_freq: list[str],
    threshold: float,
    spread: float,
) -> DataFrame:
    """Build an inverted index with one row per token in each template's prefix."""
    ranks = {word: rank for rank, word in enumerate(reversed(vocab_by_freq))}
    entries = []
    for template_id, (label, words) in enumerate(notices):
        tokens = sorted({ranks[word] for word in words})
        min_overlap = math.ceil(round(threshold * len(tokens), 9))
        fields = {
            "template": template_id,
            "label": label,
            "wanted": tokens,
            "needed": min_overlap,
        }
        fields["width"] = int(spread * len(words))
        entries.append(
            F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
        )
    prefix = F.slice("wanted", 1, F.size("wanted") - F.col("needed") + 1)
    templates = spark.range(1, numPartitions=1).select(F.inline(F.array(*entries)))
    return templates.select("*", F.explode(prefix).alias("token"))


def _match_blocks_to_templates(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Join blocks to the prefix index, which is broadcast as it is built from an in-memory list."""
    probes = blocks.select("*", F.posexplode("tokens").alias("place", "token"))
    length_filter = F.size("tokens") >= F.col("needed")
    positional_filter = F.size("tokens") - F.col("place") >= F.col("needed")
    candidates = probes.join(F.broadcast(index), "token").filter(
        length_filter & positional_filter
    )
    overlap = F.array_intersect("tokens", "wanted")
    # Emit each pair only for its rarest shared token, so no deduplication is needed.
    is_match = (F.size(overlap) >= F.col("needed")) & (
        F.array_min(overlap) == F.col("token")
    )
    verified = with_costly(candidates.filter(is_match), "held", _max_window_overlap())
    containment = F.col("held") / F.size("wanted")
    return verified.filter(F.col("held") >= F.col("needed")).withColumn(
        "containment", containment
    )


def _max_window_overlap() -> Column:
    """Return the largest overlap in any window, so words scattered across a block do not match."""

    def count_overlap(start: Column, i: Column) -> Column:
        stop = F.size(F.filter("places", lambda pos: pos < start + F.col("width")))
        return F.size(F.array_intersect(F.slice("ranks", i + 1, stop - i), "wanted"))

    return F.array_max(F.transform("places", count_overlap))


def _keep_most_specific_matches(variants: Mapping[str, str], matches: Column) -> Column:
    labels = matches["label"]
    suppressed = [
        F.when(F.array_contains(labels, variant), base)
        for variant, base in variants.items()
    ]
    suppressed = F.array_compact(F.array(*suppressed).cast("array<string>"))
    return F.filter(
        matches, lambda match: ~F.array_contains(suppressed, match["label"])
    )
