"""Duplicate passage detection at word level, independent of line boundaries.

Winnowing reduces each sliding window of words to one fingerprint: the hash of the n-gram starting
at its minimizer (the word with the lowest hash). Identical windows have identical fingerprints.
Consecutive windows with the same minimizer form a segment, and segments that fully duplicate an
earlier one are resolved in a single step. Other segments that share a fingerprint are split into
chunks of a few windows, each fingerprinted on all the words its windows have in common. Chunks are
resolved the same way, and only those left at the edges of duplicates are compared window by window.

Resolving segments or chunks takes one shuffle by fingerprint. Frequent fingerprints are salted
across buckets (the ``lane`` column), and the first occurrence in each bucket moves on to the next
step, so salting affects performance but not the result.

Only built-in functions are used. Words are hashed once and ordered by hash. All other per-word work
is a filter on exploded rows, because Spark generates code for filters but interprets the lambdas of
higher-order array functions. The exploded rows are never materialized or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.binding import let
from tillhouse.functions.flags import any_of, null_to_false
from tillhouse.llm.frames import prepare_join_side
from tillhouse.operators.columns import (
    alias_columns,
    project,
    union_by_name,
    with_costly,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.sinks.scratch import materialize

# Characters matched by the regex class \s.
_WHITE_SPACE = " \t\n\x0b\f\r"
_RARE_WHITE_SPACE = "\t\x0b\f\r"

_WINDOWS_PER_CHUNK = 6

# Sample one in this many documents to estimate fingerprint frequencies.
_SAMPLE_ONE_IN = 128
_SPANS_PER_LANE = 512


def find_duplicate_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the duplicate ``passages`` of each ``document`` whose ``text`` contains any.

    Passages cover every run of ``min_words`` words that starts after its first occurrence ends.
    Each has a 0-based ``first_word`` and ``last_word``. They are sorted, disjoint and non-adjacent.
    """
    size = min(_WINDOWS_PER_CHUNK, min_words)
    is_sampled = F.pmod(F.xxhash64("document"), _SAMPLE_ONE_IN) == 0
    sample = materialize(texts.filter(is_sampled))
    duplicate_segments, segments = _classify_spans(
        _build_segments(texts, min_words), _build_segments(sample, min_words), "least"
    )

    def build_chunks(documents: DataFrame, unresolved: DataFrame) -> DataFrame:
        segment_set = F.collect_set(F.struct("first_word", "last_word", "least")).alias(
            "stretches"
        )
        positions = _collect_per_document(unresolved, segment_set)
        return _split_into_chunks(
            join_positions(documents, positions, "inner"), min_words, size
        )

    sampled_chunks = build_chunks(sample, segments.filter(is_sampled))
    duplicate_chunks, chunks = _classify_spans(
        build_chunks(texts, segments), sampled_chunks, "fingerprint", "core", "fringe"
    )
    duplicate_windows = _flag_later_occurrences(
        _expand_windows(chunks, min_words, size)
    ).filter("is_later")

    duplicates = union_by_name(
        spans.select("document", "first_word", "last_word")
        for spans in (duplicate_segments, duplicate_chunks, duplicate_windows)
    )
    bounds = _collect_per_document(
        duplicates,
        F.sort_array(F.collect_list("first_word")).alias("firsts"),
        F.sort_array(F.collect_list("last_word")).alias("lasts"),
    )
    return project(
        bounds, "document", passages=_merge_spans(F.col("firsts"), F.col("lasts"))
    )


def join_positions(
    texts: DataFrame, positions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join position arrays to each document, without shuffling ``texts`` if the arrays are small."""
    sizes = (F.greatest(F.array_size(name), F.lit(0)) for name in positions.columns[1:])
    # For the size estimate, ten positions take about as many bytes as one row.
    return join_lookup(
        texts, prepare_join_side(positions, 1 + sum(sizes) / 10), "document", how
    )


def remove_passages_from_lines(text: Column, passages: Column) -> Column:
    """Return the lines with passage words removed, with null for lines entirely inside a passage.

    An edited line keeps its leading and trailing whitespace, and that after each remaining word.
    """

    def label_words(passage: Column, index: Column) -> Column:
        """Label a passage's words with its index, and the preceding gap's with a negative id."""
        first = passage["first_word"]
        last = passage["last_word"]
        gap = first - F.coalesce(F.get(passages, index - 1)["last_word"] + 1, F.lit(0))
        return F.array(
            F.array_repeat(-1 - index, gap), F.array_repeat(index, last - first + 1)
        )

    def clean_lines(labels: Column, bounds: Column) -> Column:
        def clean_line(line: Column, index: Column) -> Column:
            first, stop = bounds[index], bounds[index + 1]
            words = F.regexp_extract_all(line, F.lit(r"\S+\s*"), 0)
            kept_words = F.filter(
                words, lambda _, i: ~null_to_false(F.get(labels, first + i) >= 0)
            )
            trailing_space = F.substr(
                line.cast("binary"), F.octet_length(_trim_right(line)) + 1
            )
            cleaned = F.concat(
                F.regexp_extract(line, r"^\s*", 0),
                _trim_right(F.array_join(kept_words, "")),
                trailing_space.cast("string"),
            )
            first_label = F.get(labels, first)
            last_label = F.get(labels, stop - 1)
            is_inside = (first_label == last_label) & (first_label >= 0)
            is_outside = (first == stop) | first_label.eqNullSafe(last_label)
            return F.when(is_inside, None).when(is_outside, line).otherwise(cleaned)

        return F.transform(F.split(text, "\n"), clean_line)

    return let(
        F.flatten(F.flatten(F.transform(passages, label_words))),
        lambda labels: let(
            _line_bounds(text), lambda bounds: clean_lines(labels, bounds)
        ),
    )


def _collect_per_document(spans: DataFrame, *aggs: Column) -> DataFrame:
    """Collect lists per document. A leading numeric key makes Spark's sort for this much faster."""
    return (
        spans.groupBy(F.xxhash64("document").alias("lead"), "document")
        .agg(*aggs)
        .drop("lead")
    )


def _trim_right(line: Column) -> Column:
    """Trim trailing whitespace, spaces first, as a character-set trim decodes the whole line."""

    def trim_rare_whitespace(trimmed: Column) -> Column:
        is_padded = any_of(trimmed.endswith(space) for space in _RARE_WHITE_SPACE)
        return F.when(is_padded, F.rtrim(trimmed, F.lit(_WHITE_SPACE))).otherwise(
            trimmed
        )

    return let(F.rtrim(line), trim_rare_whitespace)


def _normalized_lines(text: Column) -> Column:
    """Split text into lines with whitespace normalized to spaces. Most texts skip the regex."""
    # Searching bytes is faster than searching strings.
    has_rare_space = any_of(
        text.cast("binary").contains(space.encode()) for space in _RARE_WHITE_SPACE
    )
    normalized = F.when(
        has_rare_space, F.regexp_replace(text, f"[{_RARE_WHITE_SPACE}]", " ")
    ).otherwise(text)
    return F.split(normalized, "\n")


def _split_on_spaces(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _split_words(text: Column) -> Column:
    """Split text on whitespace, normalizing first since a single literal delimiter is fastest."""
    return _split_on_spaces(F.concat_ws(" ", _normalized_lines(text)))


def _word_hashes(text: Column) -> Column:
    """Hash each word, split as in ``_split_words``, for cheaper slicing, comparing and rehashing."""
    tokens = F.split(F.concat_ws(" ", _normalized_lines(text)), " ")
    hashes = F.transform(tokens, lambda word: F.xxhash64(word))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


def _line_bounds(text: Column) -> Column:
    """Return the word offset of each line, followed by the total word count."""

    def count_words(line: Column) -> Column:
        num_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
        needs_split = (line == "") | line.contains("  ")
        return F.when(needs_split, F.size(_split_on_spaces(line))).otherwise(
            num_spaces + 1
        )

    lines = F.transform(_normalized_lines(text), lambda line: F.trim(line))
    counts = F.transform(lines, count_words)
    return let(F.array_prepend(counts, 0), _prefix_sums)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling the stride each pass. Appending one by one is quadratic."""

    def add_shifted(sums: Column, reach: Column) -> Column:
        return F.transform(
            sums, lambda n, i: n + F.coalesce(F.get(sums, i - reach), F.lit(0))
        )

    strides = F.filter(
        F.lit([2**bit for bit in range(31)]), lambda n: n < F.size(numbers)
    )
    return F.aggregate(strides, numbers.cast("array<int>"), add_shifted)


def _span_columns(words: Column, first: Column, count: Column | int) -> list[Column]:
    return [
        F.xxhash64(F.slice(words, first + 1, count)).alias("digest"),
        first.alias("first_word"),
        (first + count - 1).alias("last_word"),
    ]


def _build_segments(texts: DataFrame, min_words: int) -> DataFrame:
    """Build segments so that every ``min_words`` window lies in one with the same fingerprint."""
    # Search only the start of a window for its minimizer, leaving room for the fingerprint n-gram.
    reach = max(1, 4 * min_words // 5)
    words, first, minimizer, candidate = map(
        F.col, ("words", "first", "least", "rival")
    )
    last_start = F.size(words) - min_words
    minimizers_df = (
        project(texts, "document", words=_word_hashes(F.col("text")))
        .transform(_find_minimizer_changes, min_words, reach)
        .withColumn(
            "rival", _minimizer_position(words, first + reach, minimizer - first)
        )
    )
    # At the latest, a segment ends when its minimizer leaves the search range or a lower hash enters.
    last = F.when(
        F.get(words, candidate) < F.get(words, minimizer), candidate - reach
    ).otherwise(minimizer)
    return minimizers_df.select(
        "document",
        "least",
        F.xxhash64(F.slice(words, minimizer + 1, min_words - reach + 1)).alias(
            "fingerprint"
        ),
        *_span_columns(words, first, F.least(last, last_start) - first + min_words),
    )


def _minimizer_position(words: Column, first: Column, count: Column | int) -> Column:
    """Return the position of the leftmost minimum hash among ``count`` words from ``first``."""
    hashes = F.slice(words, first + 1, count)
    return first + F.array_position(hashes, F.array_min(hashes)).cast("int") - 1


def _find_minimizer_changes(hashed: DataFrame, min_words: int, reach: int) -> DataFrame:
    """Return the start (``first``) and minimizer (``least``) of windows whose minimizer changes.

    The windows in a block share half of their search range. Few words hash lower than the minimum
    of that shared range, so most windows are pruned without computing their minimizer.

    Text with a short repeating period would change minimizer on every cycle, so a block that
    repeats earlier words emits only its last window. That window and the one before the block are
    duplicates that cover all of its words, and no window between them is a first occurrence.
    """
    words, block, first = map(F.col, ("words", "block", "first"))
    last_start = F.size(words) - min_words
    overlap = reach - 1
    size = max(1, reach // 2)
    blocks = F.explode(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(size)))
    )
    minimizer = _minimizer_position(words, first, reach)
    if not overlap:
        return hashed.withColumn("first", blocks).withColumn("least", minimizer)

    end = block + (size - 1)
    is_repeat = F.col("echoes")
    shared_min = F.col("common")
    starts = F.sequence(
        F.when(is_repeat, end).otherwise(block), F.least(end, last_start)
    )
    outgoing = F.get(words, first - 1)
    incoming = F.get(words, first + overlap)
    has_changed = (outgoing <= F.get(words, "least")) | (
        F.col("least") == first + overlap
    )
    return (
        hashed.withColumn("block", blocks)
        .transform(_flag_repeated_blocks, min_words, size)
        .transform(
            with_costly, "common", F.array_min(F.slice(words, end + 1, reach - size))
        )
        .withColumn("first", F.explode(starts))
        .filter(
            is_repeat
            | (first == 0)
            | (outgoing <= shared_min)
            | (incoming < shared_min)
        )
        .transform(with_costly, "least", minimizer)
        .filter(is_repeat | (first == 0) | has_changed)
    )


def _flag_repeated_blocks(blocks: DataFrame, min_words: int, size: int) -> DataFrame:
    """Add an ``echoes`` flag for blocks that repeat earlier text.

    The block's windows and the preceding window must also occur at least a full window earlier.
    Only one offset is checked, taken from an earlier occurrence of their first word.
    """
    words = F.col("words")
    start = F.col("block") - 1
    source = F.col("source")
    search_start = start - (min_words + size - 1)
    count = size + min_words
    match_pos = F.array_position(
        F.slice(words, search_start + 1, size), F.get(words, start)
    ).cast("int")
    is_match = (
        (source >= search_start)
        & (F.get(words, source + 1) == F.get(words, start + 1))
        & (F.slice(words, source + 1, count) == F.slice(words, start + 1, count))
    )
    sources = blocks.withColumn(
        "source", F.when(search_start >= 0, search_start + match_pos - 1).otherwise(-1)
    )
    return sources.withColumn("echoes", null_to_false(F.when(source >= 0, is_match)))


def _split_into_chunks(texts: DataFrame, min_words: int, size: int) -> DataFrame:
    """Split the segments in ``stretches`` into chunks of up to ``size`` windows.

    Chunks are aligned on the minimizer so that duplicates are split identically. ``core`` is the
    start of the words shared by all of a chunk's windows, and ``fringe`` holds those on either side.
    """
    words, first, last, core = map(F.col, ("words", "first", "last", "core"))
    core_length = min_words - size + 1
    low = F.col("first_word")
    high = F.col("last_word") - (min_words - 1)
    core_starts = F.sequence(high + (F.col("least") - high) % size, low, F.lit(-size))
    chunks = (
        project(texts, "document", "stretches", words=_split_words(F.col("text")))
        .select(
            "document",
            "words",
            F.inline(_with_dependency_on(words, F.col("stretches"))),
        )
        .withColumn("core", F.explode(core_starts))
        .withColumns(
            {"first": F.greatest(low, core - (size - 1)), "last": F.least(high, core)}
        )
    )
    prefix = F.slice(words, first + 1, core - first)
    suffix = F.slice(words, core + (core_length + 1), last - core + (size - 1))
    return project(
        chunks,
        "document",
        "core",
        fingerprint=F.xxhash64(F.slice(words, core + 1, core_length)),
        fringe=F.concat_ws(" ", prefix, suffix),
        first_word=first,
        last_word=last + (min_words - 1),
    ).withColumn(
        "digest", F.xxhash64("fingerprint", core - F.col("first_word"), "fringe")
    )


def _expand_windows(chunks: DataFrame, min_words: int, size: int) -> DataFrame:
    """Explode chunks into windows, each hashed from the chunk's core and a slice of ``fringe``."""
    start, first = F.col("start"), F.col("first_word")
    fringe = F.slice("fringe", start - first + 1, size - 1)
    starts = F.sequence(first, F.col("last_word") - (min_words - 1))
    tokenized = chunks.withColumn("fringe", F.split("fringe", " "))
    return project(
        tokenized.withColumn(
            "start", F.explode(_with_dependency_on(F.col("fringe"), starts))
        ),
        "document",
        digest=F.xxhash64("fingerprint", F.col("core") - start, fringe),
        first_word=start,
        last_word=start + (min_words - 1),
    )


def _with_dependency_on(words: Column, items: Column) -> Column:
    """Make a generator's input depend on ``words``, so Spark does not re-split them per item."""
    return F.when(F.size(words) > 0, items)


def _classify_spans(
    spans: DataFrame, sample: DataFrame, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return exact duplicate spans and possible partial duplicates, the latter with ``extra_cols``.

    A first occurrence is never marked as an exact duplicate, so a span can be dropped if its
    fingerprint is unique once exact duplicates are excluded.
    """
    bucket_window = Window.partitionBy("fingerprint", "lane")
    digest_window = Window.partitionBy("fingerprint", "lane", "digest").orderBy(
        "document", "first_word"
    )
    frame = digest_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_doc, first_end = (
        F.nth_value(name, 1).over(frame) for name in ("document", "last_word")
    )
    is_duplicate = F.col("is_later")
    # Spark radix-sorts a single numeric key, leaving the rows nearly sorted for the window functions.
    flagged = (
        _salt_and_partition(spans, sample)
        .sortWithinPartitions("fingerprint")
        .withColumn(
            "is_later",
            (F.col("document") != first_doc) | (F.col("first_word") > first_end),
        )
        .withColumn("originals", F.count_if(~is_duplicate).over(bucket_window))
        .filter(is_duplicate | (F.col("originals") > 1) | F.isnotnull("lane"))
    )
    extras = {name: F.when(~is_duplicate, F.col(name)) for name in extra_cols}
    classified = materialize(
        project(flagged, "document", "first_word", "last_word", "is_later", **extras)
    )
    return classified.filter(is_duplicate), classified.filter(~is_duplicate)


def _salt_and_partition(spans: DataFrame, sample: DataFrame) -> DataFrame:
    """Repartition by fingerprint and a ``lane`` salt, null except for the sample's hot keys."""
    num_buckets = F.floor(F.count("*") * _SAMPLE_ONE_IN / _SPANS_PER_LANE).alias(
        "lanes"
    )
    hot_keys = prepare_join_side(
        sample.groupBy("fingerprint").agg(num_buckets).filter("lanes > 1")
    )
    salt = F.pmod(F.xxhash64("document", "first_word"), F.col("lanes"))
    salted = (
        join_lookup(spans, hot_keys, "fingerprint")
        .withColumn("lane", salt)
        .drop("lanes")
    )
    return salted.repartition("fingerprint", "lane")


def _flag_later_occurrences(spans: DataFrame) -> DataFrame:
    """Add ``is_later``: whether a span starts after the first span with the same digest ends."""
    end = F.struct("document", F.col("last_word").alias("word"))
    start = F.struct("document", F.col("first_word").alias("word"))
    stats = spans.groupBy("digest").agg(
        F.min(end).alias("original_end"), F.count("*").alias("n")
    )
    joined = join_lookup(spans, stats.filter("n > 1"), "digest")
    return project(
        joined, *spans.columns, is_later=null_to_false(start > F.col("original_end"))
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given separately sorted start and end positions.

    A gap occurs wherever the number of spans ended equals the number started.
    """

    def merge(starts: Column, ends: Column) -> Column:
        def is_gap_before(i: Column) -> Column:
            return F.coalesce(F.get(ends, i - 1) + 1 < F.get(starts, i), F.lit(True))

        return F.zip_with(
            F.filter(starts, lambda _, i: is_gap_before(i)),
            F.filter(ends, lambda _, i: is_gap_before(i + 1)),
            lambda first, last: F.struct(
                *alias_columns(first_word=first, last_word=last)
            ),
        )

    return let(
        starts,
        lambda starts_ref: let(ends, lambda ends_ref: merge(starts_ref, ends_ref)),
    )
