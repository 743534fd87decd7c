"""Deleting later copies of runs of lines, found by winnowing the hashes of the lines.

Winnowing (Schleimer et al., 2003) keeps the least hash of every window as a fingerprint, so two
texts that share ``min_lines`` lines are certain to share a fingerprint. The places of a shared
fingerprint are not compared in pairs. Each is extended to the left and right, and equal extensions
are reduced to their earliest place, so a footer on a third of all pages costs linear work. Only
built-in functions are used. Repeats that ignore line breaks are found by ``passages``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.binding import let
from tillhouse.functions.flags import any_of
from tillhouse.llm.frames import pack_columns, unpack_columns
from tillhouse.llm.passages import (
    find_duplicate_passages,
    remove_passages_from_lines,
    join_positions,
)
from tillhouse.operators.joins import join_lookup, semi_join
from tillhouse.sinks.scratch import materialize

_TRIM_CHARS = " \t\r"


def delete_repeated_runs(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    min_lines: int = 3,
    gram_lines: int = 2,
    paragraph_words: int = 50,
    passage_words: int = 50,
) -> DataFrame:
    """Delete every run of at least ``min_lines`` lines that stands, whole, at an earlier place.

    A single line of at least ``paragraph_words`` words, between white space, is such a run too.
    Earlier is a smaller id, or further up in the same text. Lines end at a line feed and are
    compared without the white space around them. Blank lines do not count, and go only from inside
    a run. ``gram_lines`` lines make one hash; it changes the work but not the result.

    Any ``passage_words`` consecutive words that stand at an earlier place are deleted as well,
    however they are spaced or broken into lines. A line that they cover in part keeps its other
    words. All repeats are sought in the texts as given, not in what is left of them.

    Every row is returned, with the shortened text, ``n_lines`` (before), ``n_deleted`` and
    ``deleted_runs`` (``first_line`` and ``last_line``, from 0) for the lines that went whole, and
    ``deleted_passages`` (``first_word`` and ``last_word``, from 0). They replace columns of those
    names. A null text stays null and has no lines. A null id comes first, and texts that share an
    id are ordered by their hash. Rows equal in id and text are one document and are treated alike.
    A text of any length is searched whole, in nearly linear time, and an empty table stays empty.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be from 1 to min_lines")
    if passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    identity = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"))
    rows = pack_columns(documents, document=identity)
    lines = F.split(F.col("row")[text], "\n")

    def prints_of(all_lines: Column) -> Column:
        def both_kinds(hashed: Column) -> Column:
            winnowed = _winnow_fingerprints(hashed, min_lines, gram_lines)
            if paragraph_words >= passage_words:
                # Such a paragraph is found as a passage.
                return winnowed
            paragraphs = _fingerprint_paragraphs(all_lines, hashed, paragraph_words)
            return F.flatten(F.array_compact(F.array(winnowed, paragraphs)))

        return let(_hash_lines(all_lines), both_kinds)

    places = materialize(rows.select("document", F.inline(let(lines, prints_of))))
    shared = places.groupBy("fingerprint").count().filter("count > 1")
    matches = _extend_fingerprints(semi_join(places, shared, "fingerprint"), min_lines)
    texts = rows.select("document", F.col("row")[text].alias("text"))
    later = _find_duplicate_lines(matches).join(
        find_duplicate_passages(texts, passage_words), "document", "full"
    )
    marked = join_positions(rows, later)

    cut = F.when(
        F.isnotnull("passages"),
        remove_passages_from_lines(F.col("row")[text], F.col("passages")),
    )
    covered = F.array_compact(
        F.transform("cut", lambda line, at: F.when(F.isnull(line), at))
    )
    gone = F.flatten(F.array_compact(F.array("deleted", covered)))
    marked = marked.withColumn("cut", cut.when(F.isnotnull("deleted"), lines))
    marked = marked.withColumn("deleted", F.sort_array(F.array_distinct(gone)))

    deleted = F.col("deleted")
    shortened = _remove_lines(F.col("cut"), deleted)
    return unpack_columns(
        marked,
        **{text: F.when(F.isnull("cut"), F.col("row")[text]).otherwise(shortened)},
        n_lines=F.coalesce(F.array_size(lines), F.lit(0)),
        n_deleted=F.size(deleted),
        deleted_runs=_to_consecutive_ranges(deleted),
        deleted_passages=F.coalesce("passages", F.array()),
    )


def _index_range(count: Column) -> Column:
    """0 up to ``count``, exclusive; null if that is nothing."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1))


def _hash_lines(lines: Column) -> Column:
    """The ``number`` and ``hash`` of each line that is not blank."""

    def describe(line: Column, number: Column) -> Column:
        return F.when(
            line != "", F.struct(number.alias("number"), F.xxhash64(line).alias("hash"))
        )

    def trimmed(line: Column) -> Column:
        # Trimming by a set of characters decodes the whole line, so its ends are looked at first.
        is_padded = any_of(
            line.startswith(space) | line.endswith(space) for space in _TRIM_CHARS
        )
        return F.when(is_padded, F.btrim(line, F.lit(_TRIM_CHARS))).otherwise(line)

    return F.array_compact(F.transform(F.transform(lines, trimmed), describe))


def _winnow_fingerprints(hashed: Column, min_lines: int, gram_lines: int) -> Column:
    """Each window's rightmost least gram, with the lines ``around`` it that a window can reach."""
    window = min_lines - gram_lines + 1

    def winnow(grams: Column) -> Column:
        def least_of(start: Column) -> Column:
            ranked = [
                F.struct(
                    grams[start + place].alias("gram"), F.lit(-place).alias("back")
                )
                for place in range(window)
            ]
            return start - F.array_min(F.array(*ranked))["back"]

        def describe(at: Column) -> Column:
            first = F.greatest(at - window + 1, F.lit(0))
            around = F.slice(hashed, first + 1, at + min_lines - first)
            return F.struct(grams[at].alias("fingerprint"), around.alias("around"))

        minima = F.transform(_index_range(F.size(hashed) - min_lines + 1), least_of)
        return F.transform(F.array_distinct(minima), describe)

    def gram(start: Column) -> Column:
        return F.xxhash64(*(hashed[start + line]["hash"] for line in range(gram_lines)))

    return let(F.transform(_index_range(F.size(hashed) - gram_lines + 1), gram), winnow)


def _fingerprint_paragraphs(lines: Column, hashed: Column, min_words: int) -> Column:
    """A line that is a run by itself is its own window, and so its own fingerprint."""

    def is_long(line: Column) -> Column:
        return F.regexp_count(lines[line["number"]], F.lit(r"\S+")) >= min_words

    def describe(line: Column) -> Column:
        return F.struct(
            line["hash"].alias("fingerprint"), F.array(line).alias("around")
        )

    return F.transform(F.filter(hashed, is_long), describe)


def _extend_fingerprints(places: DataFrame, min_lines: int) -> DataFrame:
    """Every way to extend a fingerprint, left and right, to ``min_lines`` lines.

    A longer match is the union of such stretches, each around a fingerprint of its own. A
    paragraph's fingerprint stays the one line that it is.
    """
    length = F.least(F.size("around"), F.lit(min_lines))
    shifts = _index_range(F.size("around") - length + 1)
    stretch = F.slice("around", F.col("shift") + 1, length)
    return places.select("*", F.explode(shifts).alias("shift")).select(
        "document",
        "fingerprint",
        F.xxhash64(stretch["hash"]).alias("extension"),
        stretch[0]["number"].alias("first_line"),
        stretch[length - 1]["number"].alias("last_line"),
    )


def _find_duplicate_lines(matches: DataFrame) -> DataFrame:
    """Per document, the lines of the stretches that begin after their earliest copy has ended."""
    same = ["fingerprint", "extension"]
    end = F.struct("document", F.col("last_line").alias("line"))
    start = F.struct("document", F.col("first_line").alias("line"))
    earliest = matches.groupBy(same).agg(F.min(end).alias("original_end"))
    covered = F.flatten(F.collect_set(F.sequence("first_line", "last_line")))
    return (
        join_lookup(matches, earliest, same, "inner")
        .filter(start > F.col("original_end"))
        .groupBy("document")
        .agg(F.sort_array(F.array_distinct(covered)).alias("deleted"))
    )


def _remove_lines(lines: Column, deleted: Column) -> Column:
    kept = F.array_except(_index_range(F.size(lines)), deleted)
    return F.concat_ws("\n", F.transform(kept, lambda number: lines[number]))


def _to_consecutive_ranges(numbers: Column) -> Column:
    """Sorted line numbers as runs of consecutive ones."""
    firsts = F.filter(numbers, lambda n, at: ~F.get(numbers, at - 1).eqNullSafe(n - 1))
    lasts = F.filter(numbers, lambda n, at: ~F.get(numbers, at + 1).eqNullSafe(n + 1))
    return F.zip_with(
        firsts,
        lasts,
        lambda a, b: F.struct(a.alias("first_line"), b.alias("last_line")),
    )
