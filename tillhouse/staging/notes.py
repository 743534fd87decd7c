"""Account notes, which account services record in the ``meta`` array of each install."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.binding import let
from tillhouse.functions.times import parse_date
from tillhouse.operators.columns import alias_columns
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import INSTALLS, live

# The name of the note that records an onboarding session.
LAUNCH_SESSION_KEY = "launchsessiondate"


def merge_notes(installs: DataFrame) -> DataFrame:
    """Return the multiset union of each shop's notes, as one row per distinct note.

    Notes are carried over when a shop reinstalls, so ``copies`` is the note's maximum count in any
    one install rather than the sum across installs.
    """
    return (
        installs.filter(F.col("uuid").isNotNull())
        .select(
            "_id",
            F.col("uuid").alias("shop_subdomain"),
            F.inline(F.array_compact("meta")),
        )
        .groupBy("shop_subdomain", "name", "value", "_id")
        .count()
        .groupBy("shop_subdomain", "name", "value")
        .agg(F.max("count").cast("int").alias("copies"))
    )


def number_duplicate_notes(meta: Column | str) -> Column:
    """Pair each of an install's notes with ``copy``, its occurrence number among identical notes.

    The set union of the resulting arrays is equivalent to the multiset union of their notes.
    """

    def number_notes(notes: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~F.get(notes, index).eqNullSafe(F.get(notes, index - 1))

        def number_group(start: Column, stop: Column) -> Column:
            note = F.get(notes, start).alias("note")
            numbers = F.sequence(F.lit(1), stop - start)
            return F.transform(
                numbers, lambda number: F.struct(note, number.alias("copy"))
            )

        def build_groups(bounds: Column) -> Column:
            return F.array_compact(
                F.zip_with(bounds, F.slice(bounds, 2, F.size(bounds)), number_group)
            )

        return F.flatten(
            let(
                F.filter(F.sequence(F.lit(0), F.array_size(notes)), is_boundary),
                build_groups,
            )
        )

    return let(F.sort_array(F.array_compact(meta)), number_notes)


def build_note_aggregates(numbered_note: Column) -> list[Column]:
    """Build the aggregates for a shop's ``meta``, ``latest_launch_date`` and ``has_other_notes``.

    ``numbered_note`` is an element of the array from ``number_duplicate_notes``. Only distinct
    elements are collected, regardless of how many installs repeat them.
    """
    note = numbered_note["note"]
    launch_date = F.when(note["name"] == LAUNCH_SESSION_KEY, parse_date(note["value"]))
    return alias_columns(
        meta=F.when(
            F.count(note) > 0, F.sort_array(F.collect_set(numbered_note))["note"]
        ),
        latest_launch_date=F.max(launch_date),
        has_other_notes=F.count(note) > F.count(launch_date),
    )


def shop_meta_union(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge each shop's account notes across its non-deleted installs."""
    run = Run(spark, data_dir, settings)
    return run.publish("shop_meta_union", merge_notes(live(run.read(INSTALLS))))
