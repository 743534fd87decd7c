"""String helpers for labels, comma-separated lists and CSV lines."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one CSV field: an optional quoted part (possibly unterminated), then any non-comma text.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,]*+'


def concat_pair(
    left: Column | str, right: Column | str, separator: str = " - "
) -> Column:
    """Concatenate two strings with a separator, returning null if either is null."""
    return F.concat(left, F.lit(separator), right)


def fill_template(template: str, placeholder: str, value: Column) -> Column:
    """Replace each placeholder in a literal template, such as a URL, with ``value``."""
    return F.replace(F.lit(template), F.lit(placeholder), value)


def remove_substrings(text: Column, *substrings: str) -> Column:
    """Remove all occurrences of each literal substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Return whether the string is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def multiset_difference(sorted_items: Column, to_remove: Iterable[str]) -> Column:
    """Remove one occurrence of each item in ``to_remove`` from a sorted array.

    ``array_except`` would instead remove every occurrence and deduplicate the remaining items.
    """
    to_remove = list(to_remove)
    return F.filter(
        sorted_items,
        lambda item, index: ~item.isin(to_remove)
        | F.get(sorted_items, index - 1).eqNullSafe(item),
    )


def parse_csv_fields(
    line: Column, field_names: Sequence[str], *, trim: bool = False
) -> Column:
    """Parse a CSV line's leading fields into a struct of strings. Empty or missing fields are null."""
    trim_option = str(trim).lower()
    options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": trim_option,
        "ignoreTrailingWhiteSpace": trim_option,
    }
    return F.from_csv(
        line, ", ".join(f"{name} string" for name in field_names), options
    )


def has_csv_fields(line: Column, min_fields: int) -> Column:
    """Return whether a CSV line has at least ``min_fields`` fields, including empty ones."""
    return line.rlike(rf"^(?:{_CSV_FIELD_PATTERN},){{{min_fields - 1}}}")
