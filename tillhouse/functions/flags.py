"""Null-safe boolean expressions that always return true or false."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_false(condition: Column | str) -> Column:
    """Replace null with false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true."""
    return null_to_false(reduce(operator.or_, conditions, F.lit(False)))


def contains_any(
    text: Column, substrings: Iterable[str], *, ignore_case: bool = False
) -> Column:
    """Return whether ``text`` contains any of the literal substrings."""
    if ignore_case:
        text, substrings = F.lower(text), [
            substring.lower() for substring in substrings
        ]
    return any_of(text.contains(substring) for substring in substrings)
