"""Numeric parsing, currency rounding and tier assignment."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_number(text: Column) -> Column:
    """Parse a string as a double. Non-numeric input is null, even if castable, like 'NaN' or '1d'."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_rounded(text: Column, places: int = 0) -> Column:
    """Parse a string as an exact decimal, rounding half away from zero."""
    return text.try_cast(f"decimal(38,{places})")


def parse_count(text: Column) -> Column:
    """Parse a string as a bigint, rounding to the nearest integer."""
    return parse_rounded(text).try_cast("bigint")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero, preserving the numeric type."""
    return F.coalesce(value, F.lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round a monetary amount to two decimal places."""
    return F.round(amount, 2)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null when ``denominator`` is zero."""
    return F.try_divide(numerator, denominator)


def assign_tier(
    value: Column, tiers: Iterable[tuple[int, Any]], *, inclusive: bool
) -> Column:
    """Return the label of the first matching tier, or null if none matches.

    ``tiers`` holds ``(upper_bound, label)`` pairs in ascending order.
    """
    return F.coalesce(
        *[
            F.when(value <= bound if inclusive else value < bound, label)
            for bound, label in tiers
        ]
    )
