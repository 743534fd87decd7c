"""URL query string parsing and decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHARACTER = "\ufffd"


def split_query_string(url: Column) -> Column:
    """Split the query string (after the first '?', excluding the fragment) on '&'.

    ``parse_url`` is unsuitable because it rejects the entire URL if one escape is invalid.
    """
    return F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")


def is_malformed(encoded: Column) -> Column:
    """Return whether a value has an invalid percent escape or decodes to invalid UTF-8.

    The decoder substitutes U+FFFD for invalid bytes. Existing replacement characters are masked
    first, so any that appear after decoding indicate invalid bytes.
    """
    masked = F.regexp_replace(encoded, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    return encoded.rlike(_INVALID_ESCAPE_PATTERN) | F.try_url_decode(masked).contains(
        _REPLACEMENT_CHARACTER
    )


def decode_value(encoded: Column, *, strict: bool = False) -> Column:
    """Percent-decode a value once and replace all plus signs, including decoded ones, with spaces.

    'undefined', which browsers send for an unset variable, becomes null. Malformed values also
    become null, or fail the job if ``strict`` is set.
    """
    decoded = F.translate(
        F.nullif(F.try_url_decode(encoded), F.lit("undefined")), "+", " "
    )
    on_malformed = (
        F.raise_error(F.concat(F.lit("malformed URL value: "), encoded))
        if strict
        else None
    )
    return F.when(is_malformed(encoded), on_malformed).otherwise(decoded)
