"""Fields of JSON documents whose paths are known, such as ``plan.id`` or ``parents[0].task_id``.

Fields are read as text, because a number may or may not be quoted. A missing field, a JSON null
and any field of text that is not valid JSON are null. The case of keys matters.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.binding import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of the document"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def parse_json_paths(
    document: Column, paths: Iterable[str], booleans: Collection[str] = ()
) -> Column:
    """A struct of just those paths, for ``at``. The parser skips over everything else.

    The paths in ``booleans`` are null unless they hold a JSON ``true`` or ``false``.
    """
    return let(parse_with_sentinel(document, paths, booleans), if_whole)


def parse_with_sentinel(
    document: Column, paths: Iterable[str], booleans: Collection[str]
) -> Column:
    """The first half of ``parse``. Kept as a column for ``if_whole``, it runs as compiled code.

    Left alone, the parser would stop at the closing brace and accept whatever follows. So a marker
    goes before the last brace of the text, where it is found only if all of that is one object.
    """
    leaves = {(_END_SENTINEL,): "boolean"}
    for path in paths:
        keys, index, _ = path.partition("[")
        leaf = "boolean" if path in booleans else "string"
        # Elements stay text, or one of another shape would spoil the whole list.
        leaves[tuple(keys.split("."))] = "array<string>" if index else leaf
    # Counted in bytes, the usual ending comes off without a walk through the text.
    but_last = F.substr(document.cast("binary"), F.lit(1), F.octet_length(document) - 1)
    left_open = F.when(document.endswith("}"), but_last.cast("string")).otherwise(
        F.regexp_extract(document, r"(?s)^(.*)\}[ \t\r\n]++\z", 1)
    )
    marked = F.concat(left_open, F.lit(f',"{_END_SENTINEL}":true}}'))
    return F.from_json(marked, _build_nested_schema(leaves), _STRICT_JSON_OPTIONS)


def if_whole(marked: Column) -> Column:
    """The document in the result of ``parse_with_end``, or null if anything came after it."""
    return F.when(marked[_END_SENTINEL], marked)


def get_path(parsed: Column, path: str) -> Column:
    """One of the paths of a parsed document."""
    keys, position, rest = re.fullmatch(r"([^[]+)(?:\[(\d+)\](.*))?", path).groups()
    for key in keys.split("."):
        parsed = parsed[key]
    if position:
        parsed = F.get(parsed, int(position))
    return _extract_element_field(parsed, rest) if rest else parsed


def field(document: Column, path: str) -> Column:
    """One field of a document. For several, ``with_fields`` parses the document only once."""
    return get_path(parse_json_paths(document, [path]), path)


def may_contain(document: Column, word: str) -> Column:
    """False only if no key or string of the document equals the plain word.

    A substring search costs a fraction of a parse, so this goes before a selective filter on a
    field. A document with a Unicode escape could spell the word differently and always passes.
    """
    return document.contains(f'"{word}"') | document.contains("\\u00")


def with_numbers_quoted(document: Column) -> Column:
    """The document with its numbers as strings, or null if it needs no such help.

    The parser respells fractions and exponents (1.50 as 1.5), but leaves strings as they are.
    """
    quoted = F.regexp_replace(
        document, rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})', '$1"$2"'
    )
    return F.when(document.rlike(r":\s*+(?:-?\d++[.eE]|-0)"), quoted)


def _extract_element_field(element: Column, path: str) -> Column:
    """An element that is just that field with a plain string needs no second parser."""
    parsed = F.get_json_object(element, f"${path}")
    if not (key := path[1:]).isidentifier():
        return parsed
    value = F.substring_index(F.substring_index(element, '"', 4), '"', -1)
    return F.when(element.rlike(rf'^\{{"{key}":"[^"\\]*"\}}\z'), value).otherwise(
        parsed
    )


def _build_nested_schema(leaves: Mapping[tuple[str, ...], str]) -> str:
    """The nested struct that has a leaf of the given type under each sequence of keys."""
    if () in leaves:
        if len(leaves) > 1:
            raise ValueError("a field cannot be read both whole and in parts")
        return leaves[()]
    members = [
        f"`{key}`: {_build_nested_schema({path[1:]: leaves[path] for path in leaves if path[0] == key})}"
        for key in dict.fromkeys(path[0] for path in leaves)
    ]
    return f"struct<{', '.join(members)}>"
