"""JSON object parsing that preserves each member's type and original text.

``from_json`` alone has three limitations for validation. It ignores text after the first object, it normalizes
numbers (``1.50`` becomes ``1.5``), and it returns the same text for a nested object and a string that looks like one.
This module works around each by preprocessing the text before Spark parses it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from clicktide.functions.columns import bind

_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "false",
}

_STRING = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_REWRITTEN_NUMBER = r"(?:-0|-?[0-9]++[.eE])"

# Maps a value's first character to its JSON type, once strings are tagged. Anything else is a number.
_JSON_TYPE_BY_PREFIX = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def parse_compact_values(text: Column, is_string: Mapping[str, bool]) -> Column:
    """Return the member values of a compact JSON object as an array, or null for any other text.

    Compact means exactly the given members, in order, as integers or strings, with no extra whitespace or escapes.
    A single regex parses this form faster than the JSON parser.
    """
    string_pattern = r'"([^"\\\x00-\x1f]*+)"'
    integer_pattern = "(0|-?[1-9][0-9]*+)"
    member_patterns = (
        f'"{re.escape(name)}":{string_pattern if quoted else integer_pattern}'
        for name, quoted in is_string.items()
    )
    replacement = '"'.join(f"${group}" for group in range(1, len(is_string) + 1))
    rewritten = regexp_replace(
        text, r"\A\{" + ",".join(member_patterns) + r"\}\z", replacement
    )
    return bind(rewritten, lambda values: when(values != text, split(values, '"')))


def quote_numbers(text: Column) -> Column:
    """Quote the numeric member values that the JSON parser would otherwise normalize."""
    quoted = regexp_replace(
        text, f"{_value_prefix_pattern(_REWRITTEN_NUMBER)}({_NUMBER})", '$1"$2"'
    )
    return when(text.rlike(rf":\s*+{_REWRITTEN_NUMBER}"), quoted).otherwise(text)


def tag_strings(text: Column) -> Column:
    """Prefix every string member value with ``s`` so that ``json_type_of`` can distinguish it from other types."""
    string_pattern = r"""(?:(")((?:[^"\\]++|\\.)*+")|(')((?:[^'\\]++|\\.)*+'))"""
    return regexp_replace(
        text, _value_prefix_pattern("[\"']") + string_pattern, "$1$2$4s$3$5"
    )


def parse_members(text: Column) -> Column:
    """Return parallel ``names`` and ``values`` arrays in reverse order; null unless the text is exactly one object."""

    def parse(source: Column) -> Column:
        # Detect trailing content by wrapping the text in an array with its hash as a sentinel, which must come second.
        sentinel = xxhash64(source).cast("string")
        wrapped = concat(lit("["), source, lit(',{"":"'), sentinel, lit('"}]'))
        return bind(
            from_json(wrapped, "array<map<string, string>>", _OPTIONS),
            lambda parsed: unwrap(parsed, sentinel),
        )

    def unwrap(parsed: Column, sentinel: Column) -> Column:
        payload = get(parsed, 0)
        trailer = get(parsed, 1)
        members = struct(
            reverse(map_keys(payload)).alias("names"),
            reverse(map_values(payload)).alias("values"),
        )
        return when(
            (size(parsed) == 2) & payload.isNotNull() & (trailer[""] == sentinel),
            members,
        )

    return bind(text, parse)


def member(members: Column, name: Column | str) -> Column:
    """Return the last value for ``name`` from a ``parse_members`` result, or null if it is missing or JSON null."""
    return get(
        members["values"], array_position(members["names"], name).cast("int") - 1
    )


def extract_member_values(text: Column, names: Iterable[str]) -> Column:
    """Return an array with the ``member`` value for each name; null unless the text is exactly one object."""
    return bind(
        parse_members(text),
        lambda members: when(
            members.isNotNull(), array(*(member(members, n) for n in names))
        ),
    )


def json_type_of(tagged_value: Column) -> Column:
    """Return the JSON type of a tagged value: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    json_type = when(tagged_value.isNull(), "null")
    for prefix, type_name in _JSON_TYPE_BY_PREFIX.items():
        json_type = json_type.when(tagged_value.startswith(prefix), type_name)
    return json_type.otherwise("number")


def looks_nested(value: Column) -> Column:
    """Check whether a value starts like an array or object. The check is exact once strings are tagged."""
    return value.startswith("[") | value.startswith("{")


def _value_prefix_pattern(start_pattern: str) -> str:
    """Build a regex for all text from the previous match up to the next member value matching ``start_pattern``."""
    return rf"""\G((?:[^"':]++|{_STRING}|:(?!\s*+{start_pattern}))*+:\s*+)"""
