"""Parse message payloads into typed columns, for batch or streaming DataFrames.

Every decoder reads the ``value`` column, preserves the input columns, and adds the decoded fields and ``error``.
For an invalid message, ``error`` holds the reason and the fields are null. With ``on_error="fail"`` it raises instead.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    size,
    split,
    when,
)

from clicktide.functions import json_objects
from clicktide.functions.columns import evaluate_once
from clicktide.functions.numbers import parse_integer, parse_whole_number

OnError = Literal["keep", "fail"]


@dataclass(frozen=True)
class Field:
    """A decoded column's name and type, and the error code reported when a value cannot be parsed as that type."""

    name: str
    data_type: Literal["int", "bigint", "string"]
    error: str = "bad_field"

    @property
    def is_text(self) -> bool:
        return self.data_type == "string"


CLICK_LINE = (
    Field("ad_id", "int", "bad_id"),
    Field("dev_id", "string"),
    Field("time_ms", "bigint", "bad_time"),
)
VIEW_LINE = (
    Field("user_id", "bigint", "bad_id"),
    Field("page", "string"),
    Field("time_ms", "bigint", "bad_time"),
)
STUDENT_FIELDS = (
    Field("id", "int", "bad_id"),
    Field("name", "string", "bad_name"),
    Field("password", "string", "bad_password"),
    Field("age", "int", "bad_age"),
)


def decode_clicks(messages: DataFrame, on_error: OnError = "keep") -> DataFrame:
    """Decode ``ad_id,dev_id,time_ms`` lines."""
    return decode_delimited(messages, CLICK_LINE, on_error=on_error)


def decode_views(messages: DataFrame, on_error: OnError = "keep") -> DataFrame:
    """Decode ``user_id,page,time_ms`` lines."""
    return decode_delimited(messages, VIEW_LINE, on_error=on_error)


def decode_students(messages: DataFrame, on_error: OnError = "keep") -> DataFrame:
    """Decode JSON objects with ``id``, ``name``, ``password`` and ``age``."""
    return decode_json(messages, STUDENT_FIELDS, on_error=on_error)


def decode_delimited(
    messages: DataFrame,
    fields: Sequence[Field],
    *,
    delimiter: str = ",",
    on_error: OnError = "keep",
) -> DataFrame:
    """Parse delimited lines into ``fields`` by position, without quoting or trimming. Extra values are ignored."""
    value, parts = col("value"), col("_parts")
    df = messages.withColumn(
        "_parts", split(value, re.escape(delimiter), len(fields) + 1)
    )
    typed_cols = {
        field.name: (
            get(parts, i)
            if field.is_text
            else parse_integer(get(parts, i), field.data_type)
        )
        for i, field in enumerate(fields)
    }
    error = when(value.isNull() | (value == ""), "empty").when(
        size(parts) < len(fields), "too_few_fields"
    )
    for field in fields:
        error = error.when(col(field.name).isNull(), field.error)
    return _apply_validation(df.withColumns(typed_cols), fields, error, on_error).drop(
        "_parts"
    )


def decode_json(
    messages: DataFrame, fields: Sequence[Field], *, on_error: OnError = "keep"
) -> DataFrame:
    """Parse one JSON object per message, mapping its members to ``fields`` by name.

    Single quotes and unquoted names are allowed, unknown members are ignored, and duplicate names use the last value.
    An ``int`` field accepts any whole number, quoted or not, and defaults to 0 when missing or null. A ``string``
    field accepts any scalar verbatim.
    """
    if any(field.data_type == "bigint" for field in fields):
        raise ValueError("JSON fields must be of type int or string")
    value = col("value")
    is_text = {field.name: field.is_text for field in fields}
    parsed = json_objects.extract_member_values(
        json_objects.quote_numbers(value), is_text
    )
    df = messages.withColumn(
        "_texts", coalesce(json_objects.parse_compact_values(value, is_text), parsed)
    )
    # Reparse only the rare messages with a field that starts like an array or object, to check if it is really nested.
    maybe_nested = exists("_texts", json_objects.looks_nested)
    new_cols = {
        "_tagged": when(
            maybe_nested,
            json_objects.extract_member_values(
                json_objects.tag_strings(value), is_text
            ),
        )
    }

    error = when(value.isNull() | (value == ""), "empty").when(
        col("_texts").isNull(), "not_one_object"
    )
    for i, field in enumerate(fields):
        text = get("_texts", i)
        is_nested = json_objects.looks_nested(get("_tagged", i))
        new_cols[field.name] = (
            text
            if field.is_text
            else when(text.isNull(), 0).otherwise(parse_whole_number(text))
        )
        error = error.when(
            is_nested | (text.isNotNull() & col(field.name).isNull()), field.error
        )
    return _apply_validation(df.withColumns(new_cols), fields, error, on_error).drop(
        "_texts", "_tagged"
    )


def clear_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Set ``value`` to null for valid messages, which roughly halves the cached size."""
    return decoded.withColumn("value", when(col("error").isNotNull(), col("value")))


def select_valid(decoded: DataFrame) -> DataFrame:
    """Return the valid messages without their raw payload."""
    return decoded.where(col("error").isNull()).drop("value", "error")


def select_invalid(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw payload, source metadata and error code."""
    output_cols = [
        name
        for name in ("seq", "shard", "arrival_ms", "file", "value", "error")
        if name in decoded.columns
    ]
    return decoded.where(col("error").isNotNull()).select(*output_cols)


def _apply_validation(
    df: DataFrame, fields: Sequence[Field], error: Column, on_error: OnError
) -> DataFrame:
    if on_error not in ("keep", "fail"):
        raise ValueError(f"on_error must be 'keep' or 'fail', not {on_error!r}")
    is_valid = col("error").isNull()
    output_cols = {field.name: when(is_valid, col(field.name)) for field in fields}
    decoded = evaluate_once(
        df.withColumn("error", error), **output_cols, error=col("error")
    )
    if on_error == "keep":
        return decoded
    # Assert in a filter so that column pruning cannot remove the check.
    return decoded.where(
        assert_true(is_valid, concat(lit("Invalid message: "), "error")).isNull()
    )
