"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, transform


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, using a single-row generator to avoid re-evaluation.

    Catalyst inlines a plain projection into every filter pushed down through it, so it may be evaluated many times per
    row. Filters on a generator's output cannot be pushed down, while filters on other columns still reach the scan.
    """
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(
        *(name for name in df.columns if name not in columns),
        inline(array(struct(*aliased))),
    )
