"""Small Python values as query plan literals. They reach the JVM in one call and need no Python worker."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType, StructType


def as_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def array_literal(values: Sequence, element_type: DataType) -> Column:
    return from_json(lit(json.dumps(list(values))), ArrayType(element_type))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from rows of numbers and strings."""
    schema = as_struct_type(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return (
        spark.range(0, 1, numPartitions=1)
        .select(inline(array_literal(records, schema)))
        .limit(len(records))
    )
