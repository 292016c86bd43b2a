"""Recovery of quarantined lines that failed validation only because of whitespace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_join, btrim, col, lit, split, transform, when

from clicktide import schemas
from clicktide.operators.decode import Field, select_valid, decode_delimited
from clicktide.session import ScratchSpace
from clicktide.sinks import DistinctTable, KeyedTable
from clicktide.sinks.keyed import DELETED


def open_quarantine_table(path: str) -> KeyedTable:
    """Open a single topic's quarantine as a keyed table that supports deletes."""
    return KeyedTable(path, schemas.REJECTED_MESSAGE, ["seq"])


def open_recovered_table(path: str, fields: Sequence[Field]) -> DistinctTable:
    """Open a table of typed events that uses the archive schema and deduplicates by message."""
    schema = "seq bigint, shard int, arrival_ms bigint, " + ", ".join(
        f"{f.name} {f.data_type}" for f in fields
    )
    return DistinctTable(path, schema, schemas.ARRIVAL_ORDER, "arrival_ms")


def normalize_whitespace(line: Column) -> Column:
    """Trim each field, and convert tab delimiters to commas if the line contains no comma."""
    parts = when(line.contains(","), split(line, ",")).otherwise(split(line, "\t"))
    return array_join(transform(parts, lambda part: btrim(part, lit(" \t\r\n"))), ",")


def retry_quarantine(
    spark: SparkSession,
    quarantine: KeyedTable,
    target: DistinctTable,
    fields: Sequence[Field],
) -> None:
    """Move messages that are valid after ``normalize_whitespace`` from the quarantine to ``target``.

    Messages are written before they are deleted and the target deduplicates them, so a failed retry is safe to rerun.
    """
    normalized = (
        quarantine.read(spark)
        .drop("error")
        .withColumn("value", normalize_whitespace(col("value")))
    )
    with ScratchSpace(spark) as scratch:
        recovered = scratch.table(select_valid(decode_delimited(normalized, fields)))
        if not recovered.isEmpty():
            target.write(recovered)
            null_string = lit(None).cast("string")
            quarantine.write(
                recovered.withColumns(
                    {"value": null_string, "error": null_string, DELETED: lit(True)}
                )
            )
