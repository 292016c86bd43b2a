"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from clicktide import schemas
from clicktide.sinks import AppendTable, Sink
from clicktide.streaming.runner import RunConfig

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(rows, schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def create_df(spark, rows, schema: str):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def as_messages(values):
    """Wrap values as message rows that arrive one millisecond apart, in the given order."""
    return [(seq, 0, seq, value) for seq, value in enumerate(values)]


def row_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset, ignoring order but counting duplicates."""
    return Counter(
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in (*schemas.TABLES, "events"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(df, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB result of ``sql``, and return the row count."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert row_multiset(row.values() for row in actual.to_pylist()) == row_multiset(
        row.values() for row in expected.to_pylist()
    )
    return actual.num_rows


class StreamHarness:
    """Manages a streaming test's input directory, checkpoint and output tables. Each input file is one micro-batch."""

    def __init__(self, spark, root: Path, schema: str = schemas.MESSAGE) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.folder = root / "inbox"
        self.folder.mkdir(parents=True)
        self.run = RunConfig(str(root / "checkpoint"), drain=True, state_partitions=2)
        self.quarantine = self.table("quarantine", schemas.REJECTED_MESSAGE)
        self._delivered = 0

    def deliver(self, *batches) -> None:
        for rows in batches:
            self._delivered += 1
            staging_path = self.root / f"{self._delivered:04d}.parquet"
            pq.write_table(arrow_table(rows, self.schema), staging_path)
            # Spark's file source processes files in modification-time order.
            os.utime(staging_path, (self._delivered, self._delivered))
            staging_path.rename(self.folder / staging_path.name)

    def stream(self):
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.folder))
        )

    def table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(str(self.root / name), schema)


class FailAfterWriteSink(Sink):
    """Writes a batch to the target sink, then raises to simulate a connection lost before the write is acknowledged."""

    def __init__(self, target: Sink) -> None:
        self.target = target

    def deliver(self, df, label: str) -> None:
        self.target.write(df, label)
        raise ConnectionError("connection lost")


def await_query(query):
    query.awaitTermination()
    return query


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def read_batch_state_rows(harness: StreamHarness):
    """Read the state rows checkpointed by the job's latest micro-batch."""
    return harness.spark.read.parquet(
        f"{max((harness.root / 'checkpoint/carry').glob('after=*'))}/rows"
    )


def read_buffered_rows(harness: StreamHarness, name: str, watermark: int):
    """Read the buffered rows that the job would still scan at ``watermark``."""
    batch_dirs = (harness.root / "checkpoint" / name).glob("after=*")
    return harness.spark.read.parquet(
        *(str(path) for path in batch_dirs if int(path.name.split("_")[1]) >= watermark)
    )


def parquet_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}
