"""Per-run working directories for the built-in queries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from clicktide import schemas
from clicktide.folders import Folder
from clicktide.session import new_work_folder
from clicktide.sinks import AppendTable
from clicktide.sources.tables import table_path
from clicktide.streaming.runner import RunConfig, start_stream

_STORED_BYTES_PER_STATE_PARTITION = 64 * 2**20


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` for one run's checkpoint, output and quarantine."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.root = new_work_folder(spark, purpose)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.path(name), schema)

    @property
    def quarantine(self) -> AppendTable:
        return self.table("quarantine", schemas.REJECTED_MESSAGE)

    def backlog_run(self, data_dir: str, table: str) -> RunConfig:
        """Configure a run that processes a stored table and stops, sizing state partitions to the table and cluster."""
        cores = self.spark.sparkContext.defaultParallelism
        min_partitions = math.ceil(
            Folder(self.spark, table_path(data_dir, table)).size()
            / _STORED_BYTES_PER_STATE_PARTITION
        )
        return RunConfig(
            self.path("checkpoint"),
            drain=True,
            state_partitions=max(min_partitions, cores),
        )

    def drain(
        self, stream: DataFrame, config: RunConfig, output_mode: str = "append"
    ) -> DataFrame:
        """Write a stream to the output table, wait for it to terminate, and return the table's contents."""
        output = self.table("output", _nullable_schema(stream))
        start_stream(stream, output, config, output_mode).awaitTermination()
        return output.read(self.spark)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a workspace table and read it back."""
        table = self.table(name, _nullable_schema(df))
        table.write(df)
        return table.read(self.spark)


def _nullable_schema(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
