"""Parquet table sinks that commit data as immutable directories.

Each batch is written to a hidden staging directory, renamed into place and then marked as complete, so readers never
see a partial batch and a failed write leaves the table unchanged. Committed files are never modified or deleted. Each
table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from clicktide.folders import Folder, drafting
from clicktide.functions.epoch import partition_day
from clicktide.functions.literals import as_struct_type, create_small_dataframe
from clicktide.sinks.base import Sink

# An empty Parquet file contains only its schema, so anything larger can be treated as non-empty without reading it.
_EMPTY_FILE_BYTES = 2_048

_SALT_BUCKETS_PER_PARTITION = 16
_MAX_LISTED_DAYS = 1_000


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: str, **options: str
) -> DataFrame:
    """Read the given Parquet directories, returning exactly the columns in ``schema``."""
    if not paths:
        return create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(*as_struct_type(schema).names)
    )


@dataclass(frozen=True)
class DayFilter:
    """Day partitions to scan, used for partition pruning. ``None`` selects all days."""

    numbers: Sequence[int] | None = None

    @classmethod
    def covering(cls, df: DataFrame, time_col: Column | str) -> DayFilter:
        """Build a filter for the days present in ``df``, or for all days if there are too many to list."""
        day_rows = (
            df.select(partition_day(time_col)).distinct().take(_MAX_LISTED_DAYS + 1)
        )
        return cls(
            [day for (day,) in day_rows] if len(day_rows) <= _MAX_LISTED_DAYS else None
        )

    def include(self, day: Column) -> Column:
        return lit(True) if self.numbers is None else day.isin(list(self.numbers))


ALL_DAYS = DayFilter()


@dataclass(frozen=True)
class AppendTable(Sink):
    """Appends each batch exactly once, as ``<path>/batch=<batch_id>``. Reading an empty table requires ``schema``.

    If ``writers`` is set, each batch is repartitioned into that many write tasks; otherwise it is written by the tasks
    that computed it. ``rows_per_file`` caps the number of rows in each output file.
    """

    path: str
    schema: str | None = None
    partition_by: Sequence[str] = ()
    writers: int | None = None
    rows_per_file: int | None = None

    def holds(self, spark: SparkSession, batch_id: str) -> bool:
        return Folder(spark, f"{self.path}/batch={batch_id}").is_published()

    def deliver(self, df: DataFrame, batch_id: str) -> None:
        spark = df.sparkSession
        root = Folder(spark, self.path)
        repartitioned = (
            df.repartition(self.writers)
            if self.writers
            else _repartition_for_write(df, self.partition_by)
        )
        write_options = (
            {"maxRecordsPerFile": self.rows_per_file} if self.rows_per_file else {}
        )
        with drafting(root) as staging:
            repartitioned.write.options(**write_options).partitionBy(
                *self.partition_by
            ).parquet(staging.path)
            if (
                staging.size() > _EMPTY_FILE_BYTES
                or not spark.read.schema(df.schema).parquet(staging.path).isEmpty()
            ):
                staging.publish_as(root / f"batch={batch_id}")

    def is_empty(self, spark: SparkSession) -> bool:
        return not Folder(spark, self.path).published("batch=")

    def read(self, spark: SparkSession) -> DataFrame:
        paths = [
            f"{self.path}/{name}"
            for name in Folder(spark, self.path).published("batch=")
        ]
        if self.schema is None:
            return (
                spark.read.option("basePath", self.path).parquet(*paths).drop("batch")
            )
        return read_folders(spark, paths, self.schema, basePath=self.path)


@dataclass(frozen=True)
class DistinctTable(Sink):
    """Appends only rows whose ``keys`` are not already in the table. Keys must be unique within a batch.

    Rows are partitioned by the day of ``time``, which must be a key column, so writes scan only affected partitions.
    """

    path: str
    schema: str
    keys: Sequence[str]
    time: str

    def deliver(self, df: DataFrame, batch_id: str) -> None:
        spark = df.sparkSession
        df = df.select(*as_struct_type(self.schema).names)
        if not self._batches.is_empty(spark):
            existing = self.read(spark, DayFilter.covering(df, self.time))
            df = df.join(
                existing,
                [df[key].eqNullSafe(existing[key]) for key in self.keys],
                "left_anti",
            )
        self._batches.write(df.withColumn("day", partition_day(self.time)), batch_id)

    def read(self, spark: SparkSession, days: DayFilter = ALL_DAYS) -> DataFrame:
        """Read the table, optionally restricted to the partitions selected by ``days``."""
        return self._batches.read(spark).where(days.include(col("day"))).drop("day")

    @property
    def _batches(self) -> AppendTable:
        return AppendTable(self.path, f"{self.schema}, day bigint", ["day"])


@dataclass(frozen=True)
class DailyTable(Sink):
    """Overwrites only the UTC day partitions present in each batch (dynamic partition overwrite).

    Each day is stored as ``<path>/day=<days since 1970>/run=<number>``, and ``read`` uses its latest run. Earlier runs
    remain as history until storage retention policies remove them. The day is derived from ``time``, a SQL expression.
    """

    path: str
    schema: str
    time: str

    def deliver(self, df: DataFrame, batch_id: str) -> None:
        root = Folder(df.sparkSession, self.path)
        with drafting(root) as staging:
            df_with_day = df.withColumn("day", partition_day(expr(self.time)))
            _repartition_for_write(df_with_day, ["day"]).write.partitionBy(
                "day"
            ).parquet(staging.path)
            for day in staging.names("day="):
                next_run = (
                    max(
                        (
                            int(run.removeprefix("run="))
                            for run in (root / day).published("run=")
                        ),
                        default=0,
                    )
                    + 1
                )
                (staging / day).publish_as(root / f"{day}/run={next_run:06d}")

    def read(self, spark: SparkSession) -> DataFrame:
        root = Folder(spark, self.path)
        day_folders = (root / day for day in root.names("day="))
        latest_run_paths = [
            f"{folder.path}/{run}"
            for folder in day_folders
            for run in folder.published("run=")[-1:]
        ]
        return read_folders(spark, latest_run_paths, self.schema)


def _repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns and a salt, to limit small files and spread large partitions across tasks."""
    if not partition_by:
        return df
    salt = pmod(xxhash64(*df.columns), _SALT_BUCKETS_PER_PARTITION)
    return (
        df.withColumn("_lane", salt)
        .hint("rebalance", *partition_by, "_lane")
        .drop("_lane")
    )
