"""Readers for Parquet tables stored at ``<data_dir>/<name>.parquet``, as either a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktide import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = (
        spark.read.schema(schemas.TABLES[name])
        if name in schemas.TABLES
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, bounded: bool = False
) -> DataFrame:
    """Read a table as a stream. Each micro-batch reads all available files, or at most one per core if ``bounded``."""
    read_options = (
        {"maxFilesPerTrigger": spark.sparkContext.defaultParallelism} if bounded else {}
    )
    # The file source treats a plain path as a directory, so use a glob pattern, which can also match a single file.
    return (
        spark.readStream.schema(schemas.TABLES[name])
        .options(**read_options)
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down to the Parquet scan."""
    for column in columns:
        df = df.where(col(column).isNotNull())
    return df


def filter_valid_clicks(clicks: DataFrame) -> DataFrame:
    """Keep clicks with a non-null ad ID, device ID and event time."""
    return filter_not_null(clicks, *schemas.CLICK_FIELDS)


def filter_valid_views(views: DataFrame) -> DataFrame:
    """Keep views with a non-null user ID and event time. The page may be null."""
    return filter_not_null(views, "user_id", "time_ms")


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid clicks from the archive. Delivery is at-least-once, so rows with the same ``seq`` are duplicates."""
    return filter_valid_clicks(read_table(spark, data_dir, "ad_clicks"))


def read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid views from the archive. Delivery is at-least-once, so rows with the same ``seq`` are duplicates."""
    return filter_valid_views(read_table(spark, data_dir, "page_views"))


def stream_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_clicks(stream_table(spark, data_dir, "ad_clicks"))


def stream_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_views(stream_table(spark, data_dir, "page_views"))
