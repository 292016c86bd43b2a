"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    count,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from clicktide.folders import StagingFolder, Folder

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20


def get_session(app_name: str = "clicktide") -> SparkSession:
    """Get or create a Spark session. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="clicktide-")
        sc.setCheckpointDir(root)
    return root


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique working directory path under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/clicktide/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, to truncate lineage and survive executor loss.

    Unlike ``checkpoint()``, Parquet is compressed and gives Spark accurate size statistics. A checkpoint inherits its
    plan's size estimate, which every join multiplies, so iterative joins leave the planner computing with huge numbers.
    """
    return _write_and_read(rows, new_work_folder(rows.sparkSession, "step"))


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Temporary tables scoped to a ``with`` block. Use ``materialize`` for results that must outlive the block."""

    def __init__(self, spark: SparkSession) -> None:
        self._root = Folder(spark, shared_root(spark)) / "clicktide"
        self._drafts: dict[DataFrame, StagingFolder] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.free(*self._drafts)

    def table(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``rows`` as a temporary table in shared storage, then free ``replacing``, if given."""
        staging = StagingFolder(self._root)
        materialized = _write_and_read(rows, f"{staging.path}/rows")
        self._drafts[materialized] = staging
        self.free(replacing)
        return materialized

    def free(self, *tables: DataFrame | None) -> None:
        """Delete the given tables, ignoring any that this scratch space did not create."""
        for table in tables:
            if table in self._drafts:
                self._drafts.pop(table).discard()


def estimate_byte_size(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of ``value`` in a Spark row."""
    if isinstance(data_type, StructType):
        return sum(
            (
                estimate_byte_size(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(8).cast("long"),
        )
    if isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(8).cast("long"),
            lambda acc, x: acc + estimate_byte_size(x, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType, MapType)):
        payload_bytes = octet_length(
            value.cast("string") if isinstance(data_type, MapType) else value
        )
    else:
        return lit(8)
    return coalesce(payload_bytes, lit(0)) + 8


def fits_broadcast(rows: DataFrame) -> bool:
    """Check ``rows`` against the broadcast row and byte limits. This scans the input, so it should be cheap to read."""
    row_count, size_bytes = rows.agg(
        count("*"), F.sum(estimate_byte_size(struct("*"), rows.schema))
    ).first()
    return row_count <= MAX_BROADCAST_ROWS and (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if its measured size is within the broadcast limits."""
    return broadcast(rows) if fits_broadcast(rows) else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across the actions in a ``with`` block, and unpersist on exit."""
    # Let AQE coalesce small partitions of the cached result, which would otherwise be written as many small files.
    with settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
