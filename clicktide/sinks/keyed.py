"""A merge-on-read Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, max_by, struct

from clicktide.folders import Folder, drafting
from clicktide.functions.literals import as_struct_type
from clicktide.sinks.base import Sink
from clicktide.sinks.tables import read_folders

DELETED = "deleted"
_VERSION = "row_version"


@dataclass(frozen=True)
class KeyedTable(Sink):
    """Upserts by ``keys``: each row replaces all matching stored rows, or deletes them if its ``deleted`` flag is true.

    Without ``version``, the last write wins. With it, the row with the highest values in those integer columns wins
    regardless of write order, and tombstones are retained, so rows can be redelivered or arrive out of order.

    Keys must be unique within a batch. Each batch is stored alongside the base snapshot and merged by ``read``, so
    write cost depends on batch size, not table size. After ``compact_every`` batches, the table is compacted into the
    base of a new ``generation=<number>`` directory. Only the latest generation is read; older ones are left to storage
    retention policies.
    """

    path: str
    schema: str
    keys: Sequence[str]
    compact_every: int = 360
    version: Sequence[str] = ()

    def reset(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Duplicate keys are allowed, and missing columns are filled with nulls."""
        self._start_generation(df.to(as_struct_type(self.schema)))

    def holds(self, spark: SparkSession, batch_id: str) -> bool:
        return any(
            name.split("-", 1)[1] == batch_id
            for name in self._current(spark).published("changes=")
        )

    def deliver(self, df: DataFrame, batch_id: str) -> None:
        spark = df.sparkSession
        # Compact before writing so that holds() can still find the latest batch, the only one replayed on restart.
        if len(self._current(spark).published("changes=")) >= self.compact_every:
            self._start_generation(
                self._merged(spark) if self.version else self.read(spark)
            )
        generation = self._current(spark)
        batch_number = len(generation.published("changes=")) + 1
        is_deleted = col(DELETED) if DELETED in df.columns else lit(False)
        version = array(*(self.version or [lit(batch_number)])).cast("array<bigint>")
        with drafting(generation) as staging:
            df.select(
                *self._columns, is_deleted.alias(DELETED), version.alias(_VERSION)
            ).write.parquet(staging.path)
            staging.publish_as(generation / f"changes={batch_number:06d}-{batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            self._merged(spark)
            .where(~col(DELETED).eqNullSafe(True))
            .select(*self._columns)
        )

    def _merged(self, spark: SparkSession) -> DataFrame:
        """Merge changes into the base snapshot, keeping tombstones. Any change supersedes an unversioned base row."""
        generation = self._current(spark)
        storage_schema = f"{self.schema}, {DELETED} boolean, {_VERSION} array<bigint>"
        base_paths = [f"{generation.path}/{name}" for name in generation.names("base")]
        change_paths = [
            f"{generation.path}/{name}" for name in generation.published("changes=")
        ]
        base = read_folders(spark, base_paths, storage_schema)
        if not change_paths:
            return base
        changes = read_folders(spark, change_paths, storage_schema)
        # Join before aggregating, because AQE skew join optimization only applies when both sides are plain shuffles.
        join_condition = [base[key].eqNullSafe(changes[key]) for key in self.keys]
        unchanged = base.join(changes, join_condition, "left_anti")
        has_versioned_base = bool(self.version and base_paths)
        if has_versioned_base:
            changes = changes.unionByName(
                base.where(col(_VERSION).isNotNull()).join(
                    changes, join_condition, "left_semi"
                )
            )
        if has_versioned_base or len(change_paths) > 1:
            latest_row = max_by(struct(*changes.columns), _VERSION)
            changes = (
                changes.groupBy(*self.keys)
                .agg(latest_row.alias("latest"))
                .select("latest.*")
            )
        return unchanged.unionByName(changes)

    def _start_generation(self, base: DataFrame) -> None:
        root = Folder(base.sparkSession, self.path)
        with drafting(root) as staging:
            base.write.parquet(f"{staging.path}/base")
            staging.publish_as(_generation_folder(root, _latest_generation(root) + 1))

    @property
    def _columns(self) -> list[str]:
        return as_struct_type(self.schema).names

    def _current(self, spark: SparkSession) -> Folder:
        root = Folder(spark, self.path)
        return _generation_folder(root, _latest_generation(root))


def _generation_folder(root: Folder, number: int) -> Folder:
    return root / f"generation={number:06d}"


def _latest_generation(root: Folder) -> int:
    return max(
        (
            int(name.removeprefix("generation="))
            for name in root.published("generation=")
        ),
        default=0,
    )
