"""State persisted between micro-batches.

Some rules need exact row ordering across keys, or a clock other than Spark's watermark. Their jobs run a batch
operator over the union of each micro-batch and the previous batch's pending rows, such as the deadlines of the last two
minutes. This state is a small Parquet table and a few scalar values in the job's checkpoint. Rows that are needed only
once, many batches later, go into a ``RowBuffer`` instead, which avoids rewriting them in every batch.
"""

from __future__ import annotations

import json
from collections import deque
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clicktide.folders import StagingFolder, Folder
from clicktide.functions.epoch import EARLIEST_MS, TumblingWindow
from clicktide.streaming.runner import Batch, RunConfig


@dataclass(frozen=True)
class BatchState:
    """State saved by the previous batch: named scalar values (``marks``) and the path to its pending rows, if any."""

    marks: dict[str, int | None] = field(default_factory=dict)
    rows_path: str | None = None

    def joined_by(self, new_rows: DataFrame) -> DataFrame:
        """Union ``new_rows`` with the rows in state, which must have the same schema."""
        if self.rows_path is None:
            return new_rows
        return new_rows.unionByName(
            new_rows.sparkSession.read.schema(new_rows.schema).parquet(self.rows_path)
        )

    def count(self, spark: SparkSession) -> int:
        """Count the rows in state without reading any columns."""
        return (
            0
            if self.rows_path is None
            else spark.read.schema(StructType()).parquet(self.rows_path).count()
        )

    def highest(self, key: str, value: int | None) -> int | None:
        """Return the maximum of ``marks[key]`` and ``value``, ignoring missing values."""
        return max(
            (
                candidate
                for candidate in (self.marks.get(key), value)
                if candidate is not None
            ),
            default=None,
        )


class BatchStateStore:
    """Stores a state snapshot per batch, so a batch replayed after a restart starts from the same state."""

    def __init__(self, config: RunConfig) -> None:
        self._path = f"{config.checkpoint}/carry"
        self._saved: deque[StagingFolder] = deque()

    def load(self, batch: Batch) -> BatchState:
        root = Folder(batch.spark, self._path)
        earlier_snapshots = [
            name
            for name in root.published("after=")
            if name < _state_folder_name(batch)
        ]
        if not earlier_snapshots:
            return BatchState()
        latest = root / earlier_snapshots[-1]
        rows_folder = latest / "rows"
        return BatchState(
            json.loads(latest.read_text("marks.json")),
            rows_folder.path if rows_folder.exists() else None,
        )

    def save(
        self, batch: Batch, rows: DataFrame | None = None, **marks: int | None
    ) -> None:
        """Persist ``rows`` and ``marks``, and delete this run's snapshots that are no longer needed for recovery."""
        root = Folder(batch.spark, self._path)
        target = root / _state_folder_name(batch)
        if target.is_published():
            return
        staging = StagingFolder(root)
        staging.write_text("marks.json", json.dumps(marks))
        if rows is not None:
            rows.write.parquet(f"{staging.path}/rows")
        staging.publish_as(target)
        self._saved.append(staging)
        if len(self._saved) > 2:
            self._saved.popleft().discard()


class RowBuffer:
    """A write-once buffer of rows for later batches. Entries expire after ``until``, a timestamp or batch number."""

    def __init__(self, config: RunConfig, name: str) -> None:
        self._path = f"{config.checkpoint}/{name}"
        self._written: list[tuple[int, StagingFolder]] = []

    def add(self, batch: Batch, rows: DataFrame, until: int) -> None:
        root = Folder(batch.spark, self._path)
        target = root / f"{_state_folder_name(batch)}_{until}"
        if not target.is_published():
            staging = StagingFolder(root)
            rows.write.parquet(staging.path)
            staging.publish_as(target)
            self._written.append((until, staging))

    def joined_by(self, batch: Batch, new_rows: DataFrame, cutoff: int) -> DataFrame:
        """Union ``new_rows`` with the rows buffered by earlier batches whose ``until`` is at least ``cutoff``."""
        names = Folder(batch.spark, self._path).published("after=")
        paths = [
            f"{self._path}/{name}"
            for name in names
            if name < _state_folder_name(batch) and int(name.split("_")[1]) >= cutoff
        ]
        return (
            new_rows.unionByName(
                batch.spark.read.schema(new_rows.schema).parquet(*paths)
            )
            if paths
            else new_rows
        )

    def free(self, cutoff: int) -> None:
        """Delete this run's entries that expire before ``cutoff``. A replay of the current batch must not need them."""
        for until, staging in self._written:
            if until < cutoff:
                staging.discard()
        self._written = [entry for entry in self._written if entry[0] >= cutoff]


@dataclass(frozen=True)
class Watermark:
    """A full-range 64-bit watermark before and after a batch. A timestamp has passed once the watermark exceeds it."""

    seen_ms: int | None
    before_ms: int
    after_ms: int

    @classmethod
    def of(cls, state: BatchState, max_time_ms: int | None, delay_ms: int) -> Watermark:
        """Compute the watermark from the saved ``seen_ms`` and the batch's maximum event time."""
        high_water_marks = [
            state.marks.get("seen_ms"),
            state.highest("seen_ms", max_time_ms),
        ]
        return cls(
            high_water_marks[1],
            *(
                EARLIEST_MS if time is None else max(time - delay_ms, EARLIEST_MS)
                for time in high_water_marks
            ),
        )

    def had_passed(self, time_col: str) -> Column:
        return col(time_col) < self.before_ms

    def has_passed(self, time_col: str) -> Column:
        return col(time_col) < self.after_ms

    def passes(self, time_col: str) -> Column:
        return self.has_passed(time_col) & ~self.had_passed(time_col)

    def closes_any(self, window: TumblingWindow) -> bool:
        return (
            self.before_ms + (window.offset_ms - self.before_ms) % window.size_ms
            < self.after_ms
        )


def _state_folder_name(batch: Batch) -> str:
    return f"after={batch.number:012d}"
