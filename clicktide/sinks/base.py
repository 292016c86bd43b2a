"""The ``Sink`` interface, plus the console and fail-fast sinks, which persist no data."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from clicktide.schemas import ARRIVAL_ORDER


class Sink(ABC):
    """Base class for sinks, which write one batch at a time from a backfill or a stream."""

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Write all rows of ``df`` or raise. A batch replayed after a restart has the same ``batch_id``."""
        if batch_id is None:
            self.deliver(df, uuid.uuid4().hex)
        elif not self.holds(df.sparkSession, batch_id):
            self.deliver(df, batch_id)

    def holds(self, spark: SparkSession, batch_id: str) -> bool:
        """Return whether the batch is already committed. Sinks that cannot check get at-least-once delivery."""
        return False

    @abstractmethod
    def deliver(self, df: DataFrame, batch_id: str) -> None:
        """Write a batch that has not been committed yet."""


class ConsoleSink(Sink):
    """Prints every row as a line of JSON, fetching one partition at a time."""

    def deliver(self, df: DataFrame, batch_id: str) -> None:
        json_lines = df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
        for (line,) in json_lines.toLocalIterator():
            print(line, flush=True)


class InvalidMessage(ValueError):
    """Raised when a fail-fast job encounters an invalid message."""


class StopOnInvalid(Sink):
    """Fail-fast quarantine sink that stores nothing and raises an error identifying a batch's first invalid message."""

    def deliver(self, df: DataFrame, batch_id: str) -> None:
        sort_columns = [
            name for name in (*ARRIVAL_ORDER, "file", "error") if name in df.columns
        ]
        # Keep the raw payload out of the exception, and therefore the logs, because it may contain a password.
        first_invalid = df.drop("value").orderBy(*sort_columns).first()
        if first_invalid is not None:
            raise InvalidMessage(
                ", ".join(
                    f"{name}={value}" for name, value in first_invalid.asDict().items()
                )
            )
