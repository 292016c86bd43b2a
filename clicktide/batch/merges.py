"""Result tables that are updated incrementally with new and late events.

``build`` runs the initial load from an archive. ``merge`` then recomputes only the rows affected by its events and
writes only the changes. Merges are idempotent, so a partially failed merge is safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode

from clicktide.functions.epoch import (
    saturating_subtract,
    floor_div,
    saturating_add,
    partition_day,
)
from clicktide.operators.distinct import HOURLY_AD_REACH, WINDOW_END, distinct_in_window
from clicktide.operators.inactivity import (
    DEFAULT_TIMEOUT_MS,
    InactivityRule,
    inactivity_alerts,
)
from clicktide.schemas import CLICK_FIELDS, VIEW_FIELDS
from clicktide.session import broadcast_if_small, materialize
from clicktide.sinks import DistinctTable, KeyedTable
from clicktide.sinks.keyed import DELETED
from clicktide.sinks.tables import DayFilter

ORIGIN_ARCHIVE = "archive"
ORIGIN_TOPIC = "topic"


class ClickTable:
    """Clicks deduplicated by ad, device and time, each with its first ``arrival_ms`` and its ``origin``."""

    def __init__(self, path: str, archive: DataFrame) -> None:
        self._archive = archive
        schema = (
            "ad_id int, dev_id string, time_ms bigint, arrival_ms bigint, origin string"
        )
        self._clicks = DistinctTable(path, schema, CLICK_FIELDS, "time_ms")

    def build(self) -> None:
        self._insert(self._archive, ORIGIN_ARCHIVE)

    def merge(self, clicks: DataFrame) -> None:
        """Insert new clicks, leaving existing rows unchanged."""
        self._insert(clicks, ORIGIN_TOPIC)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._clicks.read(spark)

    def _insert(self, clicks: DataFrame, origin: str) -> None:
        first_arrivals = clicks.groupBy(*CLICK_FIELDS).agg(
            F.min("arrival_ms").alias("arrival_ms")
        )
        self._clicks.write(first_arrivals.withColumn("origin", lit(origin)))


class ReachTable:
    """Hourly reach per ad, with ``added_devices`` counting the devices added by merges.

    Distinct counts are not additive, so the underlying device IDs are stored as well.
    """

    def __init__(self, path: str, archive: DataFrame) -> None:
        self._archive = archive
        key_schema = "window_end_ms bigint, ad_id int"
        self._devices = DistinctTable(
            f"{path}/devices",
            f"{key_schema}, dev_id string, origin string",
            HOURLY_AD_REACH.member,
            WINDOW_END,
        )
        self._counts = KeyedTable(
            f"{path}/counts",
            f"{key_schema}, device_count bigint, added_devices bigint",
            HOURLY_AD_REACH.cell,
        )

    def build(self) -> None:
        self._devices.write(
            distinct_in_window(self._archive).withColumn("origin", lit(ORIGIN_ARCHIVE))
        )
        self._counts.reset(self._count(self._devices.read(self._archive.sparkSession)))

    def merge(self, clicks: DataFrame) -> None:
        """Update the counts with new clicks, regardless of how late they arrive."""
        spark = clicks.sparkSession
        devices = distinct_in_window(clicks)
        self._devices.write(devices.withColumn("origin", lit(ORIGIN_TOPIC)))

        affected_keys = materialize(devices.select(*HOURLY_AD_REACH.cell).distinct())
        day_filter = DayFilter.covering(affected_keys, WINDOW_END)
        affected_keys = broadcast_if_small(affected_keys)
        recomputed = self._count(
            self._devices.read(spark, day_filter).join(
                affected_keys, HOURLY_AD_REACH.cell, "left_semi"
            )
        )
        existing = self.read(spark).where(day_filter.include(partition_day(WINDOW_END)))
        _write_if_not_empty(
            materialize(recomputed.join(existing, recomputed.columns, "left_anti")),
            self._counts,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._counts.read(spark)

    @staticmethod
    def _count(devices: DataFrame) -> DataFrame:
        return devices.groupBy(*HOURLY_AD_REACH.cell).agg(
            count("*").alias("device_count"),
            count_if(col("origin") == ORIGIN_TOPIC).alias("added_devices"),
        )


class AlertTable:
    """Event-time alerts computed from the views in ``archive`` and all views merged since.

    When two views have the same event time, the archived view sorts first.
    """

    def __init__(
        self, path: str, archive: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS
    ) -> None:
        self._rule = InactivityRule(
            timeout_ms=timeout_ms, tie_break=("is_merged", "seq")
        )
        self._archive = archive.select(
            "seq", *VIEW_FIELDS, lit(False).alias("is_merged")
        )
        self._alerts = KeyedTable(
            f"{path}/alerts", "user_id bigint, alert_ms bigint", ["user_id", "alert_ms"]
        )
        self._merged = DistinctTable(
            f"{path}/views",
            "seq bigint, user_id bigint, page string, time_ms bigint",
            ["seq", "time_ms"],
            "time_ms",
        )

    def build(self) -> None:
        self._alerts.reset(inactivity_alerts(self._archive, self._rule))

    def merge(self, views: DataFrame) -> DataFrame:
        """Merge new views and return the changed alerts, with an ``outcome`` of 'added' or 'withdrawn'.

        Event time is bucketed into spans one timeout long. A new view can affect only that user's alerts triggered
        in the same span or the previous one, and recomputing those needs no data beyond the next span.
        """
        spark = views.sparkSession
        timeout_ms = self._rule.timeout_ms
        self._merged.write(views)

        shifted_times = array(
            saturating_subtract("time_ms", timeout_ms),
            "time_ms",
            saturating_add("time_ms", timeout_ms),
        )
        exploded_times = views.select(
            "user_id", posexplode(shifted_times).alias("side", "time_ms")
        )
        spans = exploded_times.groupBy(
            "user_id", floor_div("time_ms", timeout_ms).alias("span")
        )
        spans = broadcast_if_small(
            materialize(spans.agg((F.min("side") < 2).alias("may_change")))
        )
        is_affected_day = DayFilter.covering(exploded_times, "time_ms").include(
            partition_day("time_ms")
        )

        def join_affected_spans(df: DataFrame) -> DataFrame:
            df = df.where(is_affected_day).withColumn(
                "span", floor_div("time_ms", timeout_ms)
            )
            return df.join(spans, ["user_id", "span"])

        all_views = self._archive.unionByName(
            self._merged.read(spark).withColumn("is_merged", lit(True))
        )
        recomputed = inactivity_alerts(
            materialize(join_affected_spans(all_views)), self._rule
        ).withColumn("outcome", lit("added"))
        existing = join_affected_spans(
            self.read(spark).withColumn(
                "time_ms", saturating_subtract("alert_ms", timeout_ms)
            )
        )
        changes = materialize(
            recomputed.unionByName(
                existing.withColumn("outcome", lit("withdrawn")),
                allowMissingColumns=True,
            )
            .where("may_change")
            .groupBy("user_id", "alert_ms")
            .agg(count("*").alias("sides"), F.min("outcome").alias("outcome"))
            .where(col("sides") == 1)
            .drop("sides")
        )
        _write_if_not_empty(
            changes.withColumn(DELETED, col("outcome") == "withdrawn"), self._alerts
        )
        return changes

    def read(self, spark: SparkSession) -> DataFrame:
        return self._alerts.read(spark)


def _write_if_not_empty(changes: DataFrame, table: KeyedTable) -> None:
    if not changes.isEmpty():
        table.write(changes)
