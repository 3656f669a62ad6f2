"""Device and antenna activity reports over the archive (see ``operators.activity``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, forecast, heavy_hitters, reach
from ..session import new_work_dir
from ..sinks.tables import ParquetTableStore
from ..sources.tables import TableFolder

# A week, an evening with the night after it, and a single hour.
REACH_PERIODS = (("2025-06-02T00:00:00Z", "2025-06-09T00:00:00Z"), ("2025-06-03T18:00:00Z", "2025-06-04T07:00:00Z"),
                 ("2025-06-05T12:00:00Z", "2025-06-05T13:00:00Z"))


def device_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return activity.device_first_last_seen(TableFolder(spark, root).traffic())


def device_sessions(spark: SparkSession, root: str) -> DataFrame:
    return activity.device_sessions(TableFolder(spark, root).traffic())


def antenna_handover_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.antenna_handovers(TableFolder(spark, root).traffic())


def hourly_active_devices(spark: SparkSession, root: str) -> DataFrame:
    return activity.hourly_active_devices(TableFolder(spark, root).traffic())


def users_without_traffic(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return activity.users_without_traffic(t.traffic(), t.users())


def unknown_device_traffic(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return activity.unknown_device_traffic(t.traffic(), t.users())


def antenna_peak_windows(spark: SparkSession, root: str) -> DataFrame:
    return activity.antenna_peak_windows(TableFolder(spark, root).traffic())


def top_apps_by_antenna(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return activity.top_apps_by_antenna(t.traffic(), t.users())


def top_devices_daily(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return activity.top_devices_daily(t.traffic(), t.users())


def approx_daily_devices_by_app(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_daily_devices_by_app(TableFolder(spark, root).traffic())


def bytes_quantiles_by_app(spark: SparkSession, root: str) -> DataFrame:
    return activity.bytes_quantiles_by_app(TableFolder(spark, root).traffic())


def heavy_hitter_devices(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitters.heavy_hitters(TableFolder(spark, root).traffic())


def hourly_traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.hourly_forecast(TableFolder(spark, root).traffic())


def device_reach_any_period(spark: SparkSession, root: str, periods: Sequence[tuple[str, str]] = REACH_PERIODS) -> DataFrame:
    """Distinct devices per antenna in each period, answered from hourly summaries stored beforehand."""
    store = ParquetTableStore(spark, new_work_dir(spark, "device_reach"))
    store.replace_hours(reach.hourly_reach(TableFolder(spark, root).traffic()), "hourly_reach", "hour")
    asked = spark.createDataFrame(list(periods), "period_start string, period_end string")
    asked = asked.select(*[F.col(c).cast("timestamp").alias(c) for c in asked.columns])
    return reach.reach(store.read("hourly_reach"), asked)
