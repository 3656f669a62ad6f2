"""Byte totals by key and event-time bucket, and the long metric shape.

Batch totals bucket time arithmetically (``functions.timecols``); the
streaming versions in ``streaming.windows`` use Spark's ``window`` so that the
watermark can close them. Both label a bucket by its start.

Every total here follows SQL ``sum``: nulls are ignored, a group whose bytes
are all null sums to null, repeated rows count each time and negative bytes are
added. Null keys form their own group. Sums run in ANSI mode, so an overflow
fails the job instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import FIVE_MINUTES, HOUR_SECONDS, bucket_start, day_of
from ..schemas import METRIC_COLUMNS
from .enrich import enriched_cells

# Metric type names of the long tables and the key each one totals.
ANTENNA_TOTAL = "antenna_total_bytes"
USER_TOTAL = "user_total_bytes"
APP_TOTAL = "app_total_bytes"
MAIL_TOTAL = "mail_total_bytes"
METRIC_KEYS = {ANTENNA_TOTAL: "antenna_id", USER_TOTAL: "id", APP_TOTAL: "app", MAIL_TOTAL: "email"}

# The speed layer's table ("bytes") and the batch layer's ("bytes_hourly").
SPEED_TYPES = (ANTENNA_TOTAL, USER_TOTAL, APP_TOTAL)
HOURLY_TYPES = (ANTENNA_TOTAL, MAIL_TOTAL, APP_TOTAL)

# Name of the time column in each per-metric table; antenna tables call it "data".
TIME_COLUMN = {"antenna_id": "data", "id": "date", "app": "date", "email": "date"}


def windowed_sum(df: DataFrame, key: str, seconds: int = HOUR_SECONDS,
                 time_name: str | None = None, value: str = "bytes") -> DataFrame:
    """(key, sum_bytes, <time>) per key and epoch-aligned bucket; null times drop."""
    time_name = time_name or TIME_COLUMN.get(key, "date")
    return (df.where(F.col("timestamp").isNotNull())
            .groupBy(key, bucket_start("timestamp", seconds).alias(time_name))
            .agg(F.sum(value).alias("sum_bytes"))
            .select(key, "sum_bytes", time_name))


def totals_from_cells(cells: DataFrame, key: str, time_name: str | None = None) -> DataFrame:
    """Per-key totals from pre-aggregated cells (see ``enrich.enriched_cells``)."""
    time_name = time_name or TIME_COLUMN.get(key, "date")
    return (cells.groupBy(key, F.col("bucket").alias(time_name))
            .agg(F.sum("sum_bytes").alias("sum_bytes"))
            .select(key, "sum_bytes", time_name))


def hourly_totals(traffic: DataFrame, users: DataFrame, key: str) -> DataFrame:
    """Hourly totals of enriched traffic by antenna_id, id, app or email."""
    keys = tuple(k for k in ("antenna_id", "app") if k == key)
    return totals_from_cells(enriched_cells(traffic, users, HOUR_SECONDS, keys), key)


def metric_rows(totals: DataFrame, key: str, metric_type: str, time_name: str | None = None) -> DataFrame:
    """Reshape a keyed total to (timestamp, id, value, type); one row per input row."""
    time_name = time_name or TIME_COLUMN.get(key, "date")
    return totals.select(F.col(time_name).alias("timestamp"), F.col(key).cast("string").alias("id"),
                         F.col("sum_bytes").alias("value"), F.lit(metric_type).alias("type"))


def unpivot_metrics(df: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """One row per input row and metric type, with ``type`` and its key as ``metric_id``."""
    pairs = F.array(*[F.struct(F.lit(t).alias("type"), F.col(METRIC_KEYS[t]).cast("string").alias("metric_id"))
                      for t in types])
    return df.select("*", F.inline(pairs))


def long_metrics_from_cells(cells: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Long metric rows from cells, all types in one aggregation (a single shuffle)."""
    return (unpivot_metrics(cells, types)
            .groupBy("type", "metric_id", "bucket")
            .agg(F.sum("sum_bytes").alias("value"))
            .select(F.col("bucket").alias("timestamp"), F.col("metric_id").alias("id"), "value", "type"))


def hourly_metrics(traffic: DataFrame, users: DataFrame, types: tuple[str, ...] = HOURLY_TYPES) -> DataFrame:
    """The batch layer's long hourly table (antenna, e-mail and app totals)."""
    cells = enriched_cells(traffic, users, HOUR_SECONDS, ("antenna_id", "app"))
    return long_metrics_from_cells(cells, types).select(*METRIC_COLUMNS)


def five_minute_metrics(traffic: DataFrame, users: DataFrame, types: tuple[str, ...] = SPEED_TYPES) -> DataFrame:
    """Five-minute antenna, device and app totals of enriched traffic, every window counted."""
    cells = enriched_cells(traffic, users, FIVE_MINUTES, ("antenna_id", "app"))
    return long_metrics_from_cells(cells, types).select(*METRIC_COLUMNS)


# Grouping levels of the hourly rollup: which of antenna_id and app each keeps.
ROLLUP_LEVELS = (("antenna_app", True, True), ("antenna", True, False), ("app", False, True),
                 ("total", False, False))


def hourly_rollup(traffic: DataFrame, users: DataFrame) -> DataFrame:
    """Hourly bytes at four levels: antenna and app, antenna, app, and the overall total.

    Each cell is expanded once per level with the dropped keys set to null and
    ``level`` naming the grouping, so real null keys stay distinguishable; one
    aggregation then computes all levels.
    """
    cells = enriched_cells(traffic, users, HOUR_SECONDS, ("antenna_id", "app"))
    levels = F.array(*[F.struct(F.lit(name).alias("level"),
                                (F.col("antenna_id") if ant else F.lit(None).cast("string")).alias("r_antenna"),
                                (F.col("app") if app else F.lit(None).cast("string")).alias("r_app"))
                       for name, ant, app in ROLLUP_LEVELS])
    return (cells.select("bucket", "sum_bytes", F.inline(levels))
            .groupBy("bucket", "level", "r_antenna", "r_app")
            .agg(F.sum("sum_bytes").alias("sum_bytes"))
            .select(F.col("bucket").alias("hour"), "level", F.col("r_antenna").alias("antenna_id"),
                    F.col("r_app").alias("app"), "sum_bytes"))


def app_share_by_antenna_hour(traffic: DataFrame, users: DataFrame) -> DataFrame:
    """Each app's fraction of its antenna's bytes per hour (null when the antenna total is 0)."""
    with_bytes = traffic.where(F.col("bytes").isNotNull())
    per_app = (enriched_cells(with_bytes, users, HOUR_SECONDS, ("antenna_id", "app"))
               .groupBy("antenna_id", F.col("bucket").alias("hour"), "app")
               .agg(F.sum("sum_bytes").alias("sum_bytes")))
    # Few apps per antenna-hour: a window over the aggregated rows avoids a self-join.
    w = Window.partitionBy("antenna_id", "hour")
    return (per_app.withColumn("antenna_bytes", F.sum("sum_bytes").over(w))
            .select("antenna_id", "hour", "app", "sum_bytes", "antenna_bytes",
                    F.when(F.col("antenna_bytes") != 0,
                           F.col("sum_bytes") / F.col("antenna_bytes")).alias("share")))


def daily_bytes_by_email(traffic: DataFrame, users: DataFrame) -> DataFrame:
    """Daily bytes per e-mail across its devices, and how many devices had traffic."""
    cells = enriched_cells(traffic, users, 86_400, ())
    return (cells.groupBy("email", day_of("bucket").alias("day"))
            .agg(F.sum("sum_bytes").alias("sum_bytes"), F.count("id").alias("devices")))

