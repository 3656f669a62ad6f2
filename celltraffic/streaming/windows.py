"""Event-time windows over streams with a watermark.

Windows are Spark ``window`` buckets aligned to the epoch and labelled by
their start. A one-minute watermark closes a window once the latest event time
seen, minus one minute, passes its end; in append mode each window is emitted
exactly once, then, and rows arriving for it later are dropped. Window state
lives in the state store and is checkpointed with the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.activity import distinct_estimate
from ..operators.totals import METRIC_KEYS, SPEED_TYPES, TIME_COLUMN

WINDOW = "5 minutes"
WATERMARK = "1 minute"


def with_watermark(df: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Rows with an event time, watermarked on it (null times cannot be windowed)."""
    return df.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)


def windowed_totals(df: DataFrame, key: str, window: str = WINDOW, delay: str = WATERMARK,
                    time_name: str | None = None) -> DataFrame:
    """(key, sum_bytes, <time>) per key and closed window; watermark applied here."""
    time_name = time_name or TIME_COLUMN.get(key, "date")
    return (with_watermark(df, delay)
            .groupBy(key, F.window("timestamp", window))
            .agg(F.sum("bytes").alias("sum_bytes"))
            .select(key, "sum_bytes", F.col("window.start").alias(time_name)))


def metric_stream(enriched: DataFrame, types: tuple[str, ...] = SPEED_TYPES, window: str = WINDOW,
                  delay: str = WATERMARK) -> DataFrame:
    """The long metric rows (timestamp, id, value, type) of several keys with ONE state operator.

    Each row is unpivoted into one (type, key) pair per metric before a single
    windowed aggregation, instead of one streaming query per metric.
    """
    return _metric_totals(with_watermark(enriched, delay), F.window("timestamp", window), types)


def _metric_totals(rows: DataFrame, window: Column, types: tuple[str, ...]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(t).alias("type"), F.col(METRIC_KEYS[t]).cast("string").alias("metric_id"))
                      for t in types])
    return (rows.select(window.alias("window"), "bytes", F.inline(pairs))
            .groupBy("type", "metric_id", "window")
            .agg(F.sum("bytes").alias("value"))
            .select(F.col("window.start").alias("timestamp"), F.col("metric_id").alias("id"), "value", "type"))


def metric_stream_once(enriched: DataFrame, message: str = "message", types: tuple[str, ...] = SPEED_TYPES,
                       window: str = WINDOW, delay: str = WATERMARK) -> DataFrame:
    """As :func:`metric_stream`, but rows with equal ``message`` are one message delivered again, and count once.

    A message is remembered together with its window, so it is forgotten when the window closes; until then a copy
    is recognised in any micro-batch, also after a restart.
    """
    timed = with_watermark(enriched, delay).withColumn("window", F.window("timestamp", window))
    return _metric_totals(timed.dropDuplicates([message, "window"]), F.col("window"), types)


def hourly_breaches(enriched: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Device-hours over quota, reported by e-mail once the hour closes."""
    return (with_watermark(enriched, delay)
            .groupBy("id", "email", "quota", F.window("timestamp", "1 hour"))
            .agg(F.sum("bytes").alias("usage"))
            .where(F.col("usage") > F.col("quota"))
            .select("email", "usage", "quota", F.col("window.start").alias("timestamp")))


def active_devices_approx(traffic: DataFrame, window: str = WINDOW, delay: str = WATERMARK,
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per antenna and closed window."""
    return (with_watermark(traffic, delay)
            .groupBy("antenna_id", F.window("timestamp", window))
            .agg(distinct_estimate("id", rsd).alias("devices_estimate"))
            .select("antenna_id", F.col("window.start").alias("window_start"), "devices_estimate"))


def sliding_antenna_load(traffic: DataFrame, length: str = "15 minutes", slide: str = "5 minutes",
                         delay: str = WATERMARK) -> DataFrame:
    """Bytes per antenna over sliding windows (each row lands in length/slide windows)."""
    return (with_watermark(traffic, delay)
            .groupBy("antenna_id", F.window("timestamp", length, slide))
            .agg(F.sum("bytes").alias("sum_bytes"))
            .select("antenna_id", F.col("window.start").alias("window_start"), "sum_bytes"))


def unknown_devices(traffic: DataFrame, users: DataFrame, window: str = WINDOW,
                    delay: str = WATERMARK) -> DataFrame:
    """Per window, devices that send traffic but have no user row.

    The watermark is set on all decoded traffic before the anti-join, so known
    devices move event time too.
    """
    known = users.where(F.col("id").isNotNull()).select("id").distinct()
    unknown = (with_watermark(traffic, delay).where(F.col("id").isNotNull())
               .join(known, "id", "left_anti"))
    return (unknown.groupBy("id", F.window("timestamp", window))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("sum_bytes"))
            .select("id", F.col("window.start").alias("window_start"), "records", "sum_bytes"))
