"""Antenna telemetry: decoding feed lines, latest state, status shares, errors.

Telemetry lines carry ``{"id", "metric", "value", "timestamp"}`` objects in
blocks ended by ``---``. Known metrics are status (-1 error, 0 ok,
1 degraded), devices_count and battery (percent).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.messages import decode_telemetry
from ..functions.timecols import day_of, hour_start
from .places import with_position

SEPARATOR = "---"
KNOWN_METRICS = ("status", "devices_count", "battery")
ERROR_STATUS = -1


def parse_telemetry(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, timestamp, id, metric, value) per line, separators and empty lines skipped."""
    kept = lines.where((F.col("line") != SEPARATOR) & (F.col("line") != "")).select("source_file", "line_no", "line")
    return decode_telemetry(kept).select("source_file", "line_no", "timestamp", "id", "metric", "value")


def complete_readings(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("id").isNotNull() & F.col("metric").isNotNull()
                        & F.col("value").isNotNull() & F.col("timestamp").isNotNull())


def latest_state(parsed: DataFrame) -> DataFrame:
    """Latest value per antenna and metric; ties go to the greatest (source_file, line_no).

    A single partial aggregate (max of a struct ordered by recency) - no window.
    """
    newest = F.max(F.struct("timestamp", "source_file", "line_no", "value"))
    return (complete_readings(parsed).groupBy("id", "metric").agg(newest.alias("n"))
            .select("id", "metric", F.col("n.value").alias("value"), F.col("n.timestamp").alias("timestamp")))


def hourly_readings(parsed: DataFrame) -> DataFrame:
    """Per antenna, metric and hour: readings, their range and mean, and the last value (ties as in ``latest_state``)."""
    newest = F.max(F.struct("timestamp", "source_file", "line_no", "value"))
    return (complete_readings(parsed).groupBy("id", "metric", hour_start("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.avg("value").alias("avg_value"), newest["value"].alias("last_value")))


def status_reports(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("metric") == "status") & F.col("timestamp").isNotNull()
                        & F.col("value").isin(-1, 0, 1))


def status_percentage(parsed: DataFrame) -> DataFrame:
    """Per hour and status value: reports and their percentage of the hour's status reports."""
    per = (status_reports(parsed)
           .groupBy(hour_start("timestamp").alias("hour"), F.col("value").cast("int").alias("status"))
           .agg(F.count(F.lit(1)).alias("reports")))
    w = Window.partitionBy("hour")
    return per.withColumn("pct", F.col("reports") * 100.0 / F.sum("reports").over(w))


def error_report(parsed: DataFrame) -> DataFrame:
    """Antennas with error status per hour: reports, first and last error time."""
    errors = parsed.where((F.col("metric") == "status") & (F.col("value") == ERROR_STATUS)
                          & F.col("timestamp").isNotNull() & F.col("id").isNotNull())
    return (errors.groupBy("id", hour_start("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("error_reports"), F.min("timestamp").alias("first_error"),
                 F.max("timestamp").alias("last_error")))


def quality_report(lines: DataFrame) -> DataFrame:
    """Per feed file: line counts by kind (separators, blank, invalid, untimed, unknown metric, bad value)."""
    d = decode_telemetry(lines.select("source_file", "line"))
    line = F.col("line")
    sep = line == SEPARATOR
    blank = line == ""
    all_null = d["timestamp"].isNull() & d["id"].isNull() & d["metric"].isNull() & d["value"].isNull()
    invalid = ~sep & ~blank & all_null
    valid = ~sep & ~blank & ~all_null
    metric, value = d["metric"], d["value"]
    bad = (value.isNull()
           | ((metric == "battery") & ((value < 0) | (value > 100)))
           | ((metric == "status") & ((value < -1) | (value > 1))))
    unknown = ~F.coalesce(metric.isin(*KNOWN_METRICS), F.lit(False))

    def n(cond):
        return F.count(F.when(cond, 1))

    return (d.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines"), n(sep).alias("separators"), n(blank).alias("blank"),
                 n(invalid).alias("invalid"), n(valid & d["timestamp"].isNull()).alias("untimed"),
                 n(valid & unknown).alias("unknown_metric"), n(valid & F.coalesce(bad, F.lit(False))).alias("bad_value")))


def traffic_on_faulty_antennas(parsed: DataFrame, traffic: DataFrame) -> DataFrame:
    """Traffic carried in each hour by antennas that reported an error in that hour.

    Traffic is reduced to one row per antenna-hour before it meets the (small)
    set of faulty antenna-hours.
    """
    faulty = error_report(parsed).select(F.col("id").alias("antenna_id"), "hour", "error_reports")
    load = (traffic.where(F.col("timestamp").isNotNull() & F.col("antenna_id").isNotNull())
            .groupBy("antenna_id", hour_start("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("sum_bytes")))
    return (faulty.join(load, ["antenna_id", "hour"], "left")
            .select("antenna_id", "hour", "error_reports",
                    F.coalesce("records", F.lit(0)).alias("records"), "sum_bytes"))


def antenna_daily_report(parsed: DataFrame, traffic: DataFrame, positions: DataFrame) -> DataFrame:
    """Per antenna, day and place: traffic (rows, bytes, devices) beside the telemetry reported from there.

    An antenna that moved during a day has a row for each place, told apart by ``placed_at``. Coordinates are null
    while it is taken down; before its first survey ``placed_at`` is null too. Telemetry gives the last reported
    battery, devices_count and status of the day and the number of error reports.
    """
    keys = ["antenna_id", "day", "placed_at", "latitude", "longitude"]
    placed = with_position(traffic.where(F.col("timestamp").isNotNull() & F.col("antenna_id").isNotNull()), positions)
    load = (placed.groupBy("antenna_id", day_of("timestamp").alias("day"), *keys[2:])
            .agg(F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("sum_bytes"), F.count_distinct("id").alias("devices")))

    def last_of(metric):
        return F.max(F.when(F.col("metric") == metric, F.struct("timestamp", "source_file", "line_no", "value")))

    readings = with_position(complete_readings(parsed).withColumnRenamed("id", "antenna_id"), positions)
    told = (readings.groupBy("antenna_id", day_of("timestamp").alias("day"), *keys[2:])
            .agg(last_of("battery")["value"].alias("last_battery"),
                 last_of("devices_count")["value"].alias("last_devices_count"),
                 last_of("status")["value"].alias("last_status"),
                 F.count(F.when((F.col("metric") == "status") & (F.col("value") == ERROR_STATUS), 1)).alias("error_reports"),
                 F.max("timestamp").alias("last_report")))
    # Both sides have one row for each key, so the union has at most two.
    both = load.unionByName(told, allowMissingColumns=True)
    return both.groupBy(*keys).agg(*[F.max(c).alias(c) for c in both.columns if c not in keys])
