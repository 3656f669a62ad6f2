"""Hourly quota checks.

A quota belongs to one device row and is allowed bytes per hour. It is never
pooled across devices that share an e-mail. Usage equal to the quota is not a
breach; a null quota or a null usage never breaches.

Traffic is summed per device and hour *before* it meets the user table, so the
join sees one row per device-hour rather than one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import HOUR_SECONDS, day_of, hour_start
from .users import usable_users, user_history


def hourly_usage(traffic: DataFrame, users: DataFrame) -> DataFrame:
    """Per known device and hour: sum_bytes, date and the user's email and quota."""
    per_hour = (traffic.where(F.col("timestamp").isNotNull() & F.col("id").isNotNull())
                .groupBy("id", hour_start("timestamp").alias("date"))
                .agg(F.sum("bytes").alias("sum_bytes")))
    return per_hour.join(usable_users(users), "id", "inner")


def over_quota(usage: DataFrame) -> DataFrame:
    return usage.where(F.col("sum_bytes") > F.col("quota"))


def users_over_quota(traffic: DataFrame, users: DataFrame) -> DataFrame:
    """(id, sum_bytes, quota, date) for each device-hour strictly above its quota."""
    return over_quota(hourly_usage(traffic, users)).select("id", "sum_bytes", "quota", "date")


def emails_over_quota_from(breaches: DataFrame) -> DataFrame:
    return breaches.select("email", F.col("sum_bytes").alias("usage"), "quota",
                           F.col("date").alias("timestamp"))


def emails_over_quota(traffic: DataFrame, users: DataFrame) -> DataFrame:
    """The same breaches reported by e-mail: (email, usage, quota, timestamp)."""
    return emails_over_quota_from(over_quota(hourly_usage(traffic, users)))


def quota_usage_percent(traffic: DataFrame, users: DataFrame) -> DataFrame:
    """Per device-hour, usage as a percentage of the quota and whether it is over."""
    pct = F.when(F.col("quota").isNotNull() & (F.col("quota") != 0) & F.col("sum_bytes").isNotNull(),
                 F.col("sum_bytes") * 100.0 / F.col("quota"))
    return (hourly_usage(traffic, users)
            .select("id", "date", "sum_bytes", "quota", pct.alias("usage_pct"))
            .withColumn("over", F.col("usage_pct") > 100))


def breach_streaks(breaches: DataFrame) -> DataFrame:
    """Maximal runs of consecutive breach hours per device.

    Gaps-and-islands: hour number minus the row number is constant within a
    run. The window is per device over its breach hours only, so its size is
    bounded by the hours in the data, not by traffic volume.
    """
    hour_no = (F.unix_seconds("date") / HOUR_SECONDS).cast("long")
    w = Window.partitionBy("id").orderBy("date")
    runs = breaches.select("id", "date", "sum_bytes", (hour_no - F.row_number().over(w)).alias("_run"))
    return (runs.groupBy("id", "_run")
            .agg(F.min("date").alias("first_hour"), F.max("date").alias("last_hour"),
                 F.count(F.lit(1)).cast("int").alias("hours"), F.sum("sum_bytes").alias("total_bytes"))
            .select("id", "first_hour", "last_hour", "hours", "total_bytes"))


def daily_breach_summary(traffic: DataFrame, users: DataFrame) -> DataFrame:
    """Per e-mail and day: breach count, distinct devices and total bytes over quota."""
    b = over_quota(hourly_usage(traffic, users))
    return (b.groupBy("email", day_of("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("breaches"), F.count_distinct("id").alias("devices"),
                 F.sum(F.col("sum_bytes") - F.col("quota")).alias("excess_bytes")))


def point_in_time_breaches(traffic: DataFrame, users: DataFrame, changes: DataFrame) -> DataFrame:
    """Breaches judged against the quota version in force at the start of each hour.

    An as-of join without pairing every hour with every version: device-hours
    and versions are put in one time line per device (versions first at equal
    times), and each hour carries forward the latest version before it. A
    version with a null quota is carried too, and never breaches.
    """
    usage = hourly_usage(traffic, users).select(
        "id", F.col("date").alias("t"), F.lit(1).alias("kind"), "sum_bytes", F.lit(None).cast("struct<quota:bigint>").alias("version"))
    since_always = F.lit("0001-01-01 00:00:00").cast("timestamp")
    versions = user_history(users, changes).select(
        "id", F.coalesce("valid_from", since_always).alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("sum_bytes"), F.struct("quota").alias("version"))
    w = (Window.partitionBy("id").orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timeline = usage.unionByName(versions).withColumn("in_force", F.last("version", ignorenulls=True).over(w))
    return (timeline.where((F.col("kind") == 1) & (F.col("sum_bytes") > F.col("in_force.quota")))
            .select("id", F.col("t").alias("date"), "sum_bytes", F.col("in_force.quota").alias("quota")))


def usage_anomalies(traffic: DataFrame, users: DataFrame, min_hours: int = 24, sigmas: float = 3.0) -> DataFrame:
    """Device-hours far above the device's usual hourly traffic (mean + 3 population sd).

    Only devices with at least ``min_hours`` hours of traffic and a positive
    deviation are judged.
    """
    h = hourly_usage(traffic, users).where(F.col("sum_bytes").isNotNull()).select("id", "date", "sum_bytes")
    w = Window.partitionBy("id")
    stats = (h.withColumn("n", F.count(F.lit(1)).over(w))
             .withColumn("mean_bytes", F.avg("sum_bytes").over(w))
             .withColumn("std_bytes", F.stddev_pop("sum_bytes").over(w)))
    return (stats.where((F.col("n") >= min_hours) & (F.col("std_bytes") > 0)
                        & (F.col("sum_bytes") > F.col("mean_bytes") + sigmas * F.col("std_bytes")))
            .select("id", "date", "sum_bytes", "mean_bytes", "std_bytes",
                    ((F.col("sum_bytes") - F.col("mean_bytes")) / F.col("std_bytes")).alias("z")))
