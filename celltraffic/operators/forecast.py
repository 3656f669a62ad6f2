"""Next-day hourly traffic forecast per antenna, for capacity planning.

Seasonal average: the forecast for hour h of day D is the mean of the bytes
the antenna carried in hour h on each of the ``history_days`` days before D,
counting a day without traffic as zero but ignoring days before the antenna
first appeared. Everything is a grouped aggregation; the target day is a
parameter (by default the day after the archive's last event).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.messages import VALID_FROM, VALID_UNTIL
from ..functions.timecols import day_of


def last_traffic_day(traffic: DataFrame) -> dt.date | None:
    """The UTC day of the latest event (one scalar aggregate)."""
    row = traffic.where(F.col("timestamp").isNotNull()).agg(F.max(day_of("timestamp")).alias("d")).first()
    return row["d"] if row else None


def hourly_forecast(traffic: DataFrame, target_day: dt.date | None = None, history_days: int = 7) -> DataFrame:
    """(antenna_id, hour, forecast_bytes, days_observed) for the 24 hours of ``target_day``.

    Rows with an impossible time (before 2000 or after 2099) are left out.
    """
    traffic = traffic.where(F.col("timestamp").between(
        F.lit(VALID_FROM).cast("timestamp"), F.lit(VALID_UNTIL).cast("timestamp") - F.expr("INTERVAL 1 SECOND")))
    if target_day is None:
        last = last_traffic_day(traffic)
        if last is None:
            return traffic.sparkSession.createDataFrame(
                [], "antenna_id string, hour timestamp, forecast_bytes double, days_observed int")
        target_day = last + dt.timedelta(days=1)
    start = target_day - dt.timedelta(days=history_days)
    rows = traffic.where(F.col("timestamp").isNotNull() & F.col("antenna_id").isNotNull())
    first_day = rows.groupBy("antenna_id").agg(F.min(day_of("timestamp")).alias("first_day"))
    recent = (rows.where((day_of("timestamp") >= F.lit(start)) & (day_of("timestamp") < F.lit(target_day)))
              .groupBy("antenna_id", F.hour("timestamp").alias("hod"))
              .agg(F.sum("bytes").alias("bytes")))
    first_day = first_day.where(F.col("first_day") < F.lit(target_day)).withColumn(
        "days_observed",
        F.least(F.lit(history_days), F.datediff(F.lit(target_day), F.col("first_day"))).cast("int"))
    grid = first_day.select("antenna_id", "days_observed", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"))
    hour = F.timestamp_seconds(F.unix_seconds(F.lit(target_day).cast("timestamp")) + F.col("hod") * 3600)
    return (grid.join(recent, ["antenna_id", "hod"], "left")
            .select("antenna_id", hour.alias("hour"),
                    (F.coalesce(F.col("bytes"), F.lit(0)) / F.col("days_observed")).cast("double").alias("forecast_bytes"),
                    "days_observed"))
