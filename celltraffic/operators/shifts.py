"""Lasting changes of an antenna's load.

Two days before an hour are compared with the two days from it on. Both hold each hour of the day equally often,
so the daily rhythm cancels out and only a change that lasts is seen.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_HOURS = 48
FACTOR = 2


def load_shifts(traffic: DataFrame, first: datetime, last: datetime, span_hours: int = SPAN_HOURS, factor: int = FACTOR) -> DataFrame:
    """Where an antenna's bytes rose or fell by ``factor``, for the full hours from ``first`` to ``last`` (zone-aware).

    Returns ``antenna_id, shift_at, direction, bytes_before, bytes_after``. Neighbouring hours with one direction are one
    shift, placed where the two sums differ most, and earliest among equals. Hours without traffic count as 0.
    """
    start, end = (int(hour.timestamp()) // 3600 for hour in (first, last))
    hour = F.expr("unix_seconds(timestamp) div 3600")
    hours = (traffic.where("antenna_id IS NOT NULL").select("antenna_id", hour.alias("hour"), "bytes")
             .where(F.col("hour").between(start - span_hours, end + span_hours - 1))
             .groupBy("antenna_id", "hour").agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")))
    asked = hours.select("antenna_id").distinct().select(
        "antenna_id", F.explode(F.sequence(F.lit(start).cast("long"), F.lit(end).cast("long"))).alias("hour"), F.lit(0).cast("long").alias("bytes"))
    series = hours.unionByName(asked).groupBy("antenna_id", "hour").agg(F.sum("bytes").alias("bytes"))
    in_order = Window.partitionBy("antenna_id").orderBy("hour")

    def total(low: int, high: int):
        return F.coalesce(F.sum("bytes").over(in_order.rangeBetween(low, high)), F.lit(0))

    before, after = F.col("bytes_before"), F.col("bytes_after")
    direction = (F.when((after > before) & (after >= factor * before), "up")
                 .when((after < before) & (factor * after <= before), "down"))
    compared = (series.select("antenna_id", "hour", total(-span_hours, -1).alias("bytes_before"), total(0, span_hours - 1).alias("bytes_after"))
                .where(F.col("hour").between(start, end)).withColumn("direction", direction).where("direction IS NOT NULL"))
    # Within an unbroken run the hour and its number rise together.
    run = F.col("hour") - F.row_number().over(Window.partitionBy("antenna_id", "direction").orderBy("hour"))
    most = F.max(F.struct(F.abs(after - before), -F.col("hour"), before, after)).alias("most")
    found = compared.withColumn("run", run).groupBy("antenna_id", "direction", "run").agg(most)
    return found.select("antenna_id", F.timestamp_seconds(-F.col("most.col2") * 3600).alias("shift_at"), "direction",
                        "most.bytes_before", "most.bytes_after")
