"""Distinct devices over any period, from small stored summaries of each hour.

A device seen in several hours counts once, so hourly counts can't be added up. Sketches of the hours can: they merge
into the sketch of the whole period, and traffic is read only once, when its hour is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import hour_start

# 2^14 registers: a standard error of 0.8 %, and next to none for up to some thousand devices.
REGISTERS_LOG2 = 14


def hourly_reach(traffic: DataFrame) -> DataFrame:
    """``hour, antenna_id, devices`` with a sketch of the devices seen; rows without a time are left out."""
    return (traffic.where("timestamp IS NOT NULL").groupBy(hour_start("timestamp").alias("hour"), "antenna_id")
            .agg(F.hll_sketch_agg("id", REGISTERS_LOG2).alias("devices")))


def reach(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``period_start, period_end, antenna_id, devices_estimate`` for periods of whole hours, the end excluded."""
    last = F.col("period_end") - F.expr("INTERVAL 1 HOUR")
    hours = periods.where("period_start < period_end").select(
        "period_start", "period_end", F.explode(F.sequence("period_start", last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return (summaries.join(hours, "hour").groupBy("period_start", "period_end", "antenna_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).cast("double").alias("devices_estimate")))
