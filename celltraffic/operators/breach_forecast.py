"""Which devices will exceed their hourly quota on the next day.

A logistic regression over each device's recent usage, relative to its quota. It learns from the days just before:
what devices had done until then, and whether they went over quota on that day. Traffic is reduced to one row per
device and day first, so training reads no events, and its work grows with the number of devices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import day_of
from ..session import stored
from .quota import hourly_usage
from .users import usable_users

FEATURES = ["active", "typical", "spread", "peak", "breach_days", "busy_hours"]


def _daily(traffic: DataFrame, users: DataFrame) -> DataFrame:
    """Per device and day: its hours, what they sum up to on a log scale relative to the quota, and breaches."""
    level = F.ln(F.greatest("sum_bytes", F.lit(1))) - F.ln(F.greatest("quota", F.lit(1)))
    return (hourly_usage(traffic, users).where("sum_bytes IS NOT NULL AND quota IS NOT NULL").withColumn("level", level)
            .groupBy("id", day_of("date").alias("traffic_day"))
            .agg(F.count(F.lit(1)).alias("hours"), F.sum("level").alias("levels"), F.sum(F.col("level") ** 2).alias("squares"),
                 F.max("level").alias("peak"), F.max((F.col("sum_bytes") > F.col("quota")).cast("int")).alias("breached")))


def device_days(traffic: DataFrame, users: DataFrame, days: list[dt.date], history_days: int = 28) -> DataFrame:
    """``id, day``, the features known before that day, and ``breached`` on it, for every user with a quota.

    Devices without traffic have zeros.
    """
    daily = stored(_daily(traffic, users), "device-days")
    targets = F.array(*map(F.lit, days))
    before = F.filter(targets, lambda d: (d > F.col("traffic_day")) & (d <= F.date_add("traffic_day", history_days)))
    mean = F.sum("levels") / F.sum("hours")
    past = (daily.withColumn("day", F.explode(before)).groupBy("id", "day").agg(
        F.lit(1.0).alias("active"), mean.alias("typical"),
        F.sqrt(F.greatest(F.sum("squares") / F.sum("hours") - mean * mean, F.lit(0.0))).alias("spread"),
        F.max("peak").alias("peak"), F.avg("breached").alias("breach_days"), F.ln(F.avg("hours")).alias("busy_hours")))
    grid = usable_users(users).where("quota IS NOT NULL").select("id", F.explode(targets).alias("day"))
    outcome = daily.select("id", F.col("traffic_day").alias("day"), F.col("breached").cast("double").alias("breached"))
    return grid.join(past, ["id", "day"], "left").join(outcome, ["id", "day"], "left").fillna(0.0, [*FEATURES, "breached"])


def breach_forecast(traffic: DataFrame, users: DataFrame, day: dt.date, training_days: int = 4) -> DataFrame:
    """``id, day, probability`` that a device exceeds its hourly quota at least once on ``day``.

    One row for every usable user with a quota, with or without traffic. Traffic of ``day`` or later is not used.
    Without any breach in the training days, all probabilities are 0.
    """
    known = traffic.where(F.col("timestamp") < F.lit(day).cast("timestamp"))
    rows = stored(device_days(known, users, [day - dt.timedelta(days=n) for n in range(training_days + 1)]), "breach-features")
    wanted, training = rows.where(F.col("day") == F.lit(day)), rows.where(F.col("day") < F.lit(day))
    if training.where("breached > 0").isEmpty():
        return wanted.select("id", "day", F.lit(0.0).alias("probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(training)
    model = LogisticRegression(labelCol="breached", regParam=0.001, maxIter=50).fit(vectors)
    # The model's formula as plain columns: the result then needs no function that holds on to the fitted model.
    weighted = [F.lit(float(w)) * F.col(name) for name, w in zip(FEATURES, model.coefficients)]
    score = sum(weighted, F.lit(model.intercept))
    return wanted.select("id", "day", (1 / (1 + F.exp(-score))).alias("probability"))
