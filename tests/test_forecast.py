"""Next-day hourly forecast: held-out accuracy and exactness on a periodic pattern."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from celltraffic.functions.timecols import day_of
from celltraffic.operators.forecast import hourly_forecast


def test_periodic_traffic_is_forecast_exactly(spark):
    # Made-up traffic: every day the same 24 hourly byte counts on one antenna.
    start = dt.datetime(2025, 6, 2)
    rows = [(start + dt.timedelta(days=d, hours=h), "u", "A", 100 * (h + 1), "X") for d in range(7) for h in range(24)]
    traffic = spark.createDataFrame(rows, "timestamp timestamp, id string, antenna_id string, bytes long, app string")
    got = {r.hour.hour: r.forecast_bytes for r in hourly_forecast(traffic).collect()}
    assert got == {h: 100.0 * (h + 1) for h in range(24)}


def test_held_out_day_beats_flat_average(spark, data_dir):
    traffic = spark.read.parquet(f"{data_dir}/sf0.1/usage_archive.parquet").where(F.col("timestamp").isNotNull())
    held = dt.date(2025, 6, 8)
    history = traffic.where(day_of("timestamp") < F.lit(held))
    fc = hourly_forecast(history, target_day=held)
    actual = (traffic.where(day_of("timestamp") == F.lit(held))
              .groupBy("antenna_id", F.hour("timestamp").alias("h")).agg(F.sum("bytes").alias("actual")))
    joined = fc.withColumn("h", F.hour("hour")).join(actual, ["antenna_id", "h"], "left").fillna(0, ["actual"])
    flat = joined.withColumn("flat", F.avg("forecast_bytes").over(__import__("pyspark.sql").sql.Window.partitionBy("antenna_id")))
    err = flat.agg(F.sum(F.abs(F.col("forecast_bytes") - F.col("actual"))).alias("model"),
                   F.sum(F.abs(F.col("flat") - F.col("actual"))).alias("flat")).first()
    assert err.model < err.flat
