"""Approximate reports against exact brute-force answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from celltraffic.functions.timecols import hour_start
from celltraffic.operators import heavy_hitters


@pytest.fixture(params=["sf0.01", "odd"])
def traffic(spark, data_dir, request):
    return spark.read.parquet(f"{data_dir}/{request.param}/usage_archive.parquet").select(
        "timestamp", "id", "antenna_id", "bytes", "app")


def _check_heavy_hitters(result, traffic, share=0.01, slack=0.001):
    rows = traffic.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()
                         & F.col("bytes").isNotNull() & (F.col("bytes") >= 0))
    exact = rows.groupBy(hour_start("timestamp").alias("hour"), "id").agg(F.sum("bytes").alias("b"))
    total = {r.hour: r.t for r in rows.groupBy(hour_start("timestamp").alias("hour"))
             .agg(F.sum("bytes").alias("t")).collect()}
    listed = {(r.hour, r.id): r.bytes_estimate for r in result.collect()}
    for r in exact.collect():
        w = total[r.hour]
        if r.b >= share * w:
            assert (r.hour, r.id) in listed, (r.hour, r.id, r.b, w)
        if (r.hour, r.id) in listed:
            assert r.b >= (share - slack) * w
            assert abs(listed[(r.hour, r.id)] - r.b) <= slack * w + 1e-6


def test_heavy_hitters_match_exact_shares(traffic):
    _check_heavy_hitters(heavy_hitters.heavy_hitters(traffic), traffic)


def test_heavy_hitters_with_small_summaries_and_a_hot_device(spark):
    # Made-up traffic: one device carries a third of each hour, the rest is spread thin.
    t0 = dt.datetime(2025, 6, 2)
    rows = [(t0 + dt.timedelta(seconds=s), "hot" if s % 3 == 0 else f"d{s % 997}", "A", 100 + s % 7, "X")
            for s in range(0, 7200, 2)]
    traffic = spark.createDataFrame(rows, "timestamp timestamp, id string, antenna_id string, bytes long, app string") \
        .repartition(16)
    _check_heavy_hitters(heavy_hitters.heavy_hitters(traffic, share=0.05), traffic, 0.05, 0.02)


def test_streamed_distinct_devices_within_five_percent(spark, data_dir):
    from celltraffic.functions.messages import parse_traffic
    from celltraffic.plans.stream_reports import stream_active_devices_approx

    root = f"{data_dir}/sf0.01"
    est = stream_active_devices_approx(spark, root)
    decoded = parse_traffic(spark.read.parquet(f"{root}/device_messages.parquet")).where(F.col("timestamp").isNotNull())
    horizon = decoded.agg(F.max(F.unix_micros("timestamp")).alias("t")).first()["t"] - 60_000_000
    from celltraffic.functions.timecols import bucket_start
    exact = (decoded.groupBy("antenna_id", bucket_start("timestamp", 300).alias("window_start"))
             .agg(F.count_distinct("id").alias("exact"))
             .where(F.unix_micros("window_start") + 300_000_000 <= F.lit(horizon)))
    joined = est.join(exact, [est.antenna_id.eqNullSafe(exact.antenna_id), est.window_start == exact.window_start],
                      "full").select("devices_estimate", "exact")
    assert joined.count() == exact.count() == est.count()
    for r in joined.collect():
        assert abs(r.devices_estimate - r.exact) <= 0.05 * r.exact
