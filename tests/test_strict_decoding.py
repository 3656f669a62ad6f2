"""Values that look like a message or an integer but are not. All are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from celltraffic.functions.messages import decode_telemetry, parse_traffic, with_decoded
from celltraffic.operators.forecast import hourly_forecast
from celltraffic.operators.heavy_hitters import heavy_hitters

GOOD = '{"bytes": 12, "timestamp": 1749000000, "id": "d"}'


@pytest.mark.parametrize(("value", "expected"), [
    (GOOD, (12, True)), (f"\t{GOOD}\n", (12, True)), (f"\n {GOOD}", (12, True)),
    (f"{GOOD} trailing", (None, False)), (GOOD + GOOD, (None, False)), (f"{GOOD},{GOOD}", (None, False)), (f"{GOOD}]", (None, False)),
    (GOOD.replace("12", "12.0"), (None, True)), (GOOD.replace("12", "1200.0"), (None, True)),
    (GOOD.replace("1749000000", "1749000000.0"), (12, False)),
])
def test_only_whole_objects_and_integers_count(spark, value, expected):
    row = parse_traffic(spark.createDataFrame([(value.encode(),)], "value binary")).first()
    assert (row.bytes, row.timestamp is not None) == expected


def test_integers_beyond_64_bits_are_integers(spark):
    value = GOOD.replace("12", "123456789012345678901").encode()
    assert with_decoded(spark.createDataFrame([(value,)], "value binary")).first().reason is None


def test_telemetry_is_as_strict(spark):
    line = '{"id": "a", "metric": "status", "value": 1, "timestamp": 1749000000}'
    rows = decode_telemetry(spark.createDataFrame([(line,), (line + " x",), (line.replace("1,", "1.0,"),)], "line string")).collect()
    assert [r.value for r in rows] == [1, None, None] and [r.is_object for r in rows] == [True, False, True]


def test_one_far_future_row_leaves_the_forecast_alone(spark):
    rows = spark.range(200).select(F.timestamp_seconds(1_749_000_000 + F.col("id") * 3000).alias("timestamp"),
                                   F.lit("a").alias("antenna_id"), F.lit(5).cast("long").alias("bytes"))
    far = rows.limit(1).withColumn("timestamp", F.timestamp_seconds(F.lit(1_749_000_000_000)))
    assert hourly_forecast(rows.union(far)).collect() == hourly_forecast(rows).collect()


def test_a_device_with_exactly_the_share_is_listed(spark):
    rows = spark.range(2001).select(F.timestamp_seconds(F.lit(1_749_000_000)).alias("timestamp"), F.col("id").cast("string").alias("id"),
                                    F.when(F.col("id") == 0, 2000).otherwise(99).cast("long").alias("bytes"))
    assert [(r.id, r.bytes_estimate) for r in heavy_hitters(rows).collect()] == [("0", 2000.0)]
