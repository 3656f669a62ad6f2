"""Per-device ordering (sessions, handovers) and ranking do not depend on how work is split."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from celltraffic.operators.ranking import top_k


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def hot_device(spark):
    # Made-up traffic: one very active device hopping between antennas, with
    # silences of exactly 30 minutes, just under, and repeated timestamps.
    t0 = dt.datetime(2025, 6, 2, 23, 40)
    times = [0, 10, 10, 600, 2399, 4199, 4199 + 1800, 4199 + 1800 + 1799, 90000, 90001]
    rows = [(t0 + dt.timedelta(seconds=s), "hot", ["A", "B", "C"][i % 3], i, "X") for i, s in enumerate(times)]
    rows += [(t0, "other", "A", None, "X"), (t0 + dt.timedelta(seconds=5), "other", "A", None, "X")]
    return spark.createDataFrame(rows, "timestamp timestamp, id string, antenna_id string, bytes long, app string")


def test_top_k_with_slices_equals_single_window(spark):
    # Made-up scores with many ties.
    df = spark.createDataFrame([(d, f"m{i:03d}", (i * 37) % 11) for d in range(3) for i in range(200)],
                               "g int, member string, score int")
    order = [F.col("score").desc(), F.col("member").asc()]
    sliced = top_k(df, ["g"], order, 10, member_col="member", buckets=7)
    plain = top_k(df, ["g"], order, 10)
    assert _rows(sliced) == _rows(plain)
    assert sliced.count() == 30
