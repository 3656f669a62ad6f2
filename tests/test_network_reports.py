"""Lost offsets, load shifts and device reach on small made-up traffic, against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from celltraffic.operators.offsets import offset_gaps
from celltraffic.operators.reach import hourly_reach, reach
from celltraffic.operators.shifts import load_shifts
from celltraffic.plans.activity_reports import REACH_PERIODS, device_reach_any_period
from celltraffic.sinks.tables import ParquetTableStore

START = datetime(2025, 6, 2, tzinfo=UTC)


@pytest.mark.parametrize("per_slice", [7, 1000, 10**6])
def test_offset_gaps_within_and_across_slices(spark, per_slice):
    r = random.Random(per_slice)
    offsets = {p: sorted(r.sample(range(300), 200)) + [5_000_000_000 + p, 5_000_000_001 + p] for p in range(3)}
    rows = [("devices", p, o, START + timedelta(seconds=o % 1000)) for p, found in offsets.items() for o in found + found[:20]]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    gaps = offset_gaps(records, per_slice).collect()
    assert len({(g.partition, g.first_missing) for g in gaps}) == len(gaps)
    for p, found in offsets.items():
        mine = [g for g in gaps if g.partition == p]
        assert {(g.first_missing, g.last_missing) for g in mine} == {(a + 1, b - 1) for a, b in zip(found, found[1:]) if b > a + 1}
        # What is there and what is lost make up the whole range.
        assert len(found) + sum(g.missing for g in mine) == found[-1] - found[0] + 1
    assert offset_gaps(records.limit(0)).collect() == []


def test_load_shifts_finds_lasting_changes_only(spark):
    """One antenna doubles for good, one has a daily rhythm, one falls silent, one peaks for an hour."""
    def load(name: str, hour: int) -> int:
        daily = 100 + 90 * (hour % 24 > 12)
        return {"rises": daily * (3 if hour >= 80 else 1), "rhythm": daily, "ends": daily * (hour < 90), "peak": daily + 2000 * (hour == 85)}[name]
    rows = [(START + timedelta(hours=h, minutes=5), a, load(a, h)) for a in ("rises", "rhythm", "ends", "peak") for h in range(168)]
    rows += [(None, "rises", 10**9), (START, None, 10**9), (START + timedelta(hours=3), "rhythm", None)]
    traffic = spark.createDataFrame(rows, "timestamp timestamp, antenna_id string, bytes long")
    found = load_shifts(traffic, START + timedelta(hours=48), START + timedelta(hours=120)).collect()
    hours = {(s.antenna_id, s.direction): s.shift_at.replace(tzinfo=UTC) for s in found}
    assert hours == {("rises", "up"): START + timedelta(hours=80), ("ends", "down"): START + timedelta(hours=90)}


def test_reach_adds_hours_without_their_traffic(spark, tmp_path):
    r = random.Random(9)
    rows = [(START + timedelta(hours=r.randrange(10)), r.choice(["a", "b", None]), r.choice([None, *map(str, range(3000))])) for _ in range(20_000)]
    rows += [(START, "only nulls", None), (None, "a", "untimed")]
    traffic = spark.createDataFrame(rows, "timestamp timestamp, antenna_id string, id string")
    store = ParquetTableStore(spark, str(tmp_path))
    cut = START + timedelta(hours=6)
    for part in (F.col("timestamp") < F.lit(cut), F.col("timestamp") >= F.lit(cut)):
        store.replace_hours(hourly_reach(traffic.where(part)), "reach", "hour")
    periods = [(START, START + timedelta(hours=10)), (START + timedelta(hours=5), START + timedelta(hours=7)), (START, START)]
    found = reach(store.read("reach"), spark.createDataFrame(periods, "period_start timestamp, period_end timestamp")).collect()
    exact = defaultdict(set)
    for start, end in periods:
        for at, antenna, device in rows:
            if at and start <= at < end:
                exact[start, antenna].add(device)
    assert {(f.period_start.replace(tzinfo=UTC), f.antenna_id) for f in found} == set(exact)
    for f in found:
        count = len(exact[f.period_start.replace(tzinfo=UTC), f.antenna_id] - {None})
        assert abs(f.devices_estimate - count) <= 0.05 * count


def test_reach_report_is_close_to_the_exact_count(spark, data_dir):
    folder = f"{data_dir}/odd"
    traffic = spark.read.parquet(f"{folder}/usage_archive.parquet")
    found = device_reach_any_period(spark, folder).collect()
    for start, end in REACH_PERIODS:
        inside = traffic.where((F.col("timestamp") >= F.lit(start).cast("timestamp")) & (F.col("timestamp") < F.lit(end).cast("timestamp")))
        exact = {r.antenna_id: r.n for r in inside.groupBy("antenna_id").agg(F.count_distinct("id").alias("n")).collect()}
        at = datetime.fromisoformat(start).replace(tzinfo=None)
        mine = {f.antenna_id: f.devices_estimate for f in found if f.period_start == at}
        assert mine.keys() == exact.keys() and all(abs(mine[a] - n) <= 0.05 * n for a, n in exact.items())
