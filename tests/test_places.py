"""Nearest neighbours and positions in force, against plain versions."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from celltraffic.operators.places import nearest_antennas, positions_at, with_position


def distance(a: tuple, b: tuple) -> float:
    (lat, lon), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(half)))


def test_neighbours_equal_all_pairs(spark):
    """A city, lonely islands, both sides of the 180th meridian, a pole, and a mast with many antennas."""
    r = random.Random(2)
    at = {f"city{i:03}": (40 + r.uniform(-0.1, 0.1), -3 + r.uniform(-0.1, 0.1)) for i in range(120)}
    at |= {f"far{i}": (r.uniform(-80, 80), r.uniform(-180, 180)) for i in range(15)}
    at |= {f"date{i}": (1.0 + i / 50, (180 - i / 30) * (-1) ** i) for i in range(12)} | {f"pole{i}": (89.99, i * 60.0) for i in range(6)}
    at |= {f"mast{i:03}": (40.05, -3.05) for i in range(60)}
    found = nearest_antennas(spark.createDataFrame([(i, *p) for i, p in at.items()], "id string, latitude double, longitude double")).collect()
    assert len(found) == 5 * len(at)
    lists = {i: [] for i in at}
    for row in sorted(found, key=lambda row: row["rank"]):
        lists[row.id].append((row.distance_km, row.neighbour_id))
        assert row["rank"] == len(lists[row.id])
    for i, near in lists.items():
        best = sorted((distance(at[i], at[j]), j) for j in at if j != i)[:5]
        assert all(math.isclose(d, e, rel_tol=1e-9, abs_tol=1e-6) for (d, _), (e, _) in zip(near, best, strict=True)), i
        if i.startswith("mast"):
            assert [j for _, j in near] == [j for _, j in best]


def test_few_antennas_and_none(spark):
    schema = "id string, latitude double, longitude double"
    three = spark.createDataFrame([("a", 1.0, 1.0), ("b", 50.0, 1.0), ("c", -70.0, 90.0)], schema)
    assert sorted(r.id for r in nearest_antennas(three).collect()) == ["a", "a", "b", "b", "c", "c"]
    assert nearest_antennas(three.limit(1)).collect() == [] == nearest_antennas(three.limit(0)).collect()


def test_position_in_force(spark):
    day = datetime(2025, 6, 3)
    surveys = [("a", 1.0, 2.0, day), ("a", 1.0, 2.0, day), ("a", 3.0, 4.0, day + timedelta(hours=12)), ("a", None, None, day + timedelta(days=1)),
               ("b", 91.0, 0.0, day)]
    positions = spark.createDataFrame(surveys, "id string, latitude double, longitude double, valid_from timestamp")
    rows = [("a", day - timedelta(seconds=1)), ("a", day), ("a", day + timedelta(hours=12)), ("a", day + timedelta(days=2)), ("none", day), (None, day)]
    placed = with_position(spark.createDataFrame(rows, "antenna_id string, timestamp timestamp"), positions)
    assert sorted(((r.antenna_id or "", r.timestamp, r.latitude) for r in placed.collect())) == sorted(
        zip((i or "" for i, _ in rows), (t for _, t in rows), [None, 1.0, 3.0, None, None, None]))
    standing = positions_at(positions, F.lit(day + timedelta(hours=13)))
    assert [tuple(r) for r in standing.collect()] == [("a", 3.0, 4.0)]
