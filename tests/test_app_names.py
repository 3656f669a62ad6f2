"""Spellings of one application add up; different applications stay apart. All rows are made up."""

from __future__ import annotations

from datetime import datetime

from celltraffic.operators.app_names import canonical_app_totals, canonical_names
from celltraffic.operators.totals import hourly_totals
from celltraffic.schemas import TRAFFIC, USERS
from celltraffic.sources.tables import TableFolder


def test_spellings_and_typing_errors_find_their_name(spark):
    names = {"STREAMING": 900, "streaming ": 30, "Streming": 2, "STREAMINGS": 1, "Stremin": 1, "MÚSICA": 100, "musica": 3, "MAPS": 500, "MAPA": 1,
             "TRAIN1": 50, "TRAIN2": 40, "": 1, "--": 1, None: 9}
    found = dict(canonical_names(spark.createDataFrame(list(names.items()), "app string, records long")).collect())
    assert found == {"STREAMING": "STREAMING", "streaming ": "STREAMING", "Streming": "STREAMING", "STREAMINGS": "STREAMING",
                     "Stremin": "Stremin", "MÚSICA": "MÚSICA", "musica": "MÚSICA", "MAPS": "MAPS", "MAPA": "MAPA",
                     "TRAIN1": "TRAIN1", "TRAIN2": "TRAIN2", "": "", "--": "--"}


def test_totals_of_all_spellings(spark):
    noon = datetime(2025, 6, 3, 12)
    users = spark.createDataFrame([("a", "A", "a@x.example", 1)], USERS)
    traffic = spark.createDataFrame([(noon, "a", "A1", 5, "CHAT"), (noon, "a", "A1", 6, "CHAT"), (noon, "a", "A2", 7, "chat "), (noon, "a", "A2", None, None),
                                     (noon, "unknown", "A2", 9, "CHAT"), (None, "a", "A2", 9, "CHAT")], TRAFFIC)
    assert sorted(map(tuple, canonical_app_totals(traffic, users).collect()), key=repr) == [("CHAT", 18, noon, 2), (None, None, noon, 0)]
    assert canonical_app_totals(traffic.limit(0), users).count() == 0


def test_no_bytes_are_lost(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/sf0.01")
    found, plain = canonical_app_totals(t.traffic(), t.users()), hourly_totals(t.traffic(), t.users(), "app")
    assert found.agg({"sum_bytes": "sum"}).first() == plain.agg({"sum_bytes": "sum"}).first()
    names = {r.app for r in found.select("app").distinct().collect()} - {None}
    assert 1 < len(names) == len({n.strip().upper() for n in names})
