"""User-table maintenance: loads and merges are idempotent and keep their rejects."""

from __future__ import annotations

import datetime as dt

from celltraffic.operators import users

SCHEMA = "id string, name string, email string, quota long"
CHANGES = "id string, name string, email string, quota long, changed_at timestamp"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_load_twice_changes_nothing(spark, data_dir):
    existing = spark.read.parquet(f"{data_dir}/odd/user_metadata.parquet")
    incoming = spark.read.parquet(f"{data_dir}/odd/user_updates.parquet")
    once = users.load_users(existing, incoming)
    twice = users.load_users(once, incoming)
    assert _rows(once) == _rows(twice)


def test_load_rejects_with_reasons(spark):
    # Made-up users: a known id, a new id, a conflicting id and a null id.
    existing = spark.createDataFrame([("a", "A", "a@x", 1)], SCHEMA)
    incoming = spark.createDataFrame([("a", "A2", "a@x", 2), ("b", "B", "b@x", 3), ("b", "B", "b@x", 3),
                                      ("c", "C", "c@x", 4), ("c", "C", "c@x", 5), (None, "N", "n@x", 6)], SCHEMA)
    added, rejected = users.split_user_load(existing, incoming)
    assert _rows(added) == [("b", "B", "b@x", 3)]
    assert sorted((r.id, r.reason) for r in rejected.collect() if r.id) == [("c", "conflicting_id"), ("c", "conflicting_id")]
    assert [r.reason for r in rejected.collect() if r.id is None] == ["missing_id"]


def test_merge_twice_changes_nothing(spark, data_dir):
    base = spark.read.parquet(f"{data_dir}/odd/user_metadata.parquet")
    changes = spark.read.parquet(f"{data_dir}/odd/user_updates.parquet")
    once = users.merge_user_updates(base, changes)
    assert _rows(once) == _rows(users.merge_user_updates(once, changes))


def test_merge_takes_latest_and_rejects_ties(spark):
    t = dt.datetime(2025, 6, 3)
    # Made-up base rows and operator changes.
    base = spark.createDataFrame([("a", "A", "a@x", 1), ("a", "A", "a@x", 1), ("b", "B", "b@x", 2)], SCHEMA)
    changes = spark.createDataFrame([("a", "A1", "a@x", 10, t), ("a", "A2", "a@x", 20, t + dt.timedelta(hours=1)),
                                     ("b", "B1", "b@x", 5, t), ("b", "B2", "b@x", 6, t),
                                     ("n", "N", None, None, t), ("z", "Z", "z@x", 1, None)], CHANGES)
    merged = users.merge_user_updates(base, changes)
    assert _rows(merged) == _rows(spark.createDataFrame(
        [("a", "A2", "a@x", 20), ("b", "B", "b@x", 2), ("n", "N", None, None)], SCHEMA))
    _, rejected = users.split_user_changes(changes)
    assert sorted((r.id, r.reason) for r in rejected.collect()) == [
        ("b", "conflicting_latest"), ("b", "conflicting_latest"), ("z", "missing_changed_at")]
