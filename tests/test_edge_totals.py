"""Totals and quota checks on a hand-made hour with boundary cases."""

from __future__ import annotations

import datetime as dt

import pytest

from celltraffic.operators import quota, totals

T0 = dt.datetime(2024, 1, 1)

# Users and traffic made up for the test.
USERS = [("u1", "n1", "a@example.com", 100), ("u2", "n2", "a@example.com", 50),
         ("u3", "n3", "c@example.com", None), ("u4", "n4", "d@example.com", 10),
         ("u5", "n5", "e@example.com", 1), ("u5", "n5", "e@example.com", 2)]
TRAFFIC = [(0, "u1", "A", 60, "SKYPE"), (299, "u1", "B", 40, "SKYPE"), (300, "u2", "A", 51, "TELEGRAM"),
           (3599, "u3", "B", 500, "SKYPE"), (3600, "u1", "A", 101, "TELEGRAM"), (10, "u9", "A", 999, "SKYPE"),
           (None, "u1", "A", 7, "SKYPE"), (20, "u5", "A", 1000, "SKYPE")]


@pytest.fixture
def frames(spark):
    users = spark.createDataFrame(USERS, "id string, name string, email string, quota long")
    rows = [(None if t is None else T0 + dt.timedelta(seconds=t), i, a, b, p) for t, i, a, b, p in TRAFFIC]
    traffic = spark.createDataFrame(rows, "timestamp timestamp, id string, antenna_id string, bytes long, app string")
    return traffic, users


def _as_set(df, key, time_col):
    return {(r[key], r[time_col].hour, r["sum_bytes"]) for r in df.collect()}


def test_hourly_totals(frames):
    traffic, users = frames
    assert _as_set(totals.hourly_totals(traffic, users, "antenna_id"), "antenna_id", "data") == {
        ("A", 0, 111), ("B", 0, 540), ("A", 1, 101)}
    assert _as_set(totals.hourly_totals(traffic, users, "id"), "id", "date") == {
        ("u1", 0, 100), ("u2", 0, 51), ("u3", 0, 500), ("u1", 1, 101)}
    assert _as_set(totals.hourly_totals(traffic, users, "app"), "app", "date") == {
        ("SKYPE", 0, 600), ("TELEGRAM", 0, 51), ("TELEGRAM", 1, 101)}
    assert _as_set(totals.hourly_totals(traffic, users, "email"), "email", "date") == {
        ("a@example.com", 0, 151), ("c@example.com", 0, 500), ("a@example.com", 1, 101)}


def test_over_quota_is_strict_and_ignores_null_quota(frames):
    traffic, users = frames
    got = {(r.id, r.date.hour, r.sum_bytes, r.quota) for r in quota.users_over_quota(traffic, users).collect()}
    assert got == {("u2", 0, 51, 50), ("u1", 1, 101, 100)}
    by_mail = {(r.email, r.usage, r.quota) for r in quota.emails_over_quota(traffic, users).collect()}
    assert by_mail == {("a@example.com", 51, 50), ("a@example.com", 101, 100)}


def test_long_table_types_sum_alike_per_hour(frames):
    traffic, users = frames
    rows = totals.hourly_metrics(traffic, users).collect()
    per = {}
    for r in rows:
        per.setdefault((r.timestamp, r.type), 0)
        per[(r.timestamp, r.type)] += r.value
    for hour in {k[0] for k in per}:
        assert len({per[(hour, t)] for t in totals.HOURLY_TYPES}) == 1


def test_rollup_levels_sum_to_hour_total(frames):
    traffic, users = frames
    rows = totals.hourly_rollup(traffic, users).collect()
    sums = {}
    for r in rows:
        sums.setdefault((r.hour, r.level), 0)
        sums[(r.hour, r.level)] += r.sum_bytes
    for hour in {k[0] for k in sums}:
        assert len({sums[(hour, lvl)] for lvl in ("antenna_app", "antenna", "app", "total")}) == 1
