"""Laws that hold for any traffic: totals agree across keys, windows roll up to hours."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from celltraffic.operators import totals

T0 = dt.datetime(2025, 6, 2)
SCHEMA = "timestamp timestamp, id string, antenna_id string, bytes long, app string"

# Made-up traffic: few devices, antennas and apps so that groups collide; nulls included.
events = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(0, 3 * 3600)),
    st.sampled_from(["d1", "d2", "d3", "d4", None]),
    st.sampled_from(["A", "B", None]),
    st.one_of(st.none(), st.integers(-5, 1000)),
    st.sampled_from(["CHAT", "chat ", "MÚSICA", None]),
), min_size=1, max_size=40)

USERS = [("d1", "n", "x@example.com", 100), ("d2", "n", "x@example.com", 50), ("d3", "n", None, None),
         ("d4", "n", "y@example.com", 1), ("d4", "n", "z@example.com", 1)]


def _frames(spark, rows):
    traffic = spark.createDataFrame(
        [(None if t is None else T0 + dt.timedelta(seconds=t), i, a, b, p) for t, i, a, b, p in rows], SCHEMA)
    return traffic, spark.createDataFrame(USERS, "id string, name string, email string, quota long")


def _per_hour(df, time_col):
    out = {}
    for r in df.collect():
        if r.sum_bytes is not None:
            out[r[time_col]] = out.get(r[time_col], 0) + r.sum_bytes
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events)
def test_hourly_totals_agree_across_keys(spark, rows):
    traffic, users = _frames(spark, rows)
    sums = [_per_hour(totals.hourly_totals(traffic, users, key), totals.TIME_COLUMN[key])
            for key in ("antenna_id", "id", "app", "email")]
    assert all(s == sums[0] for s in sums)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events)
def test_five_minute_windows_roll_up_to_hours(spark, rows):
    traffic, users = _frames(spark, rows)
    five = totals.five_minute_metrics(traffic, users).where("type = 'antenna_total_bytes'")
    hourly = totals.hourly_metrics(traffic, users).where("type = 'antenna_total_bytes'")
    rolled = {}
    for r in five.collect():
        hour = r.timestamp.replace(minute=0)
        key = (hour, r.id)
        rolled.setdefault(key, None)
        if r.value is not None:
            rolled[key] = (rolled[key] or 0) + r.value
    assert rolled == {(r.timestamp, r.id): r.value for r in hourly.collect()}


# Made-up text for names, including quotes, escapes, non-ASCII and surrounding spaces.
names = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(946684800, 4102444799)), names, names,
                               st.one_of(st.none(), st.integers(-2 ** 63, 2 ** 63 - 1)), names),
                     min_size=1, max_size=20))
def test_encoding_round_trips(spark, rows):
    from pyspark.sql import functions as F

    from celltraffic.functions import messages

    df = spark.createDataFrame([(None if t is None else dt.datetime.fromtimestamp(t, dt.timezone.utc).replace(tzinfo=None),
                                 i, a, b, p) for t, i, a, b, p in rows], SCHEMA)
    decoded = messages.parse_traffic(messages.encode_traffic(df).select(F.col("value").cast("binary").alias("value")))
    assert decoded.exceptAll(df).count() == 0 and df.exceptAll(decoded).count() == 0
