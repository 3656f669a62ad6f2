"""Publishing hours and quarantining impossible times. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from celltraffic.operators.enrich import enrich
from celltraffic.operators.totals import hourly_metrics
from celltraffic.plans.batch_layer import LONG_TABLE, run_batch_layer
from celltraffic.schemas import  USERS
from celltraffic.sinks.tables import ParquetTableStore, clear_statement

NOON = dt.datetime(2025, 6, 3, 12)
HOUR = "2025-06-03T12:00:00Z"


def _users(spark, quota):
    return spark.createDataFrame([("u1", "Ann", "ann@example.com", quota), ("u2", "Bo", "bo@example.com", 10**9)], USERS)


def _same(a, b):
    return a.exceptAll(b.select(*a.columns)).count() == 0 and b.select(*a.columns).exceptAll(a).count() == 0


def test_unfinished_version_is_not_read(spark, scratch_dir):
    store = ParquetTableStore(spark, f"{scratch_dir}/tables")
    old = spark.createDataFrame([(NOON, 1)], "date timestamp, n int")
    store.replace_hours(old, "t", "date")
    # What a writer leaves that was stopped before it committed.
    old.withColumn("n", F.lit(2)).write.parquet(f"{store.path('t')}/_slice=h2025060312/_version=v9")
    assert [r.n for r in store.read("t").collect()] == [1]


def test_clear_statement_names_the_hour_in_utc():
    assert clear_statement("t", "date", NOON) == \
        "DELETE FROM t WHERE \"date\" = TIMESTAMP WITH TIME ZONE '2025-06-03 12:00:00+00:00'"


def test_heavy_device_is_spread_over_tasks(spark):
    traffic = spark.range(4000).select(F.lit(NOON).alias("timestamp"), F.lit("u1").alias("id"), F.lit("A").alias("antenna_id"),
                                       F.col("id").alias("bytes"), F.lit("X").alias("app"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = enrich(traffic, _users(spark, 50)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in joined) == 4000
    assert len(joined) >= 4


def _record(minute, event, offset):
    value = f'{{"timestamp": {event}, "id": "u1", "antenna_id": "A", "bytes": 1, "app": "X"}}'
    return (None, value.encode(), "devices", 0, offset, NOON + dt.timedelta(minutes=minute), 0)
