"""The archive, the history and the result-table stores."""

from __future__ import annotations

import datetime as dt
import os

from celltraffic.schemas import METRIC
from celltraffic.sinks.tables import ParquetTableStore, replace_statement
from celltraffic.sources.jdbc import JdbcTarget


def _archive(spark, data_dir, root):
    src = spark.read.parquet(f"{data_dir}/odd/usage_archive.parquet")
    src.write.partitionBy("year", "month", "day", "hour").parquet(root)
    return src


def test_parquet_store_replaces_hours_and_batches(spark, scratch_dir):
    store = ParquetTableStore(spark, f"{scratch_dir}/tables")
    store.create("bytes_hourly", METRIC)
    h0, h1 = dt.datetime(2025, 6, 3, 11), dt.datetime(2025, 6, 3, 12)
    first = spark.createDataFrame([(h0, "a", 1, "t"), (h1, "a", 2, "t")], METRIC)
    store.replace_hours(first, "bytes_hourly", "timestamp")
    again = spark.createDataFrame([(h1, "a", 5, "t"), (h1, "b", 6, "t")], METRIC)
    store.replace_hours(again, "bytes_hourly", "timestamp")
    store.replace_hours(again, "bytes_hourly", "timestamp")
    assert sorted((r.timestamp.hour, r.id, r.value) for r in store.read("bytes_hourly").collect()) == [
        (11, "a", 1), (12, "a", 5), (12, "b", 6)]
    store.replace_batch(first, "bytes", 7)
    store.replace_batch(first, "bytes", 7)
    store.replace_batch(again, "bytes", 8)
    assert store.read("bytes").count() == 4
    store.append(first, "plain")
    store.append(first, "plain")
    assert store.read("plain").count() == 4


def test_jdbc_target_hides_password_and_statement_text():
    t = JdbcTarget("jdbc:postgresql://db/x", "u", "secret")
    assert "secret" not in repr(t) and t.properties()["password"] == "secret"
    assert replace_statement("bytes", "stage", "timestamp") == \
        'DELETE FROM bytes WHERE "timestamp" IN (SELECT DISTINCT "timestamp" FROM stage)'
