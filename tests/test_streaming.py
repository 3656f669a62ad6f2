"""Streaming semantics: watermark and late rows, state independent of batch boundaries."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from celltraffic.operators.telemetry import latest_state, parse_telemetry
from celltraffic.schemas import METRIC, TELEMETRY_LINE, TRAFFIC
from celltraffic.sinks.tables import ParquetTableStore
from celltraffic.streaming import telemetry as telemetry_stream
from celltraffic.streaming import windows
from celltraffic.streaming.runner import await_all, read_sink, start_foreach_batch, start_to_files

T0 = dt.datetime(2024, 1, 1)

# Micro-batches of (seconds after T0, bytes), made up for the test.
BATCHES = [[(10, 1), (359, 2)], [(20, 4), (360, 8)], [(30, 16)], [(40, 32)], [(299, 64), (660, 128)]]


def _write_batches(spark, folder, batches, schema, to_row):
    for i, batch in enumerate(batches):
        spark.createDataFrame([to_row(x) for x in batch], schema).coalesce(1).write.parquet(f"{folder}/b{i:03d}")
        # Distinct modification times keep the file order of the stream.
        for root, _, files in os.walk(f"{folder}/b{i:03d}"):
            for f in files:
                os.utime(os.path.join(root, f), (1_700_000_000 + i, 1_700_000_000 + i))


def test_late_rows_and_closed_windows(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    _write_batches(spark, src, BATCHES, TRAFFIC,
                   lambda x: (T0 + dt.timedelta(seconds=x[0]), "u1", "A", x[1], "SKYPE"))
    stream = (spark.readStream.schema(TRAFFIC).option("maxFilesPerTrigger", 1).parquet(f"{src}/b*"))
    totals = windows.windowed_totals(stream, "antenna_id")
    q = start_to_files(totals, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    await_all([q])
    got = {(r.data, r.sum_bytes) for r in read_sink(spark, f"{scratch_dir}/out", totals.schema).collect()}
    assert got == {(T0, 21), (T0 + dt.timedelta(minutes=5), 10)}


def test_telemetry_state_does_not_depend_on_batches(spark, data_dir, scratch_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/telemetry_lines.parquet")
    files = [r.source_file for r in lines.select("source_file").distinct().orderBy("source_file").collect()]
    src = f"{scratch_dir}/lines"
    for i, name in enumerate(files):
        lines.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{src}/f{i:03d}")
    stream = spark.readStream.schema(TELEMETRY_LINE).option("maxFilesPerTrigger", 1).parquet(f"{src}/f*")
    store = ParquetTableStore(spark, f"{scratch_dir}/tables")
    q = start_foreach_batch(telemetry_stream.antenna_state(stream),
                            telemetry_stream.state_publisher(store, "state"), f"{scratch_dir}/ck2",
                            output_mode="complete")
    await_all([q])
    expected = latest_state(parse_telemetry(lines))
    got = store.read("state").select(*expected.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_enrichment_rereads_users_every_batch(spark, scratch_dir):
    from celltraffic.streaming.enrichment import start_enrichment

    src = f"{scratch_dir}/src2"
    # Made-up traffic of device u2, one row per micro-batch.
    _write_batches(spark, src, [[(10, 1)], [(20, 2)]], TRAFFIC,
                   lambda x: (T0 + dt.timedelta(seconds=x[0]), "u2", "A", x[1], "SKYPE"))
    stream = spark.readStream.schema(TRAFFIC).option("maxFilesPerTrigger", 1).parquet(f"{src}/b*")
    calls = []

    def load_users():
        # Made-up user table: u2 is added after the first micro-batch.
        calls.append(1)
        rows = [("u1", "n1", "a@x", 1)] + ([("u2", "n2", "b@x", 2)] if len(calls) > 1 else [])
        return spark.createDataFrame(rows, "id string, name string, email string, quota long")

    store = ParquetTableStore(spark, f"{scratch_dir}/tables")
    await_all([start_enrichment(stream, load_users, store, "enriched", f"{scratch_dir}/ck3")])
    got = [(r.bytes, r.email) for r in store.read("enriched").collect()]
    assert got == [(2, "b@x")] and len(calls) >= 2


def test_a_query_keeps_its_own_number_of_state_partitions(spark, scratch_dir):
    at = dt.datetime(2025, 6, 2, tzinfo=dt.UTC)
    spark.createDataFrame([(at, "d1", "a1", 5, "maps")], TRAFFIC).write.parquet(f"{scratch_dir}/own_partitions/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    totals = windows.metric_stream(spark.readStream.schema(TRAFFIC).parquet(f"{scratch_dir}/own_partitions/in"))
    query = start_foreach_batch(totals, lambda batch, _: batch.count(), f"{scratch_dir}/own_partitions/state", partitions=3)
    await_all([query])
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
