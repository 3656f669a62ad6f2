"""Provisioning the store, loading users into it, reading raw telemetry feed files."""

from __future__ import annotations

from datetime import datetime

from celltraffic.operators.telemetry import parse_telemetry
from celltraffic.plans.provision import (CHANGE_REJECTS_TABLE, TABLE_SCHEMAS, USER_REJECTS_TABLE, USERS_TABLE, load_users_into,
                                         merge_changes_into, provision)
from celltraffic.sinks.tables import ParquetTableStore
from celltraffic.sources.telemetry import read_telemetry_files


def test_provision_is_repeatable_and_keeps_rows(spark, scratch_dir):
    store = ParquetTableStore(spark, f"{scratch_dir}/store")
    provision(store)
    for name, schema in TABLE_SCHEMAS.items():
        assert store.read(name).schema.fieldNames() == schema.fieldNames()
    store.append(spark.createDataFrame([("a", "A", "a@x", 1)], TABLE_SCHEMAS[USERS_TABLE]), USERS_TABLE)
    provision(store)
    assert store.read(USERS_TABLE).count() == 1


def test_loading_users_twice_adds_nothing(spark, data_dir, scratch_dir):
    store = ParquetTableStore(spark, f"{scratch_dir}/store")
    base = spark.read.parquet(f"{data_dir}/odd/user_metadata.parquet")
    store.append(base, USERS_TABLE)
    incoming = spark.read.parquet(f"{data_dir}/odd/user_updates.parquet")
    added, refused = load_users_into(store, incoming)
    assert store.read(USERS_TABLE).count() == base.count() + added
    again, _ = load_users_into(store, incoming)
    assert again == 0 and store.read(USERS_TABLE).count() == base.count() + added
    assert store.read(USER_REJECTS_TABLE).count() == refused > 0


def test_refused_changes_of_every_run_are_kept_once(spark, scratch_dir):
    store = ParquetTableStore(spark, f"{scratch_dir}/store")
    store.overwrite(spark.createDataFrame([("a", "A", "a@x", 1)], TABLE_SCHEMAS[USERS_TABLE]), USERS_TABLE)
    changes = [spark.createDataFrame([row], "id string, name string, email string, quota long, changed_at timestamp")
               for row in [(None, "first", "b@x", 1, datetime(2025, 6, 3)), (None, "second", "c@x", 2, datetime(2025, 6, 3))]]
    for change in (changes[0], changes[1], changes[1]):
        merge_changes_into(store, change)
    assert sorted(r.name for r in store.read(CHANGE_REJECTS_TABLE).collect()) == ["first", "second"]


def test_feed_files_read_as_numbered_lines(spark, scratch_dir):
    # Made-up feed file with a separator, a blank line and a truncated line.
    folder = f"{scratch_dir}/feed"
    import os
    os.makedirs(folder)
    with open(f"{folder}/feed-000.jsonl", "w") as fh:
        fh.write('{"id": "a", "metric": "status", "value": -1, "timestamp": 1749000000}\n---\n\n{"id": "b", "metr\n')
    lines = read_telemetry_files(spark, folder)
    got = [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()]
    assert [n for n, _ in got] == [1, 2, 3, 4] and got[1][1] == "---" and got[2][1] == ""
    parsed = parse_telemetry(lines).orderBy("line_no").collect()
    assert [(r.line_no, r.id, r.value) for r in parsed] == [(1, "a", -1), (4, None, None)]
