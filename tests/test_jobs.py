"""Jobs that keep tables: reruns, restarts and every table they write. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from celltraffic.functions.messages import parse_traffic
from celltraffic.operators import quota, telemetry, totals
from celltraffic.operators.enrich import enrich
from celltraffic.plans import archive_rebuild, batch_layer, late_hours, provision, telemetry_job
from celltraffic.plans.late_data import late_data_report
from celltraffic.schemas import TELEMETRY_LINE, TOPIC_COLUMNS, TOPIC_RECORD, TRAFFIC, USERS
from celltraffic.sinks.tables import ParquetTableStore
from celltraffic.sources.topic import read_topic_files
from celltraffic.streaming.alerts import SHARES, quota_alerts
from celltraffic.streaming.runner import await_all, start_to_files

NOON = dt.datetime(2025, 6, 3, 12)
EPOCH = int(NOON.replace(tzinfo=dt.timezone.utc).timestamp())


@pytest.fixture
def store(spark, scratch_dir):
    return ParquetTableStore(spark, f"{scratch_dir}/tables")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def users(spark, limit=50):
    return spark.createDataFrame([("u1", "Ann", "ann@example.com", limit), ("u2", "Bo", "bo@example.com", None)], USERS)


def records(spark, values, minutes=0):
    return spark.createDataFrame(
        [(None, v.encode() if v is not None else None, "devices", 0, i, NOON + dt.timedelta(minutes=minutes + i), 0)
         for i, v in enumerate(values)], TOPIC_RECORD).select(*TOPIC_COLUMNS)


def message(**fields):
    return json.dumps({"id": "u1", "antenna_id": "A", "app": "X", "bytes": 1, "timestamp": EPOCH} | fields)


def test_feed_files_replace_their_own_rows(spark, store):
    def line(file, n, value, text=None):
        return (file, n, text or json.dumps({"id": "a", "metric": "status", "value": value, "timestamp": EPOCH + n}))
    one = spark.createDataFrame([line("f1", 1, -1), line("f1", 2, 0), line("f1", 3, 0, "{cut")], TELEMETRY_LINE)
    two = spark.createDataFrame([line("f2", 2, 1), line("f2", 3, 0, "---")], TELEMETRY_LINE)
    for lines in (one, two, one):
        telemetry_job.run_telemetry_job(store, lines)
    parsed = telemetry.parse_telemetry(one.union(two))
    assert rows_of(store.read(telemetry_job.READINGS_TABLE)) == [("a", "status", NOON, 3, -1, 1, 0.0, 1)]
    assert same(store.read(telemetry_job.ERRORS_TABLE), telemetry.error_report(parsed))
    assert same(store.read(telemetry_job.STATUS_TABLE), telemetry.status_percentage(parsed))
    assert rows_of(store.read(telemetry_job.QUARANTINE_TABLE)) == [("f1", 3)]
    # The file comes again with nothing but a separator: all its rows go.
    telemetry_job.run_telemetry_job(store, spark.createDataFrame([line("f1", 1, 0, "---")], TELEMETRY_LINE))
    assert store.read(telemetry_job.ARCHIVE_TABLE).count() == 1
    assert store.read(telemetry_job.QUARANTINE_TABLE).isEmpty()


def test_archive_rebuild_repairs_known_faults(spark, store):
    def without(name, **fields):
        return json.dumps({k: v for k, v in json.loads(message(**fields)).items() if k != name})
    good = [message(), message(bytes="1"), message(bytes="-007"), message(timestamp=str(EPOCH)),
            message(timestamp=EPOCH * 1000 + 250), without("timestamp", timestmap=EPOCH), message(timestamp=None, timestmap=str(EPOCH))]
    bad = {message(bytes=1.5): "malformed", message(bytes="1 "): "malformed", message(bytes="1\n"): "malformed",
           message(timestamp="soon"): "malformed", without("timestamp"): "missing_timestamp", without("id"): "missing_id",
           message(timestamp=EPOCH * 10**6): "out_of_range", None: "malformed"}
    topic = records(spark, good + list(bad))
    for again in (topic, topic.union(topic)):
        archive_rebuild.rebuild_archive(store, again)
        archive = store.read(archive_rebuild.ARCHIVE_TABLE)
        assert sorted(r.bytes for r in archive.collect()) == [-7, 1, 1, 1, 1, 1, 1]
        assert {(r.year, r.month, r.day, r.hour) for r in archive.collect()} == {(2025, 6, 3, 12)}
        rejects = {r.raw and r.raw.decode(): r.reason for r in store.read(archive_rebuild.QUARANTINE_TABLE).collect()}
        assert rejects == bad
    assert {r.timestamp.microsecond for r in archive.collect()} == {0, 250_000}


def test_late_messages_change_their_hours_alone(spark, store):
    known = spark.createDataFrame([(NOON, "u1", "A", 5, "X"), (NOON + dt.timedelta(hours=1), "u1", "A", 7, "X")], TRAFFIC)
    late = spark.createDataFrame([(NOON, "u1", "A", 1, "Y"), (NOON, "u2", None, None, "X")], TRAFFIC)
    store.replace_all_hours(totals.hourly_metrics(known, users(spark)), batch_layer.LONG_TABLE, "timestamp")
    changes = late_hours.republish_late_hours(store, known.union(late), users(spark))
    assert {(r.type, r.id, r.old_value, r.value) for r in changes.collect()} == {
        ("antenna_total_bytes", "A", 5, 6), ("antenna_total_bytes", None, None, None), ("app_total_bytes", "Y", None, 1),
        ("mail_total_bytes", "ann@example.com", 5, 6), ("mail_total_bytes", "bo@example.com", None, None)}
    assert {r.timestamp for r in changes.collect()} == {NOON}
    assert same(store.read(batch_layer.LONG_TABLE), totals.hourly_metrics(known.union(late), users(spark)))
    assert late_hours.republish_late_hours(store, known.union(late), users(spark)).isEmpty()


@pytest.mark.parametrize("cuts", [[7], [1, 2, 4]])
def test_one_alert_however_the_stream_is_cut(spark, scratch_dir, cuts):
    sizes = [30, 20, -10, 11, 5, -100, 500]
    values = [message(bytes=b) for b in sizes]
    for i, start in enumerate([0, *cuts]):
        part = values[start:([*cuts, len(values)])[i]]
        if not part:
            continue
        records(spark, [*part, message(id="u2", bytes=10**6)], minutes=start).coalesce(1).write.parquet(f"{scratch_dir}/topic/{i}")
        alerts = quota_alerts(read_topic_files(spark, f"{scratch_dir}/topic/*", stream=True), users(spark))
        await_all([start_to_files(alerts, f"{scratch_dir}/alerts", f"{scratch_dir}/checkpoint")])
    found = rows_of(spark.read.schema(alerts.schema).parquet(f"{scratch_dir}/alerts"))
    # 30 + 20 only reaches the quota of 50; the fourth message passes it.
    assert found == [("u1", NOON, "ann@example.com", 50, 51, NOON + dt.timedelta(minutes=3))]


def test_provisioning_keeps_existing_tables(spark, store):
    twice = users(spark).union(users(spark))
    store.overwrite(twice, provision.USERS_TABLE)
    for _ in range(2):
        names = provision.provision(store, provision.DASHBOARD_TABLES)
    found = provision.table_columns(store, names).collect()
    assert {r.table_name: r.row_count for r in found} == {n: 4 * (n == provision.USERS_TABLE) for n in names}
    assert [(r.position, r.column_name, r.type) for r in found if r.table_name == "batchUsersOverLimit"] == [
        (1, "id", "STRING"), (2, "sum_bytes", "BIGINT"), (3, "quota", "BIGINT"), (4, "date", "TIMESTAMP")]


def test_refused_changes_are_kept_with_a_reason(spark, store):
    store.overwrite(users(spark), provision.USERS_TABLE)
    changes = spark.createDataFrame([("u1", "Ann", "ann@example.com", 9, NOON), ("u2", "Bo", "x@example.com", 1, NOON),
                                     ("u2", "Bo", "y@example.com", 1, NOON), (None, "Cy", None, 1, NOON)],
                                    "id string, name string, email string, quota long, changed_at timestamp")
    for _ in range(2):
        provision.merge_changes_into(store, changes)
        assert {(r.id, r.quota) for r in store.read(provision.USERS_TABLE).collect()} == {("u1", 9), ("u2", None)}
        reasons = [r.reason for r in store.read(provision.CHANGE_REJECTS_TABLE).collect()]
        assert sorted(reasons) == ["conflicting_latest", "conflicting_latest", "missing_id"]


def test_quota_state_is_kept_by_shares_of_devices(spark, scratch_dir):
    many = spark.range(1000).select(F.concat(F.lit("d"), "id").alias("id"), F.lit("N").alias("name"), F.lit("n@example.com").alias("email"), F.lit(5).cast("long").alias("quota"))
    records(spark, [message(id=f"d{n}", bytes=n % 10) for n in range(1000)]).coalesce(1).write.parquet(f"{scratch_dir}/topic/0")
    alerts = quota_alerts(read_topic_files(spark, f"{scratch_dir}/topic/*", stream=True), many)
    query = start_to_files(alerts, f"{scratch_dir}/alerts", f"{scratch_dir}/checkpoint")
    await_all([query])
    assert spark.read.schema(alerts.schema).parquet(f"{scratch_dir}/alerts").count() == 400
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= SHARES


def test_late_data_takes_several_files_per_batch(spark, scratch_dir):
    # Made-up messages in two batches of two files each.
    for batch in range(2):
        records(spark, [message(), message()], minutes=batch).repartition(2).write.parquet(f"{scratch_dir}/topic/part-{batch}")
    found = late_data_report(spark, f"{scratch_dir}/topic/part-*", users(spark), files_per_batch=2).collect()
    assert [(r.all_records, r.status) for r in found] == [(4, "open")]
