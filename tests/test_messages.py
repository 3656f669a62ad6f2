"""Decoding, validation and encoding of device messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from celltraffic.functions import messages

# Message values made up for the test, one per decoding case.
CASES = [
    ('{"timestamp": 1600545287, "bytes": 12, "id": "u1", "antenna_id": "A", "app": "SKYPE"}',
     (dt.datetime(2020, 9, 19, 19, 54, 47), "u1", "A", 12, "SKYPE"), None),
    ('{"timestamp": "2020-09-19T19:54:47Z", "id": "u1"}', (dt.datetime(2020, 9, 19, 19, 54, 47), "u1", None, None, None), None),
    ('{"timestamp": "2020-09-19T21:54:47+02:00", "id": "u1"}', (dt.datetime(2020, 9, 19, 19, 54, 47), "u1", None, None, None), None),
    ('{"timestmap": 1600545287, "id": "u1", "bytes": 5}', (None, "u1", None, 5, None), "missing_timestamp"),
    ('{"timestamp": "1600545287", "id": "u1", "bytes": 5}', (None, "u1", None, 5, None), "malformed"),
    ('{"timestamp": "2020-09-19T19:54:47", "id": "u1"}', (None, "u1", None, None, None), "malformed"),
    ('{"timestamp": 1600545287.5, "id": "u1"}', (None, "u1", None, None, None), "malformed"),
    ('{"timestamp": 1600545287, "bytes": "12", "id": "u1"}', (dt.datetime(2020, 9, 19, 19, 54, 47), "u1", None, None, None), "malformed"),
    ('{"timestamp": 1600545287, "bytes": 1.5, "id": "u1"}', (dt.datetime(2020, 9, 19, 19, 54, 47), "u1", None, None, None), "malformed"),
    ('{"timestamp": 1600545287, "id": 7}', (dt.datetime(2020, 9, 19, 19, 54, 47), None, None, None, None), "malformed"),
    ('{"timestamp": 1600545287, "id": null, "app": " Skype "}', (dt.datetime(2020, 9, 19, 19, 54, 47), None, None, None, " Skype "), "missing_id"),
    ('{"timestamp": 1600545287}', (dt.datetime(2020, 9, 19, 19, 54, 47), None, None, None, None), "missing_id"),
    ('{"timestamp": 99999999999999999999, "id": "u1"}', (None, "u1", None, None, None), "out_of_range"),
    ('{"timestamp": 1600545287, "id": "u1", "bytes": 99999999999999999999}',
     (dt.datetime(2020, 9, 19, 19, 54, 47), "u1", None, None, None), None),
    ('{"timestamp": 946684799, "id": "u1"}', (dt.datetime(1999, 12, 31, 23, 59, 59), "u1", None, None, None), "out_of_range"),
    ('{"timestamp": 946684800, "id": "u1", "extra": {"diag": "x"}}', (dt.datetime(2000, 1, 1), "u1", None, None, None), None),
    ('{"bytes": 12, "timest', (None, None, None, None, None), "malformed"),
    ("---", (None, None, None, None, None), "malformed"),
    ("", (None, None, None, None, None), "malformed"),
    ("[1, 2]", (None, None, None, None, None), "malformed"),
    (None, (None, None, None, None, None), "malformed"),
]


def _frame(spark):
    rows = [(0, i, None if v is None else bytearray(v.encode())) for i, (v, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_decoding_cases(spark):
    got = {r.offset: r for r in messages.with_decoded(_frame(spark))
           .select("offset", "decoded.*", "reason").collect()}
    for i, (_, expected, reason) in enumerate(CASES):
        r = got[i]
        assert (r.timestamp, r.id, r.antenna_id, r.bytes, r.app) == expected, (i, r)
        assert r.reason == reason, (i, r.reason, reason)


def test_millisecond_time_decodes_far_ahead_and_is_out_of_range(spark):
    df = spark.createDataFrame([(0, 0, bytearray(b'{"timestamp": 1600545287000, "id": "u1"}'))],
                               "partition int, offset long, value binary")
    r = messages.with_decoded(df).select(F.year("decoded.timestamp").alias("y"), "reason").first()
    assert r.y > 50000 and r.reason == "out_of_range"


def test_parse_keeps_every_row(spark, data_dir):
    msgs = spark.read.parquet(f"{data_dir}/odd/device_messages.parquet")
    assert messages.parse_traffic(msgs).count() == msgs.count()


def test_encode_then_parse_round_trips(spark, data_dir):
    archive = spark.read.parquet(f"{data_dir}/odd/usage_archive.parquet").select(
        "timestamp", "id", "antenna_id", "bytes", "app")
    encoded = messages.encode_traffic(archive)
    decoded = messages.parse_traffic(encoded.select(F.col("value").cast("binary").alias("value")))
    assert encoded.count() == archive.count()
    assert decoded.exceptAll(archive).count() == 0 and archive.exceptAll(decoded).count() == 0


def test_encode_leaves_out_null_columns(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), None, "A", 5, "ÁPP \"x\"")],
                               "timestamp timestamp, id string, antenna_id string, bytes long, app string")
    value = messages.encode_traffic(df).first().value
    assert value == '{"bytes":5,"timestamp":1704067200,"app":"ÁPP \\"x\\"","antenna_id":"A"}'
