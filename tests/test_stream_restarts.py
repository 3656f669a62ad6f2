"""Streams that must recognise repeats and answer late, stopped and restarted between micro-batches. All records are made up."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

from celltraffic.functions.messages import parse_traffic
from celltraffic.plans.stream_reports import totals_without_retries
from celltraffic.schemas import TELEMETRY_LINE, TOPIC_RECORD
from celltraffic.sources.topic import read_topic_files
from celltraffic.streaming.runner import await_all, read_sink, start_to_files
from celltraffic.streaming.silence import silence_alerts

START = datetime(2025, 6, 2, tzinfo=UTC)


def message(minute: float, antenna: str = "a", size: int = 10, device: str = "d1") -> bytes:
    at = int((START + timedelta(minutes=minute)).timestamp())
    return json.dumps({"timestamp": at, "id": device, "antenna_id": antenna, "bytes": size, "app": "maps"}).encode()


class Topic:
    """A topic folder to which files of records are added."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder, self.offset = spark, folder, 0

    def add(self, values: list[bytes]) -> None:
        rows = [("devices", self.offset % 4, self.offset + i, START, 0, None, v) for i, v in enumerate(values)]
        self.offset += len(rows)
        by_name = [dict(zip(("topic", "partition", "offset", "timestamp", "timestampType", "key", "value"), row)) for row in rows]
        self.spark.createDataFrame(by_name, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(self.folder)


def run(stream, work: str) -> list[tuple]:
    await_all([start_to_files(stream, f"{work}/out", f"{work}/checkpoint")])
    return sorted(tuple(r) for r in read_sink(stream.sparkSession, f"{work}/out", stream.schema).collect())


def test_retries_count_once_across_a_restart(spark, tmp_path):
    users = spark.createDataFrame([("d1", "Ann", "ann@mail.example", 5)], "id string, name string, email string, quota long")
    topic, work = Topic(spark, str(tmp_path / "topic")), str(tmp_path)

    def totals() -> list[tuple]:
        return run(totals_without_retries(read_topic_files(spark, topic.folder, stream=True), users), work)

    # The same fields in another order are another message.
    swapped = json.dumps(dict(reversed(json.loads(message(1)).items()))).encode()
    topic.add([message(1), message(1), swapped, message(4), message(4.5, device="unknown")])
    assert totals() == []
    topic.add([message(1), message(4), message(3, size=5), message(7)])
    at = START.replace(tzinfo=None)
    first = [(at, key, 35, kind) for kind, key in (("antenna_total_bytes", "a"), ("app_total_bytes", "maps"), ("user_total_bytes", "d1"))]
    assert totals() == sorted(first)
    topic.add([message(1), message(7), message(20)])
    assert totals() == sorted(first + [(at + timedelta(minutes=5), key, 10, kind) for _, key, _, kind in first])


def test_each_silence_is_told_once_across_a_restart(spark, tmp_path):
    topic, feed, work = Topic(spark, str(tmp_path / "topic")), str(tmp_path / "feed"), str(tmp_path)

    def report(minute: float, antenna: str, status: int = 0, metric: str = "status") -> str:
        return json.dumps({"id": antenna, "metric": metric, "value": status, "timestamp": int((START + timedelta(minutes=minute)).timestamp())})

    def tell(lines: list[str]) -> None:
        spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "source_file string, line_no long, line string").select(
            *TELEMETRY_LINE.fieldNames()).coalesce(1).write.mode("append").parquet(feed)

    def alerts() -> list[tuple]:
        lines = spark.readStream.schema(TELEMETRY_LINE).parquet(feed)
        return run(silence_alerts(lines, parse_traffic(read_topic_files(spark, topic.folder, stream=True))), work)

    tell([report(0, "quiet"), report(0, "quiet"), report(0, "a"), report(0, "broken", -1), report(0, "quiet", 0, "battery"), "---", report(12, "a")])
    topic.add([message(10, "quiet"), message(9.9, "a"), message(12, "a")])
    at = START.replace(tzinfo=None)
    assert alerts() == [("quiet", at)]
    tell([report(40, "a"), report(0, "quiet")])
    topic.add([message(21.9, "quiet"), message(40, "other"), message(40, "a")])
    # The report of minute 12 was answered in that minute, before the restart.
    assert alerts() == [("quiet", at)]
    tell([report(90, "x")])
    topic.add([message(90, "x")])
    assert alerts() == [("quiet", at)]
