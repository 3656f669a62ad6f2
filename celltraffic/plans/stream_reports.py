"""Speed-layer jobs that read the device topic as a stream.

Each function reads the topic records of a table folder as a stream, runs the
streaming query until everything available has been processed (``availableNow``)
with its own checkpoint, and returns what the sink holds afterwards. Outputs and
checkpoints go to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.messages import parse_traffic
from ..operators.enrich import ENRICHED_COLUMNS, enrich
from ..operators.totals import TIME_COLUMN
from ..schemas import ARCHIVE, METRIC, TELEMETRY_LINE
from ..session import new_work_dir, use_utc
from ..sinks.lake import archive_rows
from ..sinks.tables import ParquetTableStore
from ..sources.tables import DEVICE_MESSAGES, TELEMETRY_LINES, TableFolder, table_files
from ..sources.topic import read_topic_files
from ..streaming import telemetry as telemetry_stream
from ..streaming import windows
from ..streaming.enrichment import start_enrichment
from ..streaming.quarantine import split_stream, start_quarantine
from ..streaming.silence import silence_alerts
from ..streaming.runner import await_all, read_sink, start_foreach_batch, start_to_files
from . import serving
from .speed_layer import METRICS_TABLE, start_speed_layer


def topic_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The topic table, one file or a folder of them, as a stream, read in its own splits."""
    return read_topic_files(spark, table_files(root, DEVICE_MESSAGES), stream=True, files_per_batch=files_per_batch)


def run_to_files(spark: SparkSession, df: DataFrame, name: str, output_mode: str = "append",
                 partition_by: list[str] | None = None) -> DataFrame:
    """Run ``df`` to an exactly-once Parquet sink and read the sink back."""
    work = new_work_dir(spark, name)
    q = start_to_files(df, f"{work}/out", f"{work}/checkpoint", output_mode, partition_by)
    await_all([q])
    return read_sink(spark, f"{work}/out", df.schema)


def _telemetry_stream(spark: SparkSession, root: str) -> DataFrame:
    return spark.readStream.schema(TELEMETRY_LINE).parquet(table_files(root, TELEMETRY_LINES))


def _decoded_and_users(spark: SparkSession, root: str):
    use_utc(spark)
    return parse_traffic(topic_stream(spark, root)), TableFolder(spark, root).users()


def stream_enrich_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages of known devices with user data; users are re-read every micro-batch."""
    traffic, _ = _decoded_and_users(spark, root)
    work = new_work_dir(spark, "stream_enrich_traffic")
    store = ParquetTableStore(spark, f"{work}/tables")
    await_all([start_enrichment(traffic, lambda: TableFolder(spark, root).users(), store, "enriched",
                                f"{work}/checkpoint")])
    store.create("enriched", StructType([f for f in traffic.schema.fields] + [
        StructField("name", StringType()), StructField("email", StringType()), StructField("quota", LongType())]))
    return store.read("enriched").select(*ENRICHED_COLUMNS)


def _stream_totals(spark: SparkSession, root: str, key: str, name: str) -> DataFrame:
    traffic, users = _decoded_and_users(spark, root)
    totals = windows.windowed_totals(enrich(traffic, users), key, time_name=TIME_COLUMN[key])
    return run_to_files(spark, totals, name)


def stream_bytes_by_antenna(spark: SparkSession, root: str) -> DataFrame:
    return _stream_totals(spark, root, "antenna_id", "stream_bytes_by_antenna")


def stream_bytes_by_user(spark: SparkSession, root: str) -> DataFrame:
    return _stream_totals(spark, root, "id", "stream_bytes_by_user")


def stream_bytes_by_app(spark: SparkSession, root: str) -> DataFrame:
    return _stream_totals(spark, root, "app", "stream_bytes_by_app")


def stream_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """The long table of five-minute totals, kept in the table store."""
    traffic, users = _decoded_and_users(spark, root)
    work = new_work_dir(spark, "stream_metrics_table")
    store = ParquetTableStore(spark, f"{work}/tables")
    store.create(METRICS_TABLE, METRIC)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            store.replace_batch(batch, METRICS_TABLE, batch_id, "timestamp")
    await_all([start_foreach_batch(windows.metric_stream(enrich(traffic, users)), publish, f"{work}/checkpoint")])
    return store.read(METRICS_TABLE)


def totals_without_retries(records: DataFrame, users: DataFrame) -> DataFrame:
    """Five-minute totals in which records with equal values, whatever their offset, are one message."""
    digest = F.unhex(F.sha2("value", 256))
    traffic = parse_traffic(records.withColumn("message", digest), keep=["message"])
    return windows.metric_stream_once(enrich(traffic, users, keep=("message",)))


def stream_totals_without_retries(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    totals = totals_without_retries(topic_stream(spark, root), TableFolder(spark, root).users())
    return run_to_files(spark, totals, "stream_totals_without_retries")


def antenna_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Reports of working antennas that carried no traffic in the ten minutes after."""
    traffic, _ = _decoded_and_users(spark, root)
    return run_to_files(spark, silence_alerts(_telemetry_stream(spark, root), traffic), "antenna_silence_alerts")


def stream_emails_over_quota(spark: SparkSession, root: str) -> DataFrame:
    traffic, users = _decoded_and_users(spark, root)
    return run_to_files(spark, windows.hourly_breaches(enrich(traffic, users)),
                        "stream_emails_over_quota")


def stream_active_devices_approx(spark: SparkSession, root: str) -> DataFrame:
    traffic, _ = _decoded_and_users(spark, root)
    return run_to_files(spark, windows.active_devices_approx(traffic), "stream_active_devices_approx")


def stream_sliding_antenna_load(spark: SparkSession, root: str) -> DataFrame:
    traffic, _ = _decoded_and_users(spark, root)
    return run_to_files(spark, windows.sliding_antenna_load(traffic), "stream_sliding_antenna_load")


def stream_unknown_devices(spark: SparkSession, root: str) -> DataFrame:
    traffic, users = _decoded_and_users(spark, root)
    return run_to_files(spark, windows.unknown_devices(traffic, users), "stream_unknown_devices")


def stream_archive_sink(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded record appended to the hour-partitioned archive, read back."""
    traffic, _ = _decoded_and_users(spark, root)
    work = new_work_dir(spark, "stream_archive_sink")
    q = start_to_files(archive_rows(traffic), f"{work}/archive", f"{work}/checkpoint",
                       partition_by=["year", "month", "day", "hour"])
    await_all([q])
    return spark.read.schema(ARCHIVE).parquet(f"{work}/archive")


def stream_reject_messages(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine (raw, reason) after the whole topic has been processed.

    Accepted records go on to the archive in the same run (see ``streaming.quarantine``).
    """
    use_utc(spark)
    work = new_work_dir(spark, "stream_reject_messages")
    records = topic_stream(spark, root)
    queries = start_quarantine(records, f"{work}/archive", f"{work}/quarantine", f"{work}/checkpoints")
    await_all(queries)
    return read_sink(spark, f"{work}/quarantine", split_stream(records)[1].schema)


def stream_antenna_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest telemetry state per antenna and metric, maintained by a streaming aggregate."""
    use_utc(spark)
    work = new_work_dir(spark, "stream_antenna_status")
    store = ParquetTableStore(spark, f"{work}/tables")
    state = telemetry_stream.antenna_state(_telemetry_stream(spark, root))
    await_all([start_foreach_batch(state, telemetry_stream.state_publisher(store, "antenna_state"),
                                   f"{work}/checkpoint", output_mode="complete")])
    return store.read("antenna_state")


def _run_speed_layer(spark: SparkSession, root: str, name: str, metrics_from_archive: bool = False):
    use_utc(spark)
    work = new_work_dir(spark, name)
    store = ParquetTableStore(spark, f"{work}/tables")
    # Totals taken from the archive run beside it, and so need a trigger that goes on until both are through.
    trigger = {"processingTime": "0 seconds"} if metrics_from_archive else None
    layer = start_speed_layer(topic_stream(spark, root), TableFolder(spark, root).users(), store, f"{work}/archive",
                              f"{work}/checkpoints", trigger=trigger, metrics_from_archive=metrics_from_archive)
    if metrics_from_archive:
        layer.finish()
    else:
        await_all(layer.queries())
    store.create(METRICS_TABLE, METRIC)
    return store, work


def speed_layer_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole speed layer, reading the topic once; returns the long ``bytes`` table it wrote."""
    store, _ = _run_speed_layer(spark, root, "speed_layer_job", metrics_from_archive=True)
    return store.read(METRICS_TABLE)


def speed_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return serving.speed_hourly(stream_metrics_table(spark, root))


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Hourly antenna totals of the batch layer against the speed layer's rolled-up windows."""
    from ..operators.totals import hourly_totals
    t = TableFolder(spark, root)
    batch = hourly_totals(t.traffic(), t.users(), "antenna_id")
    speed = stream_bytes_by_antenna(spark, root)
    return serving.reconcile(batch, speed)
