"""The telemetry job: archive the antenna feed by hour, then publish readings, errors and status shares.

Rows are kept by feed file. Processing a file again replaces its own rows in the archive and the
quarantine, so tables do not depend on how often files come or on how they are grouped into runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import with_time_partitions
from ..operators import telemetry
from ..schemas import PARTITION_COLUMNS
from ..sources.tables import TableFolder
from .traffic_reports import new_store

ARCHIVE_TABLE = "telemetry_archive"
QUARANTINE_TABLE = "telemetry_quarantine"
READINGS_TABLE = "antenna_readings_hourly"
ERRORS_TABLE = "antenna_errors_hourly"
STATUS_TABLE = "antenna_status_hourly"


def run_telemetry_job(store, lines: DataFrame) -> None:
    """Process feed lines into the store's tables. Lines without any usable field go to quarantine."""
    parsed = telemetry.parse_telemetry(lines).persist()
    files = lines.select("source_file").distinct()
    useless = F.coalesce(F.col("timestamp").cast("string"), "id", "metric", F.col("value").cast("string")).isNull()
    try:
        store.replace_files(with_time_partitions(parsed.where(~useless)), ARCHIVE_TABLE, "source_file", files,
                            tuple(PARTITION_COLUMNS))
        store.replace_files(parsed.where(useless).select("source_file", "line_no"), QUARANTINE_TABLE, "source_file", files)
    finally:
        parsed.unpersist()
    archive = store.read(ARCHIVE_TABLE)
    store.overwrite(telemetry.hourly_readings(archive), READINGS_TABLE)
    store.overwrite(telemetry.error_report(archive), ERRORS_TABLE)
    store.overwrite(telemetry.status_percentage(archive), STATUS_TABLE)


def antenna_telemetry_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly readings per antenna and metric, after the whole feed was processed."""
    store = new_store(spark, "antenna_telemetry_job")
    run_telemetry_job(store, TableFolder(spark, root).telemetry_lines())
    return store.read(READINGS_TABLE)
