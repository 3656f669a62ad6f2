"""Rebuild the traffic archive from the topic: each message once, known device faults repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.messages import with_decoded
from ..schemas import ARCHIVE, PARTITION_COLUMNS
from ..sinks.lake import archive_rows
from ..sources.tables import TableFolder
from .traffic_reports import new_store

ARCHIVE_TABLE = "traffic_archive"
QUARANTINE_TABLE = "traffic_archive_rejects"


def rebuild_archive(store, messages: DataFrame) -> None:
    """Replace the store's archive by the accepted messages, and its quarantine by the others with a reason.

    Messages are told apart by a checksum of their bytes, so bodies do not have to be shuffled. Only the
    bodies of rejected ones are kept.
    """
    checked = with_decoded(messages.select("value"), repair=True)
    once = checked.select(F.sha2("value", 256).alias("message"), "decoded", "reason",
                          F.when(F.col("reason").isNotNull(), F.col("value")).alias("raw")).dropDuplicates(["message"]).persist()
    try:
        store.overwrite(archive_rows(once.where("reason IS NULL").select("decoded.*")), ARCHIVE_TABLE, tuple(PARTITION_COLUMNS))
        store.overwrite(once.where("reason IS NOT NULL").select("raw", "reason"), QUARANTINE_TABLE)
    finally:
        once.unpersist()


def archive_rebuild_job(spark: SparkSession, root: str) -> DataFrame:
    """The archive rebuilt from all retained topic records."""
    store = new_store(spark, "archive_rebuild_job")
    rebuild_archive(store, TableFolder(spark, root).device_messages())
    return store.read(ARCHIVE_TABLE).select(*(F.col(f.name).cast(f.dataType) for f in ARCHIVE.fields))
