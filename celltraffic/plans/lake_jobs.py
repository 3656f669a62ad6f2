"""Maintenance of the Parquet lake: compacting the archive into the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import ARCHIVE
from ..session import new_work_dir
from ..sinks.lake import compact_archive
from ..sources.tables import TableFolder


def archive_compaction(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """Compact every archive row into a history folder (few files per hour) and read it back.

    The source archive is only read. Running the compaction again replaces the
    same hour partitions with the same rows.
    """
    history_root = history_root or new_work_dir(spark, "history")
    archive = TableFolder(spark, root).usage_archive()
    compact_archive(archive, history_root)
    return spark.read.schema(ARCHIVE).parquet(history_root)
