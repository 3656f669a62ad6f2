"""A folder of named Parquet tables (``<root>/<name>.parquet``).

This is how the data lake hands over its inputs: the raw topic records
(``device_messages``), the parsed archive (``usage_archive``), the user table
and its operator changes, and the antenna telemetry lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import use_utc

DEVICE_MESSAGES = "device_messages"
USAGE_ARCHIVE = "usage_archive"
USER_METADATA = "user_metadata"
USER_UPDATES = "user_updates"
TELEMETRY_LINES = "telemetry_lines"
ANTENNA_POSITIONS = "antenna_positions"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_files(root: str, name: str) -> str:
    """Pattern that finds one table, for streams: they take a single file only by a pattern, and a folder either way."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table. Timestamps are normalised to TIMESTAMP (with local time zone)."""
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    cols = [F.col(f.name).cast("timestamp").alias(f.name) if f.dataType.typeName() == "timestamp_ntz"
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


class TableFolder:
    """Accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def device_messages(self) -> DataFrame:
        return self.read(DEVICE_MESSAGES)

    def usage_archive(self) -> DataFrame:
        return self.read(USAGE_ARCHIVE)

    def traffic(self) -> DataFrame:
        """The five traffic columns of the archive."""
        return self.usage_archive().select("timestamp", "id", "antenna_id", "bytes", "app")

    def users(self) -> DataFrame:
        return self.read(USER_METADATA)

    def user_updates(self) -> DataFrame:
        return self.read(USER_UPDATES)

    def telemetry_lines(self) -> DataFrame:
        return self.read(TELEMETRY_LINES)

    def antenna_positions(self) -> DataFrame:
        return self.read(ANTENNA_POSITIONS)
