"""Declared schemas: the topic record, traffic events, the archive, users,
user changes, telemetry lines and the long metric shape."""

from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# The fixed record schema of a topic reader (Kafka source layout).
TOPIC_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

TOPIC_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value"]

# One usage event as decoded from a message.
TRAFFIC = StructType([
    StructField("timestamp", TimestampType()),
    StructField("id", StringType()),
    StructField("antenna_id", StringType()),
    StructField("bytes", LongType()),
    StructField("app", StringType()),
])
TRAFFIC_COLUMNS = TRAFFIC.fieldNames()

PARTITION_COLUMNS = ["year", "month", "day", "hour"]

# Traffic plus its hour partition, as stored in the archive and the history.
ARCHIVE = StructType(TRAFFIC.fields + [StructField(c, IntegerType()) for c in PARTITION_COLUMNS])
ARCHIVE_COLUMNS = ARCHIVE.fieldNames()

USERS = StructType([
    StructField("id", StringType()),
    StructField("name", StringType()),
    StructField("email", StringType()),
    StructField("quota", LongType()),
])
USER_COLUMNS = USERS.fieldNames()

USER_UPDATES = StructType(USERS.fields + [StructField("changed_at", TimestampType())])

USER_HISTORY = StructType(USERS.fields + [
    StructField("valid_from", TimestampType()),
    StructField("valid_to", TimestampType()),
    StructField("is_current", BooleanType()),
])

TELEMETRY_LINE = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

# The long metric shape shared by the speed (bytes) and batch (bytes_hourly) tables.
METRIC = StructType([
    StructField("timestamp", TimestampType()),
    StructField("id", StringType()),
    StructField("value", LongType()),
    StructField("type", StringType()),
])
METRIC_COLUMNS = METRIC.fieldNames()

# Per-metric result tables: key column, time column name.
ANTENNA_TOTAL = StructType([StructField("antenna_id", StringType()), StructField("sum_bytes", LongType()),
                            StructField("data", TimestampType())])
USER_TOTAL = StructType([StructField("id", StringType()), StructField("sum_bytes", LongType()),
                         StructField("date", TimestampType())])
APP_TOTAL = StructType([StructField("app", StringType()), StructField("sum_bytes", LongType()),
                        StructField("date", TimestampType())])
EMAIL_TOTAL = StructType([StructField("email", StringType()), StructField("sum_bytes", LongType()),
                          StructField("date", TimestampType())])
USER_OVER_QUOTA = StructType([StructField("id", StringType()), StructField("sum_bytes", LongType()),
                              StructField("quota", LongType()), StructField("date", TimestampType())])
EMAIL_OVER_QUOTA = StructType([StructField("email", StringType()), StructField("usage", LongType()),
                               StructField("quota", LongType()), StructField("timestamp", TimestampType())])
