"""The device topic, read as a batch or a stream.

In production the topic is Kafka; :func:`read_kafka` declares the source with
``failOnDataLoss=false`` so that offsets lost to retention do not stop the
job. The same record schema can be replayed from Parquet files holding topic
records (:func:`read_topic_files`), which is how recorded traffic is re-fed.
A new query starts at the latest offsets and a restarted one at its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TOPIC_COLUMNS, TOPIC_RECORD
from ..session import use_utc


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> dict[str, str]:
    """Options of the Kafka source for one topic."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        # Splits large offset ranges over more tasks without a shuffle.
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, stream: bool = True,
               **kwargs) -> DataFrame:
    """The topic's records (needs the spark-sql-kafka connector on the classpath)."""
    use_utc(spark)
    opts = kafka_options(bootstrap_servers, topic, **kwargs)
    reader = spark.readStream if stream else spark.read
    if not stream:
        opts.pop("maxOffsetsPerTrigger", None)
        opts["startingOffsets"] = "earliest"
    return reader.format("kafka").options(**opts).load().select(*TOPIC_COLUMNS)


def read_topic_files(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     stream: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Topic records stored as Parquet files, with the declared record schema.

    As a stream, files are taken oldest first; ``files_per_batch`` bounds a
    micro-batch. Records are returned unchanged.
    """
    use_utc(spark)
    if stream:
        reader = spark.readStream.schema(TOPIC_RECORD).option("pathGlobFilter", file_glob)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        df = reader.parquet(folder)
    else:
        df = spark.read.schema(TOPIC_RECORD).option("pathGlobFilter", file_glob).parquet(folder)
    return df.select(*TOPIC_COLUMNS)
