"""Running a streaming query over what is available now, with a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_to_files(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                   partition_by: list[str] | None = None, trigger: dict | None = None,
                   fmt: str = "parquet") -> StreamingQuery:
    """Exactly-once file sink (its ``_spark_metadata`` log drops replayed files)."""
    writer = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def start_foreach_batch(df: DataFrame, handler, checkpoint: str, output_mode: str = "append",
                        trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Hand every micro-batch to ``handler``; ``partitions`` replaces the session's shuffle partitions for this query."""
    writer = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
              .outputMode(output_mode).trigger(**(trigger or {"availableNow": True})))
    if partitions is None:
        return writer.start()
    # A query takes a copy of the session's settings when it starts.
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a file sink through its commit log, with the stream's schema."""
    return spark.read.schema(schema).parquet(path)
