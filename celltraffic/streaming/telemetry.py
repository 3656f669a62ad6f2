"""Live antenna state from the telemetry feed.

The state per (antenna, metric) is the reading with the latest timestamp, ties
to the greatest (source_file, line_no). That is a ``max`` over a struct, which
Spark keeps incrementally in the state store: the result does not depend on
how lines are split into micro-batches. The number of keys is bounded by
antennas x metrics, so the complete state table is re-published each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.telemetry import complete_readings, parse_telemetry


def antenna_state(lines: DataFrame) -> DataFrame:
    """Streaming aggregate of the latest reading per antenna and metric."""
    newest = F.max(F.struct("timestamp", "source_file", "line_no", "value"))
    return (complete_readings(parse_telemetry(lines)).groupBy("id", "metric").agg(newest.alias("n"))
            .select("id", "metric", F.col("n.value").alias("value"), F.col("n.timestamp").alias("timestamp")))


def state_publisher(store, table: str):
    """foreachBatch handler replacing the state table with the query's complete state."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.overwrite(batch, table)
    return publish
