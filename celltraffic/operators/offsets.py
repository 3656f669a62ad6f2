"""Topic offsets that are missing between the records at hand.

The topic reader goes on silently when records have expired or were lost, so their absence shows only in the
offsets. A topic has few partitions, so none may be sorted in one task: records are compared within slices of
the offset range, and then only the first and last record of each slice with those of the slices beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFSETS_PER_SLICE = 1_000_000


def offset_gaps(records: DataFrame, offsets_per_slice: int = OFFSETS_PER_SLICE) -> DataFrame:
    """Every unbroken range of lost offsets between two records of a topic partition.

    Returns ``topic, partition, first_missing, last_missing, missing, last_before, first_after``; the last two are the
    arrival times of the records beside the gap. Repeated records count once.
    """
    partition = ["topic", "partition"]
    record = F.struct("offset", F.col("timestamp").alias("arrival"))
    sliced = records.select(*partition, record.alias("record"), F.expr(f"offset div {offsets_per_slice}").alias("slice"))

    within = Window.partitionBy(*partition, "slice").orderBy("record")
    inside = sliced.select(*partition, F.col("record").alias("before"), F.lead("record").over(within).alias("after"))

    edges = sliced.groupBy(*partition, "slice").agg(F.min("record").alias("first"), F.max("record").alias("before"))
    across = Window.partitionBy(*partition).orderBy("slice")
    between = edges.select(*partition, "before", F.lead("first").over(across).alias("after"))

    gaps = inside.unionByName(between).where(F.col("after.offset") > F.col("before.offset") + 1)
    return gaps.select(*partition, (F.col("before.offset") + 1).alias("first_missing"), (F.col("after.offset") - 1).alias("last_missing"),
                       (F.col("after.offset") - F.col("before.offset") - 1).alias("missing"),
                       F.col("before.arrival").alias("last_before"), F.col("after.arrival").alias("first_after"))
