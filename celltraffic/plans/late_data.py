"""What the one-minute watermark does to late messages, window by window.

The topic is replayed as a stream (one file per micro-batch, in arrival
order) through the speed layer's five-minute antenna totals. Each window is
emitted once, when the watermark passes its end; rows that arrive after that
are dropped. The same records are also totalled in batch, without a
watermark. Comparing the two shows, per antenna and window, how many rows and
bytes the stream dropped as late, and which windows were never emitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.messages import parse_traffic
from ..operators.enrich import enrich
from ..session import new_work_dir, stored, use_utc
from ..sources.topic import read_topic_files
from ..streaming.quarantine import with_time_fault
from ..streaming.runner import await_all, read_sink, start_to_files
from ..streaming.windows import WATERMARK, WINDOW, with_watermark

WINDOW_SECONDS = 300
DELAY_SECONDS = 60

def timed_traffic(messages: DataFrame) -> DataFrame:
    """Decoded traffic with ``time_fault``: why a row's time must not reach a watermark, or null."""
    traffic = parse_traffic(messages.withColumnRenamed("timestamp", "arrival"), keep=["arrival"])
    return with_time_fault(traffic, "arrival")


def window_counts(df: DataFrame, *keys: str, **also: Column) -> DataFrame:
    """Bytes and rows per antenna, five-minute window and ``keys``, with the aggregates ``also``."""
    return (df.groupBy("antenna_id", F.window("timestamp", WINDOW), *keys)
            .agg(F.sum("bytes").alias("sum_bytes"), F.count(F.lit(1)).alias("records"), *[c.alias(n) for n, c in also.items()])
            .select("antenna_id", F.col("window.start").alias("window_start"), "sum_bytes", "records", *keys, *also))


def usable(traffic: DataFrame, users: DataFrame) -> DataFrame:
    """Enriched rows whose time may reach a watermark."""
    return enrich(traffic.where("time_fault IS NULL"), users)


def late_data_report(spark: SparkSession, topic_path: str, users: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Per antenna and five-minute window: rows and bytes emitted by the stream vs. all rows.

    ``status`` is complete (nothing dropped), partial (late rows dropped after
    the window was emitted), dropped (every row came after the window closed)
    open (the final watermark has not passed the window's end), or quarantined (its rows have an
    impossible time and are kept from the stream).
    """
    use_utc(spark)
    work = new_work_dir(spark, "late_data")
    records = read_topic_files(spark, topic_path, stream=True, files_per_batch=files_per_batch)
    stream = usable(timed_traffic(records), users)
    emitted_df = window_counts(with_watermark(stream, WATERMARK))
    await_all([start_to_files(emitted_df, f"{work}/emitted", f"{work}/checkpoint")])
    emitted = read_sink(spark, f"{work}/emitted", emitted_df.schema)

    # One pass over the topic: all that follows needs no more than these counts.
    arrived = enrich(timed_traffic(read_topic_files(spark, topic_path)).where(F.col("timestamp").isNotNull()), users, keep=("time_fault",))
    counts = stored(window_counts(arrived.withColumn("usable", F.col("time_fault").isNull()), "usable", latest=F.max(F.unix_micros("timestamp"))), "window-counts")
    latest = counts.where("usable").agg(F.max("latest").alias("t")).first()["t"]
    final_watermark = F.lit((latest if latest is not None else 0) - DELAY_SECONDS * 1_000_000)
    all_rows = counts.where("usable")
    e = emitted.select(F.col("antenna_id").alias("e_antenna"), F.col("window_start").alias("e_start"),
                       F.col("sum_bytes").alias("emitted_bytes"), F.col("records").alias("emitted_records"))
    joined = all_rows.join(e, all_rows.antenna_id.eqNullSafe(e.e_antenna) & (all_rows.window_start == e.e_start),
                           "left")
    closed = (F.unix_micros("window_start") + WINDOW_SECONDS * 1_000_000) <= final_watermark
    status = (F.when(F.col("emitted_records").isNull() & ~closed, "open")
              .when(F.col("emitted_records").isNull(), "dropped")
              .when(F.col("emitted_records") == F.col("records"), "complete")
              .otherwise("partial"))
    report = (joined.select("antenna_id", "window_start", F.col("records").alias("all_records"),
                    F.col("sum_bytes").alias("all_bytes"),
                    F.coalesce("emitted_records", F.lit(0)).alias("emitted_records"), "emitted_bytes",
                    (F.col("records") - F.coalesce("emitted_records", F.lit(0))).alias("late_records"),
                    status.alias("status")))
    quarantined = counts.where("NOT usable").select(
        "antenna_id", "window_start", F.col("records").alias("all_records"), F.col("sum_bytes").alias("all_bytes"),
        F.lit(0).alias("emitted_records"), F.lit(None).cast("long").alias("emitted_bytes"), F.lit(0).alias("late_records"),
        F.lit("quarantined").alias("status"))
    return report.unionByName(quarantined)
