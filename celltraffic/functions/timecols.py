"""Event-time buckets and calendar fields, computed in UTC.

Buckets are aligned to the epoch and labelled by their start, like Spark's
tumbling ``window``. They are plain arithmetic on microseconds, so they stay
inside whole-stage code generation and need no Expand operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
FIVE_MINUTES = 300


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts`` (null stays null)."""
    micros = F.unix_micros(_col(ts))
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def hour_start(ts: str | Column) -> Column:
    return bucket_start(ts, HOUR_SECONDS)


def day_of(ts: str | Column) -> Column:
    """UTC calendar day (the session runs in UTC, see ``session.use_utc``)."""
    return F.to_date(_col(ts))


def partition_columns(ts: str | Column) -> list[Column]:
    """Integer year, month, day of month and hour of ``ts`` in UTC."""
    t = _col(ts)
    return [F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month"),
            F.dayofmonth(t).cast("int").alias("day"), F.hour(t).cast("int").alias("hour")]


def with_time_partitions(df, ts: str = "timestamp"):
    """Add year, month, day and hour of the event time; a null time gives four nulls."""
    return df.select("*", *partition_columns(ts))
