"""Alerts for devices over their hourly quota, raised by the message that goes over it.

Spark keeps the running total of every device and hour as state, so alerts come once, also across
restarts, and however the stream is cut into micro-batches. Late messages count whenever they come,
so the state of an hour is never dropped. The devices of an hour are kept in a fixed number of shares,
as handing a state to Python and back costs far more than adding up what a device sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.messages import parse_traffic
from ..functions.timecols import hour_start
from ..operators.enrich import enrich

ORDER = ["arrival", "partition", "offset"]
ALERT = ["id", "hour", "email", "quota", "usage", "alerted_at"]
# Shares that the devices of an hour are dealt to. Running streams keep their state by it.
SHARES = 128


def _first_breaches(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """For each device of an hour's share, the message that first lifts its total over the quota, if this micro-batch has it."""
    # The total of a device is None once it was alerted.
    totals = dict(zip(*state.get)) if state.exists else {}
    rows = sorted(row for part in parts for row in zip(*(part[c].tolist() for c in [*ORDER, "id", "bytes", "quota", "email"])))
    alerts = []
    for arrival, _, _, device, size, quota, email in rows:
        total = totals.get(device, 0)
        if total is None:
            continue
        totals[device] = total + size
        if total + size > quota:
            alerts.append((device, key[0], email, quota, total + size, arrival))
            totals[device] = None
    state.update((list(totals), list(totals.values())))
    if alerts:
        yield pd.DataFrame(alerts, columns=ALERT)


def quota_alerts(records: DataFrame, users: DataFrame) -> DataFrame:
    """``id, hour, email, quota, usage, alerted_at`` for topic records streamed in order of arrival.

    A task holds what one share of the devices sent within an hour and one micro-batch, as a few numbers for each message.
    """
    traffic = parse_traffic(records.withColumnRenamed("timestamp", "arrival"), keep=ORDER)
    # Times as numbers, since pandas cannot hold very distant ones. Users without a quota are never over it.
    rows = enrich(traffic, users, keep=tuple(ORDER)).dropna(subset=["timestamp", "bytes", "quota"]).select(
        "id", F.unix_micros(hour_start("timestamp")).alias("hour"), "email", "quota", "bytes",
        F.unix_micros("arrival").alias("arrival"), "partition", "offset")
    shares = rows.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(SHARES)))
    alerts = shares.groupBy("hour", "share").applyInPandasWithState(
        _first_breaches, "id string, hour long, email string, quota long, usage long, alerted_at long",
        "ids array<string>, totals array<long>", "append", GroupStateTimeout.NoTimeout)
    return alerts.select("id", F.timestamp_micros("hour").alias("hour"), "email", "quota", "usage",
                         F.timestamp_micros("alerted_at").alias("alerted_at"))
