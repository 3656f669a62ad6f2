"""Hourly totals kept current by signed changes, without recomputing history.

New traffic adds to the totals. When operators edit a user, that device's earlier traffic leaves the totals it was
counted in and enters the new ones, so only traffic of changed users is read again. Each run's changes are stored
under its name before they are published: a run that is repeated, or was stopped half-way, adds nothing twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import hour_start
from ..operators.totals import HOURLY_TYPES, unpivot_metrics
from ..operators.users import merge_user_updates, usable_users
from ..schemas import METRIC
from .batch_layer import LONG_TABLE
from .provision import USERS_TABLE

CHANGES_TABLE = "bytes_hourly_changes"


def _changes(traffic: DataFrame, members: DataFrame, run: str) -> DataFrame:
    """What traffic adds to (or, with ``sign`` -1, takes from) each total, given ``members(id, email, sign)``."""
    cells = (traffic.where("timestamp IS NOT NULL").groupBy("id", hour_start("timestamp").alias("bucket"), "antenna_id", "app")
             .agg(F.count(F.lit(1)).alias("records"), F.count("bytes").alias("valued"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")))
    # Without its number of rows a total of 0 could not be told from one that nothing stands behind any more.
    sums = [F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("records", "valued", "bytes")]
    totals = unpivot_metrics(cells.join(members, "id"), HOURLY_TYPES).groupBy("bucket", "metric_id", "type").agg(*sums)
    return totals.select(F.lit(run).alias("run"), F.col("bucket").alias("timestamp"), F.col("metric_id").alias("id"), "type", "records", "valued", "bytes")


def _store_once(store, run: str, changes: DataFrame) -> None:
    store.create(CHANGES_TABLE, changes.schema)
    if store.read(CHANGES_TABLE).where(F.col("run") == run).isEmpty():
        # One row without a time stands for the run itself, as it may have changed nothing.
        mark = changes.sparkSession.range(1).select(F.lit(run).alias("run"))
        store.append(changes.unionByName(mark, allowMissingColumns=True), CHANGES_TABLE)


def _publish(store, run: str) -> None:
    """Write the hours that a run changed anew, from the changes of all runs."""
    changes = store.read(CHANGES_TABLE).where("timestamp IS NOT NULL")
    touched = changes.where(F.col("run") == run).select("timestamp").distinct()
    hours = [datetime.fromisoformat(r.hour) for r in touched.select(F.date_format("timestamp", "yyyy-MM-dd'T'HH:00:00").alias("hour")).collect()]
    totals = (changes.join(touched, "timestamp", "left_semi").groupBy("timestamp", "id", "type")
              .agg(*[F.sum(c).alias(c) for c in ("records", "valued", "bytes")]).where("records > 0"))
    store.create(LONG_TABLE, METRIC)
    store.replace_hours(totals.select("timestamp", "id", F.when(F.col("valued") > 0, F.col("bytes")).alias("value"), "type"),
                        LONG_TABLE, "timestamp", hours)


def add_traffic(store, run: str, traffic: DataFrame) -> None:
    """Count new archive rows in the hourly table, for users as they are now."""
    members = usable_users(store.read(USERS_TABLE)).select("id", "email", F.lit(1).alias("sign"))
    _store_once(store, run, _changes(traffic, members, run))
    _publish(store, run)


def change_users(store, run: str, edits: DataFrame, traffic: DataFrame) -> None:
    """Apply operators' edits to the user table and carry ``traffic``, all that was counted so far, along."""
    before = store.read(USERS_TABLE)
    after = merge_user_updates(before, edits)
    sides = [usable_users(users).select("id", "email", F.lit(sign).alias("sign")) for users, sign in ((before, -1), (after, 1))]
    # Users that stay as they are cancel out.
    members = sides[0].unionByName(sides[1]).groupBy("id", "email").agg(F.sum("sign").alias("sign")).where("sign <> 0")
    moved = traffic.join(members.select("id").distinct(), "id", "left_semi")
    _store_once(store, run, _changes(moved, members, run))
    store.overwrite(after, USERS_TABLE)
    _publish(store, run)
