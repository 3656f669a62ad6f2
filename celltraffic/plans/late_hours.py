"""Correct published hourly totals after messages arrived late.

The hourly table is compared with the totals over all messages known by now. Hours in which a total
is new or different are published again; other hours are left as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.messages import VALID_FROM, VALID_UNTIL
from ..operators.totals import hourly_metrics
from .batch_layer import LONG_TABLE

# What the last run corrected.
CORRECTIONS_TABLE = "bytes_hourly_corrections"


def within_valid_times(traffic: DataFrame) -> DataFrame:
    """Traffic rows whose event time is possible."""
    return traffic.where((F.col("timestamp") >= F.lit(VALID_FROM).cast("timestamp"))
                         & (F.col("timestamp") < F.lit(VALID_UNTIL).cast("timestamp")))


def republish_late_hours(store, traffic: DataFrame, users: DataFrame) -> DataFrame:
    """Publish hours again whose totals changed; returns the changed totals with their old values.

    A second run with the same traffic finds no change and publishes no hour.
    """
    totals = hourly_metrics(within_valid_times(traffic), users)
    none = F.lit(None).cast("long")
    now = totals.select("timestamp", "id", "type", none.alias("old_value"), "value", F.lit(False).alias("known"))
    before = store.read(LONG_TABLE).select("timestamp", "id", "type", F.col("value").alias("old_value"), none.alias("value"),
                                           F.lit(True).alias("known"))
    both = now.unionByName(before).groupBy("timestamp", "id", "type").agg(
        F.max("old_value").alias("old_value"), F.max("value").alias("value"), F.max("known").alias("known"))
    changed = both.where(~F.col("known") | ~F.col("old_value").eqNullSafe(F.col("value"))).drop("known")
    store.overwrite(changed, CORRECTIONS_TABLE)
    corrections = store.read(CORRECTIONS_TABLE)
    hours = corrections.select("timestamp").distinct()
    store.replace_hours(totals.join(hours, "timestamp", "left_semi"), LONG_TABLE, "timestamp")
    return corrections
