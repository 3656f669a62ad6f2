"""Joining traffic to users.

The join is an inner equi-join on the device id against the usable users
(see ``users.usable_users``), so each traffic row matches at most one user.

At scale the traffic side is huge and the user side is small but unbounded
(one row per subscriber). No broadcast is forced: AQE turns the shuffle join
into a broadcast join only once the user side has been measured below
``spark.sql.adaptive.autoBroadcastJoinThreshold``. Otherwise a very heavy
device would land in one task, so traffic rows carry a salt and every user row
is repeated once per salt. Reports that only need totals use
:func:`enriched_cells`, which aggregates traffic before the join so that the
join input is one row per device, hour, antenna and app instead of one per
event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import bucket_start
from ..schemas import TRAFFIC_COLUMNS
from .users import usable_users

ENRICHED_COLUMNS = TRAFFIC_COLUMNS + ["name", "email", "quota"]

# Tasks that the rows of one device can spread over in the join.
SALTS = 16


def enrich(traffic: DataFrame, users: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Traffic rows of known devices with their user's name, e-mail and quota (batch or stream).

    ``keep`` names further columns of ``traffic`` to carry along.
    """
    salted_users = usable_users(users).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.hash("timestamp", "antenna_id", "bytes", "app"), F.lit(SALTS))
    return (traffic.withColumn("_salt", salt).join(salted_users, ["id", "_salt"], "inner")
            .select(*ENRICHED_COLUMNS, *keep))


def enriched_cells(traffic: DataFrame, users: DataFrame, bucket_seconds: int,
                   keys: tuple[str, ...] = ("antenna_id", "app")) -> DataFrame:
    """Enriched traffic pre-aggregated to (id, bucket, keys...) cells.

    Columns: id, ``bucket`` (start of the epoch-aligned bucket), the keys,
    ``sum_bytes`` (null when all bytes are null), ``records``, and the user's
    name, email, quota. Rows with null time drop. Summing ``sum_bytes`` of the
    cells over any coarser grouping equals summing the enriched events, because
    each device matches at most one user.
    """
    cells = (traffic.where(F.col("timestamp").isNotNull() & F.col("id").isNotNull())
             .groupBy("id", bucket_start("timestamp", bucket_seconds).alias("bucket"), *keys)
             .agg(F.sum("bytes").alias("sum_bytes"), F.count(F.lit(1)).alias("records")))
    return cells.join(usable_users(users), "id", "inner")
