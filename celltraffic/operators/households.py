"""Devices that belong together because their users share an e-mail, directly or by way of other devices."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import hour_start
from ..session import stored


def device_emails(*tables: DataFrame) -> DataFrame:
    """Every ``id`` of the user tables with each of its e-mails in one spelling; ``email`` is null where there is none."""
    email = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    found = [t.where("id IS NOT NULL").select("id", F.when(email != "", email).alias("email")) for t in tables]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows.distinct()


def households(emails: DataFrame) -> DataFrame:
    """``id, household`` for every device: the least id that shared e-mails lead to.

    Each device takes the least household known at any of its e-mails, and then that household's own. The second step
    doubles the distance covered, so long chains take few rounds. Minima are taken before rows are shuffled, and the
    joins have one row on one side for each key, so an address of thousands is no group that a task has to hold.
    """
    links = stored(emails.where("email IS NOT NULL"), "emails")
    known = stored(emails.select("id", F.col("id").alias("household")).distinct(), "households")
    while True:
        at_email = links.join(known, "id").groupBy("email").agg(F.min("household").alias("household"))
        least = links.join(at_email, "email").groupBy("id").agg(F.min("household").alias("least"))
        moved = known.join(least, "id", "left").select("id", F.col("household").alias("before"), F.coalesce("least", "household").alias("least"))
        heads = moved.select(F.col("id").alias("least"), F.col("least").alias("household"))
        found = stored(moved.join(heads, "least").select("id", "before", "household"), "households")
        known = found.select("id", "household")
        if found.where("before <> household").isEmpty():
            return known


def household_usage(traffic: DataFrame, members: DataFrame) -> DataFrame:
    """``household, date, sum_bytes, devices`` per household and hour with traffic; unknown devices are left out."""
    usage = (traffic.where("timestamp IS NOT NULL").groupBy("id", hour_start("timestamp").alias("date"))
             .agg(F.sum("bytes").alias("sum_bytes")))
    return (usage.join(members, "id").groupBy("household", "date")
            .agg(F.sum("sum_bytes").alias("sum_bytes"), F.count("id").alias("devices")))
