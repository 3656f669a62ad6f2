"""The user table: which rows are usable, data-quality checks, loads and merges.

The relational user table has no key or NOT NULL constraint. One rule decides
which rows every enriched report uses: non-null ids, exact repeats collapsed,
and ids whose copies disagree left out (they match nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import USER_COLUMNS


def _version():
    return F.struct("name", "email", "quota")


def usable_users(users: DataFrame) -> DataFrame:
    """One row per id whose rows all agree; conflicting ids and null ids are dropped.

    One partial aggregate keyed by id: the id has a single version exactly when
    the smallest and largest (name, email, quota) are equal, nulls included.
    """
    per_id = (users.where(F.col("id").isNotNull())
              .groupBy("id")
              .agg(F.min(_version()).alias("lo"), F.max(_version()).alias("hi")))
    return (per_id.where(F.col("lo").eqNullSafe(F.col("hi")))
            .select("id", "lo.name", "lo.email", "lo.quota"))


def user_versions(users: DataFrame) -> DataFrame:
    """Per non-null id: rows and distinct (name, email, quota) versions, nulls equal."""
    return (users.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(_version()).alias("versions")))


def duplicate_user_ids(users: DataFrame) -> DataFrame:
    """Ids present more than once, with how many distinct versions the copies carry."""
    return user_versions(users).where(F.col("rows") >= 2).select("id", "rows", "versions")


def validate_users(users: DataFrame) -> DataFrame:
    """Rows that cannot be used, each with the first failing reason.

    Reasons in order: missing_id, conflicting_id, missing_quota, missing_email.
    Exact repeats alone are not a failure.
    """
    conflicting = user_versions(users).where(F.col("versions") >= 2).select(
        "id", F.lit(True).alias("_conflict"))
    checked = users.join(conflicting, "id", "left")
    reason = (F.when(F.col("id").isNull(), "missing_id")
              .when(F.col("_conflict"), "conflicting_id")
              .when(F.col("quota").isNull(), "missing_quota")
              .when(F.col("email").isNull(), "missing_email"))
    return checked.select(*USER_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def split_user_load(existing: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows to append and rejected rows (with ``reason``) for a bulk user load.

    Incoming rows with null id are rejected (missing_id); exact repeats collapse;
    an id with two or more distinct versions is rejected whole (conflicting_id);
    ids already in ``existing`` are skipped. The load is idempotent: once
    appended, the same input adds nothing.
    """
    rows = incoming.select(*USER_COLUMNS)
    missing = rows.where(F.col("id").isNull()).withColumn("reason", F.lit("missing_id"))
    versions = rows.where(F.col("id").isNotNull()).distinct()
    # Versions per id as a (map-side combined) count joined back, not a window:
    # an id with very many rows is then never gathered into one task.
    counts = versions.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    versions = versions.join(counts, "id")
    conflicting = versions.where(F.col("_n") >= 2).drop("_n").withColumn("reason", F.lit("conflicting_id"))
    single = versions.where(F.col("_n") == 1).drop("_n")
    known = existing.where(F.col("id").isNotNull()).select("id").distinct()
    to_add = single.join(known, "id", "left_anti").select(*USER_COLUMNS)
    return to_add, missing.unionByName(conflicting)


def load_users(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """The user table after a bulk load: existing rows unchanged plus the new ids."""
    to_add, _ = split_user_load(existing, incoming)
    return existing.select(*USER_COLUMNS).unionByName(to_add)


def split_user_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Winning change per id, and rejected changes with a reason.

    Changes need a non-null id and changed_at (missing_id, missing_changed_at).
    Per id the latest changed_at wins; several distinct rows at that latest
    time reject the id's changes (conflicting_latest).
    """
    c = changes.select(*USER_COLUMNS, "changed_at")
    missing = (c.where(F.col("id").isNull() | F.col("changed_at").isNull())
               .withColumn("reason", F.when(F.col("id").isNull(), "missing_id")
                           .otherwise("missing_changed_at")))
    valid = c.where(F.col("id").isNotNull() & F.col("changed_at").isNotNull()).distinct()
    last = valid.groupBy("id").agg(F.max("changed_at").alias("_last"))
    latest = valid.join(last, "id").where(F.col("changed_at") == F.col("_last")).drop("_last")
    at_last = latest.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    latest = latest.join(at_last, "id")
    winners = latest.where(F.col("_n") == 1).drop("_n")
    conflicting = latest.where(F.col("_n") >= 2).drop("_n").withColumn("reason", F.lit("conflicting_latest"))
    return winners, missing.unionByName(conflicting)


def merge_user_updates(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert: each id with a winning change ends as that one row; others keep their base rows."""
    winners, _ = split_user_changes(changes)
    kept = base.select(*USER_COLUMNS).distinct().join(winners.select("id"), "id", "left_anti")
    return kept.select(*USER_COLUMNS).unionByName(winners.select(*USER_COLUMNS))


def user_history(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Slowly changing (type 2) history of every user row.

    Base versions (usable rows) are valid since always (valid_from null);
    each change, after dropping exact repeats and (id, changed_at) pairs with
    conflicting rows, is a version valid from its changed_at. valid_to is the
    next version's valid_from; the last version is current.
    """
    base_versions = usable_users(base).withColumn("valid_from", F.lit(None).cast("timestamp"))
    distinct_changes = (changes.where(F.col("id").isNotNull() & F.col("changed_at").isNotNull())
                        .select(*USER_COLUMNS, F.col("changed_at").alias("valid_from")).distinct())
    single = (distinct_changes.groupBy("id", "valid_from").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") == 1).drop("_n"))
    ch = distinct_changes.join(single, ["id", "valid_from"])
    versions = base_versions.unionByName(ch)
    w = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    return (versions.withColumn("valid_to", F.lead("valid_from").over(w))
            .withColumn("is_current", F.lead(F.lit(1)).over(w).isNull())
            .select(*USER_COLUMNS, "valid_from", "valid_to", "is_current"))
