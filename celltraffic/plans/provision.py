"""Provisioning the relational store and bulk-loading users.

``provision`` creates the user table and every result table of both layers
from their Spark schemas where they are missing, leaving existing tables and
rows alone, so it can run before every deployment. ``load_users_into`` appends
only new, unambiguous user ids and keeps the rejected input rows, with their
reason, in a quarantine table; loading the same input twice adds nothing.
``merge_changes_into`` applies changes entered by operators in the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import schemas
from ..operators.users import merge_user_updates, split_user_changes, split_user_load
from .batch_layer import LONG_TABLE, OVER_QUOTA_BY_EMAIL, OVER_QUOTA_BY_ID, TOTAL_TABLES
from .speed_layer import METRICS_TABLE, PER_METRIC_TABLES

USERS_TABLE = "user_metadata"
USER_REJECTS_TABLE = "user_metadata_rejects"
CHANGE_REJECTS_TABLE = "user_updates_rejects"

# Every table of the serving store and its schema.
TABLE_SCHEMAS = {
    USERS_TABLE: schemas.USERS,
    USER_REJECTS_TABLE: StructType(schemas.USERS.fields + [StructField("reason", StringType())]),
    METRICS_TABLE: schemas.METRIC,
    PER_METRIC_TABLES["antenna_total_bytes"]: schemas.ANTENNA_TOTAL,
    PER_METRIC_TABLES["user_total_bytes"]: schemas.USER_TOTAL,
    PER_METRIC_TABLES["app_total_bytes"]: schemas.APP_TOTAL,
    LONG_TABLE: schemas.METRIC,
    TOTAL_TABLES["antenna_id"]: schemas.ANTENNA_TOTAL,
    TOTAL_TABLES["id"]: schemas.USER_TOTAL,
    TOTAL_TABLES["app"]: schemas.APP_TOTAL,
    TOTAL_TABLES["email"]: schemas.EMAIL_TOTAL,
    OVER_QUOTA_BY_ID: schemas.USER_OVER_QUOTA,
    OVER_QUOTA_BY_EMAIL: schemas.EMAIL_OVER_QUOTA,
}


# The user table and the result tables that dashboards read, under the names they use.
DASHBOARD_TABLES = {
    USERS_TABLE: schemas.USERS,
    "streamingBytesPorAntena": schemas.ANTENNA_TOTAL,
    "streamingBytesPorUsuario": schemas.USER_TOTAL,
    "streamingBytesPorAplicacion": schemas.APP_TOTAL,
    "batchBytesPorAntena": schemas.ANTENNA_TOTAL,
    "batchBytesPorUsuario": schemas.USER_TOTAL,
    "batchBytesPorAplicacion": schemas.APP_TOTAL,
    "batchUsersOverLimit": schemas.USER_OVER_QUOTA,
}


def provision(store, tables: dict[str, StructType] = TABLE_SCHEMAS) -> list[str]:
    """Create every missing table; returns the table names."""
    for name, schema in tables.items():
        store.create(name, schema)
    return list(tables)


def table_columns(store, names: list[str]) -> DataFrame:
    """The columns of each table as it is in the store, in order, with the table's number of rows."""
    def one(name: str) -> DataFrame:
        rows = store.read(name)
        columns = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                                     F.lit(f.dataType.simpleString().upper()).alias("type"))
                            for i, f in enumerate(rows.schema.fields, 1)))
        return (rows.agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("table_name"), F.inline(columns), "row_count"))
    return reduce(DataFrame.unionByName, map(one, names))


def _quarantine(store, rejected: DataFrame, table: str) -> None:
    """Add refused rows to a table of rejects, which keeps those of earlier runs; repeating a run adds nothing."""
    store.create(table, rejected.schema)
    store.append(rejected.exceptAll(store.read(table).select(*rejected.columns)), table)


def merge_changes_into(store, changes: DataFrame) -> None:
    """Apply operators' changes to the store's user table; refused changes go to its table of rejects."""
    _quarantine(store, split_user_changes(changes)[1], CHANGE_REJECTS_TABLE)
    store.overwrite(merge_user_updates(store.read(USERS_TABLE), changes), USERS_TABLE)


def load_users_into(store, incoming: DataFrame) -> tuple[int, int]:
    """Append new user ids to the store's user table; quarantine rejected rows.

    Returns (rows added, rows rejected), counted from the written tables' inputs.
    """
    store.create(USERS_TABLE, schemas.USERS)
    to_add, rejected = split_user_load(store.read(USERS_TABLE), incoming)
    to_add = to_add.cache()
    rejected = rejected.withColumn("reason", F.col("reason").cast("string")).cache()
    try:
        added, refused = to_add.count(), rejected.count()
        store.append(to_add, USERS_TABLE)
        _quarantine(store, rejected, USER_REJECTS_TABLE)
    finally:
        to_add.unpersist()
        rejected.unpersist()
    return added, refused
