"""Batch reports over the archive and the user table.

Each function takes a session and the folder holding the tables (see
``sources.tables``) and returns the report as a DataFrame; nothing is
collected. Enriched reports use the usable-user rule of
``operators.users.usable_users``. Jobs that maintain a table write it to a store
in the shared work folder and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from ..functions import messages
from ..functions.timecols import with_time_partitions
from ..operators import app_names
from ..operators import enrich as enrich_ops
from ..operators import households as household_ops
from ..operators import quality, quota, totals
from ..operators import users as user_ops
from ..session import new_work_dir
from ..sinks.tables import ParquetTableStore
from ..sources.tables import TableFolder
from . import provision
from .batch_layer import LONG_TABLE


def new_store(spark: SparkSession, name: str) -> ParquetTableStore:
    """An empty table store in the shared work folder."""
    return ParquetTableStore(spark, new_work_dir(spark, name))


def published(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """``df`` written as ``table`` of a new store, and read back."""
    store = new_store(spark, table)
    store.overwrite(df, table)
    return store.read(table)


def enrich_traffic(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return enrich_ops.enrich(t.traffic(), t.users())


def hourly_bytes_by_antenna(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return totals.hourly_totals(t.traffic(), t.users(), "antenna_id")


def hourly_bytes_by_user(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return totals.hourly_totals(t.traffic(), t.users(), "id")


def hourly_bytes_by_app(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return totals.hourly_totals(t.traffic(), t.users(), "app")


def hourly_bytes_by_email(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return totals.hourly_totals(t.traffic(), t.users(), "email")


def hourly_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """The long hourly table (antenna, e-mail and app totals)."""
    t = TableFolder(spark, root)
    return published(spark, totals.hourly_metrics(t.traffic(), t.users()), LONG_TABLE)


def metric_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly antenna totals in the long metric shape."""
    t = TableFolder(spark, root)
    by_antenna = totals.hourly_totals(t.traffic(), t.users(), "antenna_id")
    return totals.metric_rows(by_antenna, "antenna_id", totals.ANTENNA_TOTAL)


def backfill_stream_windows_from_archive(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return totals.five_minute_metrics(t.traffic(), t.users())


def hourly_bytes_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return totals.hourly_rollup(t.traffic(), t.users())


def app_share_by_antenna_hour(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return totals.app_share_by_antenna_hour(t.traffic(), t.users())


def daily_bytes_by_email(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return totals.daily_bytes_by_email(t.traffic(), t.users())


def household_usage(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bytes per household, where devices belong together through shared e-mails."""
    t = TableFolder(spark, root)
    members = household_ops.households(household_ops.device_emails(t.users(), t.user_updates()))
    return household_ops.household_usage(t.traffic(), members)


def canonical_app_totals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bytes per application, with the different spellings of its name added up."""
    t = TableFolder(spark, root)
    return app_names.canonical_app_totals(t.traffic(), t.users())


def users_over_quota(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quota.users_over_quota(t.traffic(), t.users())


def emails_over_quota(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quota.emails_over_quota(t.traffic(), t.users())


def quota_usage_percent(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quota.quota_usage_percent(t.traffic(), t.users())


def quota_breach_streaks(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quota.breach_streaks(quota.users_over_quota(t.traffic(), t.users()))


def daily_breach_summary_by_email(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quota.daily_breach_summary(t.traffic(), t.users())


def point_in_time_quota_breaches(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quota.point_in_time_breaches(t.traffic(), t.users(), t.user_updates())


def usage_anomaly_hours(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quota.usage_anomalies(t.traffic(), t.users())


def read_users(spark: SparkSession, root: str) -> DataFrame:
    """The user table as stored (the relational read is ``sources.jdbc.read_users``)."""
    return TableFolder(spark, root).users().select("id", "name", "email", "quota")


def validate_users(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of user rows that cannot be used, with reasons."""
    return published(spark, user_ops.validate_users(TableFolder(spark, root).users()), provision.USER_REJECTS_TABLE)


def duplicate_user_ids(spark: SparkSession, root: str) -> DataFrame:
    return user_ops.duplicate_user_ids(TableFolder(spark, root).users())


def load_users(spark: SparkSession, root: str) -> DataFrame:
    """The user table after new ids were loaded; refused rows are in the store's table of rejects."""
    t, store = TableFolder(spark, root), new_store(spark, "load_users")
    store.overwrite(t.users(), provision.USERS_TABLE)
    provision.load_users_into(store, t.user_updates())
    return store.read(provision.USERS_TABLE)


def merge_user_updates(spark: SparkSession, root: str) -> DataFrame:
    """The user table after operators' changes; refused changes are in the store's table of rejects."""
    t, store = TableFolder(spark, root), new_store(spark, "merge_user_updates")
    store.overwrite(t.users(), provision.USERS_TABLE)
    provision.merge_changes_into(store, t.user_updates())
    return store.read(provision.USERS_TABLE)


def user_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """The history table of user rows, rewritten as a whole."""
    t = TableFolder(spark, root)
    return published(spark, user_ops.user_history(t.users(), t.user_updates()), "user_history")


def parse_traffic(spark: SparkSession, root: str) -> DataFrame:
    return messages.parse_traffic(TableFolder(spark, root).device_messages())


def time_partitions(spark: SparkSession, root: str) -> DataFrame:
    return with_time_partitions(parse_traffic(spark, root))


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.encode_traffic(TableFolder(spark, root).traffic())


def reject_messages(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of topic records that fail validation, with the first failing reason."""
    return published(spark, quality.rejected_records(TableFolder(spark, root).device_messages()), "message_rejects")
