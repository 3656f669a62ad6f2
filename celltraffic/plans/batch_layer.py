"""The batch layer: recompute hourly results from the archive and publish them.

For a set of hours (one hour per scheduled run, or every hour for a backfill):

1. read only those hours' archive partitions,
2. enrich and total once, for all keys together,
3. publish hourly totals per antenna, device, app and e-mail, the long
   ``bytes_hourly`` table, and quota breaches by device and by e-mail,
4. copy the raw rows of those hours to the history.

Every table write *replaces* what the run's hours held, even where it has no
new rows, so rerunning an hour (or a whole backfill) leaves the tables as after
one run and other hours untouched.
A backfill is one Spark job over all hours rather than a loop of hourly jobs.

Run it with ``python -m celltraffic.plans.batch_layer --help``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import HOUR_SECONDS
from ..operators.enrich import enriched_cells
from ..operators.quota import emails_over_quota_from
from ..operators.totals import HOURLY_TYPES, METRIC_KEYS, TIME_COLUMN, USER_TOTAL, unpivot_metrics
from ..schemas import PARTITION_COLUMNS, TRAFFIC_COLUMNS
from ..sinks.lake import write_history
from ..sinks.tables import JdbcTableStore, ParquetTableStore
from ..sources.archive import hour_filter, read_archive, utc_hour
from ..sources.jdbc import JdbcTarget, read_users

# Result tables of the batch layer.
LONG_TABLE = "bytes_hourly"
TOTAL_TABLES = {"antenna_id": "antenna_bytes_hourly", "id": "user_bytes_hourly",
                "app": "app_bytes_hourly", "email": "email_bytes_hourly"}
OVER_QUOTA_BY_ID = "users_over_quota"
OVER_QUOTA_BY_EMAIL = "user_quota_limit"


def partition_rows(archive: DataFrame, hours: list[datetime] | None) -> DataFrame:
    """Archive rows filed under the given UTC hours, or under any hour (partition filters only)."""
    if hours is None:
        return archive.dropna(subset=PARTITION_COLUMNS)
    return archive.where(reduce(or_, [hour_filter(h) for h in hours]))


def event_rows(archive: DataFrame, hours: list[datetime] | None) -> DataFrame:
    """Archive rows whose event time lies in the given UTC hours, wherever they are filed."""
    if hours is None:
        return archive
    return archive.where(reduce(or_, [(F.col("timestamp") >= F.lit(h)) & (F.col("timestamp") < F.lit(h + timedelta(hours=1)))
                                      for h in hours]))


def batch_outputs(archive_rows: DataFrame, users: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Result tables for the given archive rows, and the totals they are all taken from.

    Traffic is aggregated once, for all keys together; the totals of devices keep their user's e-mail and quota.
    """
    cells = enriched_cells(archive_rows.select(*TRAFFIC_COLUMNS), users, HOUR_SECONDS, ("antenna_id", "app"))
    all_totals = (unpivot_metrics(cells, (*HOURLY_TYPES, USER_TOTAL)).groupBy("type", "metric_id", "bucket")
                  .agg(F.sum("sum_bytes").alias("sum_bytes"), F.any_value("email").alias("email"), F.any_value("quota").alias("quota"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
    outputs = {TOTAL_TABLES[key]: all_totals.where(F.col("type") == kind).select(
                   F.col("metric_id").alias(key), "sum_bytes", F.col("bucket").alias(TIME_COLUMN[key]))
               for kind, key in METRIC_KEYS.items()}
    outputs[LONG_TABLE] = all_totals.where(F.col("type").isin(*HOURLY_TYPES)).select(
        F.col("bucket").alias("timestamp"), F.col("metric_id").alias("id"), F.col("sum_bytes").alias("value"), "type")
    breaches = all_totals.where((F.col("type") == USER_TOTAL) & (F.col("sum_bytes") > F.col("quota"))).select(
        F.col("metric_id").alias("id"), "sum_bytes", "quota", F.col("bucket").alias("date"), "email")
    outputs[OVER_QUOTA_BY_ID] = breaches.drop("email")
    outputs[OVER_QUOTA_BY_EMAIL] = emails_over_quota_from(breaches)
    return outputs, all_totals


TIME_OF = {LONG_TABLE: "timestamp", TOTAL_TABLES["antenna_id"]: "data", TOTAL_TABLES["id"]: "date",
           TOTAL_TABLES["app"]: "date", TOTAL_TABLES["email"]: "date", OVER_QUOTA_BY_ID: "date",
           OVER_QUOTA_BY_EMAIL: "timestamp"}


def run_batch_layer(spark: SparkSession, archive_root: str, users: DataFrame, store, history_root: str,
                    hours: list[datetime | str] | None = None, by_event_time: bool = False) -> None:
    """Recompute and publish the given hours, or the whole archive when ``hours`` is None.

    The scheduled run of an hour reads that hour's partition alone and publishes
    every row in it, at the row's own hour. With ``by_event_time``, and for the
    whole archive, an hour's results come from all rows whose event time lies in
    it; this finds misfiled rows, but has to look at every partition. Hours with
    misfiled rows should be rerun the way they were first published.
    """
    archive = read_archive(spark, archive_root)
    chosen = None if hours is None else sorted({utc_hour(h) for h in hours})
    if chosen is None or by_event_time:
        def publish(df: DataFrame, table: str) -> None:
            if chosen is None:
                store.replace_all_hours(df, table, TIME_OF[table])
            else:
                store.replace_hours(df, table, TIME_OF[table], chosen)
        publish_outputs(event_rows(archive, chosen), users, publish)
    else:
        for hour in chosen:
            publish_outputs(partition_rows(archive, [hour]), users,
                            lambda df, table, hour=hour: store.replace_run(df, table, TIME_OF[table], hour))
    if chosen is None or chosen:
        write_history(partition_rows(archive, chosen), history_root)


def publish_outputs(archive_rows: DataFrame, users: DataFrame, publish: Callable[[DataFrame, str], None]) -> None:
    """Compute the result tables of some archive rows and hand each to ``publish``, all at the same time.

    The tables are small and independent, so one alone would leave most of a cluster idle while it is committed.
    """
    outputs, shared = batch_outputs(archive_rows, users)
    try:
        shared.count()
        with ThreadPoolExecutor(len(outputs)) as writers:
            list(writers.map(publish, outputs.values(), outputs))
    finally:
        shared.unpersist()


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(description="Batch layer: recompute hourly results from the archive")
    p.add_argument("--hour", action="append",
                   help="hour to process, ISO-8601 with offset (repeatable); omit for every hour")
    p.add_argument("--by-event-time", action="store_true",
                   help="take the hours' rows from every partition, by event time (reruns after a backfill)")
    p.add_argument("--archive", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--results-root", help="Parquet root for result tables instead of JDBC")
    p.add_argument("--users-parquet", help="Parquet user table instead of JDBC")
    p.add_argument("--users-table", default="user_metadata")
    p.add_argument("--jdbc-url-env", default="CELLTRAFFIC_JDBC_URL")
    p.add_argument("--jdbc-user-env", default="CELLTRAFFIC_JDBC_USER")
    p.add_argument("--jdbc-password-env", default="CELLTRAFFIC_JDBC_PASSWORD")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    from ..session import build_session
    spark = build_session("celltraffic-batch-layer")
    target = None
    if not (args.results_root and args.users_parquet):
        target = JdbcTarget.from_env(args.jdbc_url_env, args.jdbc_user_env, args.jdbc_password_env)
    users = spark.read.parquet(args.users_parquet) if args.users_parquet else read_users(spark, target, args.users_table)
    store = ParquetTableStore(spark, args.results_root) if args.results_root else JdbcTableStore(spark, target)
    run_batch_layer(spark, args.archive, users, store, args.history, args.hour,
                    args.by_event_time)


if __name__ == "__main__":
    main()
