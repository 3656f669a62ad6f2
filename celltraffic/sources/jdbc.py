"""Relational tables over JDBC.

Credentials come from configuration (arguments or the environment variables
named by the caller) and are never logged. Reads can be range-partitioned on a
numeric column so that a large user table is fetched by many tasks.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTarget:
    """Where and how to reach the relational store. ``repr`` hides the password."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    extra: dict = field(default_factory=dict)

    @classmethod
    def from_env(cls, url_var: str, user_var: str, password_var: str, driver: str | None = None):
        return cls(os.environ[url_var], os.environ.get(user_var), os.environ.get(password_var), driver)

    def properties(self) -> dict[str, str]:
        props = dict(self.extra)
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver:
            props["driver"] = self.driver
        return props


def read_jdbc_table(spark: SparkSession, target: JdbcTarget, table: str,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """The whole table, schema discovered from the database.

    Not cached: a streaming query that joins it re-queries the database in each
    micro-batch, so edits to the table apply without a restart.
    """
    props = {**target.properties(), "fetchsize": str(fetch_size)}
    if partition_column:
        return spark.read.jdbc(target.url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(target.url, table, properties=props)


def read_users(spark: SparkSession, target: JdbcTarget, table: str = "user_metadata", **kwargs) -> DataFrame:
    """The user table (id, name, email, quota) as stored: no filtering or de-duplication."""
    return read_jdbc_table(spark, target, table, **kwargs).select("id", "name", "email", "quota")
