"""Result tables: the relational store the serving layer reads.

Two interchangeable stores share one interface:

* :class:`JdbcTableStore` - tables in a relational database. Appends are plain
  ``df.write.jdbc``; replacing an hour (or a micro-batch's windows) writes the
  new rows to a staging table with Spark and then swaps them in with one
  DELETE + INSERT transaction, so readers never see the hour half-written.
* :class:`ParquetTableStore` - tables as Parquet folders under a root, for
  lakes without a database. Rows belong to slices (an hour, or a micro-batch).
  Replacing a slice writes a new version of it and then names that version in
  the table's commit list, so readers switch from old to new in one step.

Replacement is what makes reruns idempotent: rerunning an hour, or a
micro-batch replayed after a restart, replaces its rows instead of adding
them a second time, also where the new run has no rows.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.jdbc import JdbcTarget

SLICE = "_slice"
VERSION = "_version"
COMMIT_SCHEMA = f"{SLICE} string, {VERSION} string"


def _hour_slice(time_col: str):
    return F.concat(F.lit("h"), F.date_format(F.col(time_col), "yyyyMMddHH"))


def _slice_of(hour: datetime) -> str:
    return f"h{hour:%Y%m%d%H}"


class ParquetTableStore:
    """Named tables as versioned slices in Parquet folders under ``root``.

    Replaced versions stay on disk, unread; a storage lifecycle rule may expire them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{SLICE}=empty")
        return p.getFileSystem(conf).exists(p)

    def create(self, name: str, schema: StructType, partition_by: tuple[str, ...] = ()) -> None:
        """Create an empty table if absent; existing rows are left alone."""
        if not self.exists(name):
            # An empty slice holding one schema-only file makes the empty table readable.
            self._commit(name, self._slices(["empty"]).withColumn(VERSION, F.lit("v0")))
            columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in partition_by]
            folders = "".join(f"/{c}=__HIVE_DEFAULT_PARTITION__" for c in partition_by)
            self.spark.range(0, 0, 1, 1).select(*columns).write.mode("ignore").parquet(
                f"{self.path(name)}/{SLICE}=empty/{VERSION}=v0{folders}")

    def _slices(self, slices: list[str]) -> DataFrame:
        names = F.array(*[F.lit(s) for s in slices]).cast("array<string>")
        return self.spark.range(0, 1, 1, 1).select(F.explode(names).alias(SLICE))

    def _commits(self, name: str) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path(name)}/_commits")

    def _commit(self, name: str, versions: DataFrame) -> None:
        """Make versions current. They become visible together, as one file."""
        versions.coalesce(1).write.mode("append").parquet(f"{self.path(name)}/_commits")

    def read(self, name: str) -> DataFrame:
        """The newest committed version of every slice."""
        # The commit list is taken before the files are listed, so every version it names is found.
        current = self._commits(name).groupBy(SLICE).agg(F.max(VERSION).alias(VERSION))
        rows = self.spark.read.parquet(self.path(name))
        return rows.join(current, [SLICE, VERSION], "left_semi").drop(SLICE, VERSION)

    def _publish(self, df: DataFrame, name: str, slices: list[str], balance: bool = False,
                 whole_table: bool = False, partition_by: tuple[str, ...] = (), also: DataFrame | None = None) -> None:
        """Write ``df`` as a new version of its slices and switch to it.

        ``slices`` are replaced even if ``df`` has no rows for them; so are those that ``also``
        lists, and with ``whole_table`` every slice that the table has. ``balance`` groups
        rows by slice, splitting large slices over several tasks. ``partition_by`` adds folders
        below a slice.
        """
        self.create(name, df.drop(SLICE).schema, partition_by)
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        out = df.hint("rebalance", SLICE, *partition_by) if balance or partition_by else df
        written = Observation()
        if balance:
            out = out.observe(written, F.collect_set(SLICE).alias("slices"))
        (out.withColumn(VERSION, F.lit(version)).write.mode("append")
         .partitionBy(SLICE, VERSION, *partition_by).parquet(self.path(name)))
        replaced = self._slices([*slices, *written.get["slices"]] if balance else slices)
        if also is not None:
            replaced = replaced.union(also.select(SLICE).distinct())
        if whole_table:
            replaced = replaced.union(self._commits(name).select(SLICE).distinct())
        self._commit(name, replaced.withColumn(VERSION, F.lit(version)))

    def append(self, df: DataFrame, name: str) -> None:
        """Plain append: writing the same rows twice keeps both copies."""
        tag = f"a{uuid.uuid4().hex}"
        self._publish(df.withColumn(SLICE, F.lit(tag)), name, [tag])

    def replace_hours(self, df: DataFrame, name: str, time_col: str, hours: list[datetime] | None = None) -> None:
        """Replace the hours present in ``df`` (by ``time_col``), and all of ``hours``, with its rows."""
        self._publish(df.withColumn(SLICE, _hour_slice(time_col)), name, [_slice_of(h) for h in hours or []],
                      balance=True)

    def replace_run(self, df: DataFrame, name: str, time_col: str, hour: datetime) -> None:
        """Replace all that the run for ``hour`` published, whatever times its rows have."""
        self._publish(df.withColumn(SLICE, F.lit(_slice_of(hour))), name, [_slice_of(hour)])

    def replace_all_hours(self, df: DataFrame, name: str, time_col: str) -> None:
        """Replace the whole table with rows kept by hour, so that single hours can be replaced later."""
        self._publish(df.withColumn(SLICE, _hour_slice(time_col)), name, [], balance=True, whole_table=True)

    def replace_batch(self, df: DataFrame, name: str, batch_id: int, time_col: str | None = None) -> None:
        """Write one micro-batch's rows; a replay of the same batch of the same query replaces them.

        Each task writes its share of the batch directly (one slice, no shuffle).
        """
        query = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
        tag = f"b{query}-{batch_id:012d}"
        self._publish(df.withColumn(SLICE, F.lit(tag)), name, [tag])

    def overwrite(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        """Replace the whole table, if wanted in folders of the columns ``partition_by``."""
        self._publish(df.withColumn(SLICE, F.lit("all")), name, ["all"], whole_table=True, partition_by=partition_by)

    def replace_files(self, df: DataFrame, name: str, file_col: str, files: DataFrame,
                      partition_by: tuple[str, ...] = ()) -> None:
        """Replace what input files left in the table: all of ``files``, also those without rows in ``df``."""
        tag = F.concat(F.lit("f"), F.md5(F.coalesce(F.col(file_col), F.lit(""))))
        self._publish(df.withColumn(SLICE, tag), name, [], partition_by=partition_by, also=files.select(tag.alias(SLICE)))


class JdbcTableStore:
    """Named tables in a relational database reached over JDBC."""

    def __init__(self, spark: SparkSession, target: JdbcTarget):
        self.spark = spark
        self.target = target

    def create(self, name: str, schema: StructType, partition_by: tuple[str, ...] = ()) -> None:
        """CREATE the table from a Spark schema where absent (``mode=ignore``); rows are kept."""
        self.spark.createDataFrame([], schema).write.jdbc(self.target.url, name, mode="ignore",
                                                          properties=self.target.properties())

    def read(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(self.target.url, name, properties=self.target.properties())

    def append(self, df: DataFrame, name: str) -> None:
        df.write.jdbc(self.target.url, name, mode="append", properties=self.target.properties())

    def _stage(self, df: DataFrame, name: str) -> str:
        """Write ``df`` to a new table beside ``name``; the table itself is not touched."""
        stage = f"{name}_stage_{uuid.uuid4().hex[:10]}"
        df.write.jdbc(self.target.url, stage, mode="overwrite", properties=self.target.properties())
        return stage

    def _exchange(self, df: DataFrame, name: str, stage: str, deletes: list[str], others: tuple[str, ...] = ()) -> None:
        """Delete the old rows and insert the staged ones in one transaction, then drop the staging tables."""
        cols = ", ".join(quote(c) for c in df.columns)
        self._transaction([*deletes, f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {stage}"],
                          cleanup=[f"DROP TABLE {t}" for t in (stage, *others)])

    def _swap_in(self, df: DataFrame, name: str, time_col: str, hours: list[datetime] | None = None) -> None:
        stage = self._stage(df, name)
        self._exchange(df, name, stage, [replace_statement(name, stage, time_col),
                                         *[clear_statement(name, time_col, h) for h in hours or []]])

    def replace_hours(self, df: DataFrame, name: str, time_col: str, hours: list[datetime] | None = None) -> None:
        self._swap_in(df, name, time_col, hours)

    def replace_run(self, df: DataFrame, name: str, time_col: str, hour: datetime) -> None:
        """Replace the rows at ``hour``.

        The tables do not record which run wrote a row, so rows at other hours are
        left out here; a run by event time publishes them.
        """
        self._swap_in(df.where(F.col(time_col) == F.lit(hour)), name, time_col, [hour])

    def replace_all_hours(self, df: DataFrame, name: str, time_col: str) -> None:
        self.overwrite(df, name)

    def replace_batch(self, df: DataFrame, name: str, batch_id: int, time_col: str | None = None) -> None:
        """Windows are emitted once each, so a replayed batch carries exactly the windows to replace."""
        if time_col is None:
            raise ValueError("a JDBC batch replace needs the window time column")
        self._swap_in(df, name, time_col)

    def overwrite(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        """Replace all rows. ``df`` may be computed from the table itself: it is staged whole before any row goes.

        A database needs no folders, so ``partition_by`` changes nothing here.
        """
        self.create(name, df.schema)
        stage = self._stage(df, name)
        self._exchange(df, name, stage, [f"DELETE FROM {name}"])

    def replace_files(self, df: DataFrame, name: str, file_col: str, files: DataFrame,
                      partition_by: tuple[str, ...] = ()) -> None:
        """Replace what input files left in the table: all of ``files``, also those without rows in ``df``."""
        self.create(name, df.schema)
        stage, listed = self._stage(df, name), self._stage(files.select(file_col).distinct(), f"{name}_files")
        col = quote(file_col)
        self._exchange(df, name, stage, [f"DELETE FROM {name} WHERE {col} IN (SELECT {col} FROM {t})" for t in (stage, listed)], (listed,))

    def _transaction(self, statements: list[str], cleanup: list[str]) -> None:
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.target.properties().items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.target.url, props)
        try:
            conn.setAutoCommit(False)
            st = conn.createStatement()
            for sql in statements:
                st.executeUpdate(sql)
            conn.commit()
            for sql in cleanup:
                st.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()


def quote(identifier: str) -> str:
    """A column name quoted as standard SQL (some column names here, like timestamp, are keywords)."""
    return '"' + identifier.replace('"', '""') + '"'


def replace_statement(table: str, stage: str, time_col: str) -> str:
    """DELETE of the rows a staged slice replaces: every row at one of its times.

    Hourly tables are keyed by hour start, and a streaming micro-batch emits
    each window once, so the staged times name exactly the rows to replace.
    """
    col = quote(time_col)
    return f"DELETE FROM {table} WHERE {col} IN (SELECT DISTINCT {col} FROM {stage})"


def clear_statement(table: str, time_col: str, hour: datetime) -> str:
    """DELETE of the rows at one hour start (UTC), needed where the new run has none."""
    return f"DELETE FROM {table} WHERE {quote(time_col)} = TIMESTAMP WITH TIME ZONE '{hour:%Y-%m-%d %H:%M:%S}+00:00'"
