"""Intermediate tables in the shared work folder, and small helpers that several text operators need."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage in a way that survives lost executors, and gives later joins the
    table's true size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Two columns, ``doc_id`` and ``text`` (null texts become empty), whatever else the table holds."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with equal ``key`` from batches that are sorted by it; holds one run at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = batch.column(key).to_pylist()
        start = 0
        for i, value in enumerate(values):
            if value != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, value
        if len(values) > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


class Scratch:
    """Intermediate tables that are deleted when the block ends, for data that must not stay on disk.

    What is returned from the block has to be stored by other means before it ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self._made = spark, []

    def __enter__(self) -> Scratch:
        return self

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        """As the function ``saved``."""
        path = new_work_dir(self.spark, name)
        self._made.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_) -> None:
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for made in self._made:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(conf).delete(path, True)
