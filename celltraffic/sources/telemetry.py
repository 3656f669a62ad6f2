"""Antenna telemetry feed files (JSON lines with ``---`` block separators).

Each feed file is small (a few hundred lines per delivery), so a file is read
as one text record and split into numbered lines; files are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_telemetry_files(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, line_no, line) for every line of every feed file under ``path``.

    Line numbers start at 1; a trailing newline does not make an extra line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("source_file"), F.col("value"))
    body = F.regexp_replace("value", r"\r?\n$", "")
    lines = files.select("source_file", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"))
    return lines.select("source_file", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
