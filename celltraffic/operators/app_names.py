"""One name for the different spellings of an application.

Case, accents, spaces and punctuation make no difference. A rare name that is one typing error away from a much more
frequent one is taken for it. Such pairs are found through shared keys, a name with one character left out, so names
are never compared all with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import HOUR_SECONDS
from ..session import stored
from .enrich import enriched_cells

ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
PLAIN = "AAAAAACEEEEIIIINOOOOOUUUUY"
# Short names differ by one letter too easily to be the same application.
MIN_LENGTH = 5
# How many times more frequent the right spelling is than an error.
ERROR_RATIO = 20


def folded(name: Column) -> Column:
    """A name in plain upper-case letters and digits; unchanged if it has none."""
    bare = F.regexp_replace(F.translate(F.upper(name), ACCENTED, PLAIN), r"[^\p{L}\p{N}]", "")
    return F.when(bare == "", name).otherwise(bare)


def canonical_names(names: DataFrame) -> DataFrame:
    """``app, canonical`` for each spelling in ``names(app, records)``: the most frequent spelling of the same application."""
    spellings = names.where("app IS NOT NULL").groupBy("app").agg(F.sum("records").alias("records")).withColumn("folded", folded(F.col("app")))
    apps = spellings.groupBy("folded").agg(F.sum("records").alias("records"), F.max_by("app", F.struct("records", "app")).alias("canonical"))
    apps = stored(apps, "app-names")
    shortened = F.transform(F.sequence(F.lit(1), F.length("folded")), lambda i: F.concat(
        F.substring("folded", F.lit(1), i - 1), F.substring("folded", i + 1, F.length("folded"))))
    keys = apps.where(F.length("folded") >= MIN_LENGTH).withColumn("key", F.explode(F.array_distinct(F.concat(F.array("folded"), shortened))))
    rare, common = keys.alias("rare"), keys.alias("common")
    errors = (rare.join(common, "key").where((F.col("rare.records") * ERROR_RATIO <= F.col("common.records"))
                                             & (F.levenshtein("rare.folded", "common.folded") == 1))
              .groupBy("rare.folded").agg(F.max(F.struct("common.records", "common.folded", "common.canonical")).alias("right")))
    errors = stored(errors, "app-name-errors")
    # An error of an error is too far from any name to be told.
    errors = errors.join(errors.select(F.col("folded").alias("wrong")), F.col("right.folded") == F.col("wrong"), "left_anti")
    return (spellings.join(apps.select("folded", "canonical"), "folded").join(errors, "folded", "left")
            .select("app", F.coalesce("right.canonical", "canonical").alias("canonical")))


def canonical_app_totals(traffic: DataFrame, users: DataFrame) -> DataFrame:
    """``app, sum_bytes, date, spellings``: hourly bytes of known devices per application, and how many spellings came in.

    Traffic without an application stays a group of its own.
    """
    cells = (enriched_cells(traffic, users, HOUR_SECONDS, ("app",)).groupBy("app", "bucket")
             .agg(F.sum("sum_bytes").alias("sum_bytes"), F.sum("records").alias("records")))
    cells = stored(cells, "app-hours")
    return (cells.join(canonical_names(cells), "app", "left").groupBy(F.col("canonical").alias("app"), F.col("bucket").alias("date"))
            .agg(F.sum("sum_bytes").alias("sum_bytes"), F.count_distinct("app").alias("spellings"))
            .select("app", "sum_bytes", "date", "spellings"))
