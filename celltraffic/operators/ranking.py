"""Exact top-k per group that stays distributed when a group is huge.

Ranking all members of a large group with one window sorts the whole group in
one task. Here each group is first split into ``buckets`` slices by a hash of
the member key; every slice keeps its own top k, and only those candidates
(at most k per slice) are ranked per group. The global top k is always among
the slice winners, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
          member_col: str | None = None, buckets: int = 64, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k (no gaps) within each group by ``order``; ties must be broken by ``order``."""
    if member_col:
        slice_col = F.pmod(F.xxhash64(member_col), F.lit(buckets))
        local = Window.partitionBy(*group_cols, slice_col).orderBy(*order)
        df = df.withColumn("_local_rank", F.row_number().over(local)).where(F.col("_local_rank") <= k) \
            .drop("_local_rank")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .where(F.col(rank_name) <= k))
