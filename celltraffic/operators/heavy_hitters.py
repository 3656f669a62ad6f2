"""Devices that carry a large share of an hour's traffic, without totals for every device.

Devices are hashed into cells, and bytes are summed by hour and cell. A device can only reach the share if
its cell does, and at most ``1 / share`` cells of an hour can. Only devices in those cells are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import hour_start

CELLS = 4096


def heavy_hitters(traffic: DataFrame, share: float = 0.01, cells: int = CELLS) -> DataFrame:
    """(hour, id, bytes_estimate) of devices carrying ``share`` or more of the hour's bytes.

    Rows without time, device or bytes and rows with negative bytes are left out.
    """
    rows = (traffic.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull() & (F.col("bytes") >= 0))
            .select(hour_start("timestamp").alias("hour"), "id", F.col("bytes").cast("double").alias("bytes"),
                    F.pmod(F.xxhash64("id"), F.lit(cells)).alias("cell")))
    sums = rows.groupBy("hour", "cell").agg(F.sum("bytes").alias("cell_bytes"))
    totals = sums.groupBy("hour").agg(F.sum("cell_bytes").alias("total"))
    # Multiplying by the inverse share keeps a device with exactly that share in.
    heavy = sums.join(totals, "hour").where(F.col("cell_bytes") * (1 / share) >= F.col("total"))
    return (rows.join(heavy.select("hour", "cell", "total"), ["hour", "cell"])
            .groupBy("hour", "id", "total").agg(F.sum("bytes").alias("bytes_estimate"))
            .where(F.col("bytes_estimate") * (1 / share) >= F.col("total")).select("hour", "id", "bytes_estimate"))
