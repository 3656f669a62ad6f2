"""Antennas that report themselves as working but carry nothing.

Reports and traffic are two streams. A report waits in the join's state for traffic of its antenna; if both streams
have moved past its time without any, the outer join gives it up unanswered, once, and that is the alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.messages import VALID_FROM, VALID_UNTIL
from ..operators.telemetry import parse_telemetry
from .windows import WATERMARK

STATUS_OK = 0
PATIENCE = "10 minutes"


def silence_alerts(telemetry_lines: DataFrame, traffic: DataFrame, patience: str = PATIENCE, delay: str = WATERMARK) -> DataFrame:
    """``id, reported_at`` of each "ok" report without traffic of its antenna in the time that follows.

    Takes the telemetry lines and the decoded traffic as streams. Repeated reports are one. Traffic counts once a
    second, which keeps the state small on busy antennas. Impossible times must not reach a watermark and are left out.
    """
    def timed(df: DataFrame, name: str) -> DataFrame:
        valid = (F.col("timestamp") >= F.lit(VALID_FROM).cast("timestamp")) & (F.col("timestamp") < F.lit(VALID_UNTIL).cast("timestamp"))
        return df.where(valid).withColumnRenamed("timestamp", name).withWatermark(name, delay)

    ok = parse_telemetry(telemetry_lines).where((F.col("metric") == "status") & (F.col("value") == STATUS_OK) & F.col("id").isNotNull())
    reports = timed(ok.select("id", "timestamp"), "reported_at").dropDuplicates(["id", "reported_at"])
    carried = traffic.where("antenna_id IS NOT NULL").select("antenna_id", F.date_trunc("second", "timestamp").alias("timestamp"))
    carried = timed(carried, "carried_at").dropDuplicates(["antenna_id", "carried_at"])
    answers = F.expr(f"id = antenna_id AND carried_at >= reported_at AND carried_at < reported_at + INTERVAL {patience}")
    return reports.join(carried, answers, "leftOuter").where("antenna_id IS NULL").select("id", "reported_at")
