"""Physical plans: JVM-side expressions, pushed-down filters, one shuffle where one is enough."""

from __future__ import annotations

import pytest
from celltraffic.operators.totals import hourly_metrics
from celltraffic.plans import activity_reports, stream_reports, traffic_reports
from celltraffic.sources.tables import TableFolder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def hourly_totals(spark, root):
    tables = TableFolder(spark, root)
    return hourly_metrics(tables.traffic(), tables.users())


@pytest.mark.parametrize("job", [
    traffic_reports.parse_traffic, hourly_totals,
    traffic_reports.users_over_quota, traffic_reports.hourly_bytes_rollup, activity_reports.device_sessions,
    activity_reports.antenna_handover_counts, activity_reports.top_devices_daily,
])
def test_no_python_in_plan(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_enriched_totals_aggregate_before_the_join(spark, data_dir):
    df = traffic_reports.hourly_bytes_by_antenna(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    # The partial per-device aggregate sits below the join.
    assert "Aggregate" in plan[join_at:]


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = traffic_reports.hourly_bytes_by_app(spark, f"{data_dir}/sf0.001")
    plan = plan_of(df)
    scan = [line for line in plan.splitlines() if "usage_archive" in line and "ReadSchema" in line]
    assert scan and "year" not in scan[0].split("ReadSchema")[1]


def test_stream_metrics_use_one_state_operator(spark, data_dir):
    from celltraffic.functions.messages import parse_traffic
    from celltraffic.operators.enrich import enrich
    from celltraffic.streaming import windows
    root = f"{data_dir}/sf0.001"
    stream = windows.metric_stream(enrich(parse_traffic(stream_reports.topic_stream(spark, root)),
                                                         TableFolder(spark, root).users()))
    assert stream.isStreaming
    text = stream._jdf.queryExecution().logical().toString()
    assert text.count("~Aggregate") == 1  # streaming nodes are marked with ~
