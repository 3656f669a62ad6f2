"""The report command writes any report's rows out."""

from __future__ import annotations

from celltraffic.plans import run_report, traffic_reports


def test_every_report_is_listed():
    names = run_report.reports()
    assert "users_over_quota" in names and "topic_stream" not in names
    assert len(names) > 60


def test_command_writes_the_report(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/out"
    run_report.main(["users_over_quota", f"{data_dir}/sf0.001", out])
    written = spark.read.parquet(out)
    expected = traffic_reports.users_over_quota(spark, f"{data_dir}/sf0.001")
    assert written.count() == expected.count() > 0
    assert written.exceptAll(expected).count() == 0
