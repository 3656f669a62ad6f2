"""Run one report over a folder of tables and write it out.

    python -m celltraffic.plans.run_report users_over_quota /data/tables /data/out/users_over_quota

Reports that stream (``stream_*``, ``speed_*``) keep their state under
``spark.checkpoint.dir``, which must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from . import activity_reports, feed_reports, lake_jobs, stream_reports, traffic_reports

MODULES = (traffic_reports, activity_reports, feed_reports, stream_reports, lake_jobs)
# Helpers with the same signature that are not reports.
NOT_REPORTS = {"topic_stream"}


def reports() -> dict:
    """Every public report function taking (spark, tables_root), by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in NOT_REPORTS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = reports()
    p = argparse.ArgumentParser(description="Run one report and write it as Parquet (or another format)")
    p.add_argument("report", choices=sorted(available))
    p.add_argument("tables", help="folder holding <table>.parquet inputs")
    p.add_argument("output")
    p.add_argument("--format", default="parquet")
    p.add_argument("--mode", default="overwrite")
    args = p.parse_args(argv)
    from ..session import build_session
    spark = build_session(f"celltraffic-{args.report}")
    available[args.report](spark, args.tables).write.format(args.format).mode(args.mode).save(args.output)


if __name__ == "__main__":
    main()
