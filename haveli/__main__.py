"""Command line: refresh the dashboard tables or run one report.

    python -m haveli refresh --source /data/listings --store /data/dashboard
    python -m haveli report bargain_limits --source /data/listings --out /data/out/bargains
    python -m haveli list

The session is created here and takes its settings from ``spark-submit``
or ``spark-defaults.conf``; operators themselves never configure it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _report_functions() -> dict:
    from haveli.plans import reports

    out = {}
    for name, fn in vars(reports).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != reports.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="haveli", description="Property-listing analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh_cmd = sub.add_parser("refresh", help="replace the seven dashboard result tables")
    refresh_cmd.add_argument("--source", required=True, help="folder with <table>.parquet source tables")
    refresh_cmd.add_argument("--store", required=True, help="folder for the result tables")
    refresh_cmd.add_argument("--only", nargs="+", help="refresh only these result tables")
    report_cmd = sub.add_parser("report", help="run one report and write it as Parquet")
    report_cmd.add_argument("name")
    report_cmd.add_argument("--source", required=True)
    report_cmd.add_argument("--out", required=True, help="output folder, replaced")
    sub.add_parser("list", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_report_functions())))
        return 0

    spark = SparkSession.builder.appName(f"haveli-{args.command}").getOrCreate()
    if args.command == "refresh":
        from haveli.plans.refresh import refresh_dashboard
        from haveli.sources.results import ParquetResultStore
        from haveli.sources.tables import SourceTables

        store = ParquetResultStore(spark, args.store)
        refresh_dashboard(spark, SourceTables(spark, args.source), store, args.only).show(truncate=False)
    else:
        reports = _report_functions()
        if args.name not in reports:
            print(f"unknown report {args.name!r}; see 'python -m haveli list'", file=sys.stderr)
            return 2
        reports[args.name](spark, args.source).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
