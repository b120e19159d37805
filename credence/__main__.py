"""Command line: run the daily pipeline or write any job's result.

    python -m credence daily --tables s3://.../extracts --root s3://.../snapshots [--day 2024-06-01] [--force]
    python -m credence build --tables ... --root ... [--day ...] [--file bureau=bureau.csv ...]
    python -m credence run feature_profile --tables ... --out s3://.../reports/feature_profile
    python -m credence list

On a cluster, ship the package and submit this file:
``spark-submit --py-files credence.zip credence/__main__.py daily ...``.

``run`` writes the named job's DataFrame as Parquet (replacing earlier
content); nothing is collected to the driver except the daily metrics row.
"""

from __future__ import annotations

import argparse
import sys

from credence.session import build_session


def job_registry() -> dict:
    """Every job that takes (spark, tables folder), by name."""
    from credence.plans import jobs, monitoring, pipeline, repayment, reports

    registry = {}
    for module in (jobs, reports, repayment, monitoring, pipeline):
        for name in dir(module):
            if name.startswith("run_"):
                registry[name[len("run_"):]] = getattr(module, name)
    return registry


def table_file(text: str) -> tuple[str, str]:
    """A table and its file name, from ``table=name``."""
    from credence.sources.contracts import CONTRACTS

    table, _, name = text.partition("=")
    if table not in CONTRACTS or not name:
        raise argparse.ArgumentTypeError(f"{text!r} is not TABLE=NAME with one of {', '.join(CONTRACTS)}")
    return table, name


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="credence", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="build or reuse the dated snapshot, then train and evaluate")
    build = sub.add_parser("build", help="validate the inputs and write the dated snapshot")
    for p in (daily, build):
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet for the seven tables")
        p.add_argument("--root", required=True, help="snapshot root folder")
        p.add_argument("--day", default=None, help="snapshot date, YYYY-MM-DD (default: today, UTC)")
        p.add_argument(
            "--file",
            action="append",
            default=[],
            metavar="TABLE=NAME",
            type=table_file,
            help="file of a table that is not <table>.parquet, for example a headered CSV extract; repeatable",
        )
    daily.add_argument("--force", action="store_true", help="rebuild even if the day's snapshot is complete")
    run = sub.add_parser("run", help="write one job's result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(job_registry())))
        return 0

    spark = build_session()
    from credence.plans import pipeline

    if args.command == "daily":
        row = pipeline.run_daily(spark, args.tables, args.root, args.day, args.force, files=dict(args.file)).first()
        print(row.asDict())
    elif args.command == "build":
        pipeline.run_feature_snapshot_build(spark, args.tables, args.root, args.day, dict(args.file))
    else:
        registry = job_registry()
        if args.job not in registry:
            parser.error(f"unknown job {args.job!r}; see `python -m credence list`")
        registry[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
