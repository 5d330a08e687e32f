"""Command line: run one job over a folder of landed tables and write its result as Parquet.

    python -m roadlens list
    python -m roadlens run congestion_report --root /data/landed --out /data/gold/report
    python -m roadlens run rebuild_from_raw --root /data/landed --database road_data --out /data/report
    python -m roadlens explain traffic_enriched --root /data/landed
"""

from __future__ import annotations

import argparse
import inspect
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the landed tables")
    run.add_argument("--out", required=True, help="new folder for the result (Parquet); must not exist")
    run.add_argument("--master", default=None)
    run.add_argument("--database", default=None, help="catalog database of the jobs that write tables")
    explain = sub.add_parser("explain", help="print the physical plan of a job")
    explain.add_argument("job")
    explain.add_argument("--root", required=True)
    explain.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    from roadlens.plans.catalog import JOBS

    if args.command == "list":
        for name, fn in JOBS.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS:
        print(f"unknown job {args.job!r}; see 'python -m roadlens list'", file=sys.stderr)
        return 2

    from roadlens.session import build_session

    spark = build_session(master=args.master, app_name=f"roadlens-{args.job}")
    job = JOBS[args.job]
    database = getattr(args, "database", None)
    if database and "database" in inspect.signature(job).parameters:
        df = job(spark, args.root, database=database)
    else:
        df = job(spark, args.root)
    if args.command == "explain":
        df.explain("formatted")
    else:
        df.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
