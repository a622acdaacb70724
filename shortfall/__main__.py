"""Command line: run one named job over a table folder.

    python -m shortfall list
    python -m shortfall run department_stats --tables /data/tables [--show 20] [--out /data/out]
    python -m shortfall explain department_stats --tables /data/tables
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shortfall.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shortfall")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    for command in ("run", "explain"):
        p = sub.add_parser(command)
        p.add_argument("job", choices=sorted(JOBS))
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        p.add_argument("--out", help="folder for a copy of the result (Parquet)")
        p.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return
    spark = SparkSession.builder.appName(f"shortfall-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.tables)
    if args.command == "explain":
        df.explain("formatted")
        return
    if args.out:
        df.write.parquet(args.out)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
