"""Command line: ``python -m profitlens list`` or ``python -m profitlens run JOB DATA_DIR``.

``run`` prints up to ``--rows`` rows, or writes the whole result as Parquet
to ``--out``, or a small one as a single local CSV file to ``--csv``. Without ``--master`` the job runs where it was submitted.
"""

from __future__ import annotations

import argparse
import sys

from profitlens.operators.results import to_pandas_bounded
from profitlens.plans.catalog import jobs

CSV_ROWS = 100_000


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job; returns the exit status."""
    parser = argparse.ArgumentParser(prog="profitlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of Parquet tables")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--rows", type=int, default=20)
    run.add_argument("--out", default=None, help="write the result as Parquet here instead of printing")
    run.add_argument("--csv", default=None, help=f"write a result of at most {CSV_ROWS} rows as one local CSV file")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:36s} {summary}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see 'python -m profitlens list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"profitlens-{args.job}")
    spark = (builder.master(args.master) if args.master else builder).getOrCreate()
    result = catalog[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    elif args.csv:
        to_pandas_bounded(result, CSV_ROWS).to_csv(args.csv, index=False)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
