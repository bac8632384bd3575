"""Run one named query or job of the warehouse from the command line.

    python -m ledgerspark list
    python -m ledgerspark form_101 /data/feeds --show 20
    python -m ledgerspark month_close /data/feeds --checkpoint-dir hdfs:///warehouse/ledger
    python -m ledgerspark account_turnover /data/feeds --output /data/out/turnover

Read-only queries come from ``plans.catalog``; jobs that write (``plans.runs``)
keep their tables below the checkpoint folder and print the table they leave.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import catalog, runs
from .session import build_session


def named() -> dict:
    out = {}
    for module in (catalog, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerspark", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="query or job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder of the raw Parquet feeds")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for warehouse tables (spark.checkpoint.dir)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    args = parser.parse_args(argv)
    jobs = named()
    if args.name == "list":
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.name not in jobs or not args.source_dir:
        parser.error(f"unknown query {args.name!r} or missing source_dir; try 'list'")
    spark = build_session(master=args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    df = jobs[args.name](spark, args.source_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
