"""Run one job from the command line.

    python -m shelfwatch list
    python -m shelfwatch run latest_prices --tables /data/tables [--out /data/out] [--show 20]
    python -m shelfwatch run price_run --tables /data/tables --shared-dir /data/shared \
        --param retailer=Shop

Jobs read the tables under ``--tables``. With ``--out`` the result is
written as Parquet; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from shelfwatch.plans import analytics, catalog, checks, lookups, models, nightly, views
from shelfwatch.session import job_session
from shelfwatch.streaming import jobs as streams

MODULES = [views, lookups, catalog, checks, analytics, models, nightly, streams]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="shelfwatch")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--param", action="append", default=[], help="name=value")
    run.add_argument("--cores", type=int, help="run on this machine with so many cores")
    run.add_argument("--shared-dir", help="checkpoint and job-owned tables (spark.checkpoint.dir)")
    args = parser.parse_args()
    registry = jobs()
    if args.cmd == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = job_session(args.cores)
    if args.shared_dir:
        spark.sparkContext.setCheckpointDir(args.shared_dir)
    params = dict(p.split("=", 1) for p in args.param)
    df = registry[args.job](spark, args.tables, **params)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
