"""Run one job from the command line.

    python -m obslayers <job> <tables_dir> [--out PATH] [--master local[8]] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. ``python -m obslayers --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from obslayers import jobs
from obslayers.session import build_session, checkpoint_root


def available_jobs() -> dict:
    """Every public job of :mod:`obslayers.jobs` taking ``(spark, tables_dir)``."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m obslayers", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = build_session(args.master)
    checkpoint_root(spark)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
