"""Run one orderlens job from the command line.

    python -m orderlens JOB DATASET_ROOT [--out PATH] [--master URL] [--show N]

Without ``--out`` the first rows of the result are printed; with it the result is
written as Parquet to PATH (replacing it).  ``python -m orderlens --list`` lists jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens import jobs
from orderlens.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"] and name != "enrich"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.root:
        parser.error(f"unknown job or missing dataset root: {args.job}")
    spark = build_session(args.master)
    result = found[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
