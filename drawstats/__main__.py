"""Run one named job from the command line.

    python -m drawstats JOB DATA_DIR [--out PATH] [--format parquet|csv|json] [--show N] [--master URL]

``DATA_DIR`` holds the stored tables.  With ``--out`` the result is written
there (a new folder; an existing one is an error); otherwise the first
``--show`` rows are printed.  ``python -m drawstats --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from drawstats.plans import analysis, messages, pages, results, streams, upkeep
from drawstats.session import build_session

MODULES = (analysis, upkeep, pages, messages, results, streams)


def jobs() -> dict[str, object]:
    """Every named job: public plan functions taking (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found.setdefault(name, fn)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m drawstats", description="Run one named drawstats job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        for name, fn in known.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in known or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = build_session(args.master)
    result = known[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").option("header", True).format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
