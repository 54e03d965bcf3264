"""Run one pacing job from the command line.

    python -m pacewise quick_guide /data/pacing                 # show the first rows
    python -m pacewise quick_guide /data/pacing --out /x/guide  # write it as Parquet
    python -m pacewise --list

On a cluster, submit this module with ``spark-submit`` and point
``spark.checkpoint.dir`` at shared storage.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pacewise.plans import jobs


def available_jobs() -> dict:
    """Every job of ``pacewise.plans.jobs``, by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job, show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m pacewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--work", help="lasting folder in which a load, stream or report job continues its earlier work")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="report date, yyyy-mm-dd")
    parser.add_argument("--category", help="report on one category only")
    parser.add_argument("--preset", help="report on a preset of categories only")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.root:
        parser.error(f"unknown job {args.job!r} or missing input folder")

    given = {"out": args.work, "as_of": args.as_of, "category": args.category, "preset": args.preset}
    given = {k: v for k, v in given.items() if v is not None}
    if unknown := given.keys() - inspect.signature(known[args.job]).parameters.keys():
        parser.error(f"{args.job} does not take: {', '.join(sorted(unknown))}")

    from pacewise.session import build_session
    from pacewise.sources.sinks import write_dataset

    spark = build_session(f"pacewise {args.job}")
    result = known[args.job](spark, args.root, **given)
    if args.out:
        write_dataset(result, args.out, args.format)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
