"""Command line: run one batch job over a lake and show or store its result.

    python -m fleetlake list
    python -m fleetlake daily_distance_end_to_end /path/to/lake --show 20
    python -m fleetlake trip_segments /path/to/lake --out /path/to/output --master local[8]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import queries


def jobs() -> dict:
    """Every job function of (spark, lake root) by name."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ == queries.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("lake", nargs="?", help="folder holding the <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.lake:
        parser.error(f"unknown job {args.job!r} or missing lake folder; try 'list'")
    from .session import build_session
    spark = build_session(f"fleetlake-{args.job}", master=args.master)
    result = available[args.job](spark, args.lake)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
