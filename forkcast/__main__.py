"""Run one job over a table folder from the command line.

    python -m forkcast JOB TABLE_FOLDER [--out PATH] [--master local[8]] [--checkpoint-dir DIR]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a new folder at PATH.
"""

from __future__ import annotations

import argparse
import sys

from forkcast.plans import jobs
from forkcast.session import build_session
from forkcast.streaming import jobs as stream_jobs


def available() -> dict:
    """Every job by name."""
    found = {}
    for module in (jobs, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    found.pop("log_model", None)
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job, print or write its result."""
    registry = available()
    parser = argparse.ArgumentParser(prog="forkcast", description="Run a forkcast job over a table folder.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables", help="folder holding <name>.parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for logs, exports and checkpoints")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
