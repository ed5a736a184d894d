"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files benchmart.zip benchmart/__main__.py plan_leaderboard /data/bench /out/leaderboard

or, locally, ``python -m benchmart plan_leaderboard /data/bench /out/leaderboard``.
The output path must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from benchmart import jobs
from benchmart.session import build_session


def job_names() -> list[str]:
    """Jobs that take a session and an input folder."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="benchmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"benchmart-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
