"""Command-line runner: ``python -m roadstats <job> <data_dir> [--out PATH] [--show N]``.

``<job>`` is the name of any ``run_<job>`` function in ``roadstats.plans``;
``python -m roadstats --list`` prints them. The result is written as Parquet
to ``--out`` (a folder that must not exist yet) or its first rows are printed.

Jobs that keep tables make new ones unless they are told which to use:
``--set NAME=VALUE`` gives a job's argument, such as ``database``, ``root``,
``url`` or ``db_table``, and ``--db-option NAME=VALUE`` an option of the
database connection, such as ``user``, ``password`` or ``driver``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from roadstats.plans import collection, daily, db_sync, maintenance, reports, storage, streams
from roadstats.session import build_session

_MODULES = (reports, storage, collection, daily, db_sync, maintenance, streams)


def available_jobs() -> dict:
    jobs = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                jobs[attr.removeprefix("run_")] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadstats", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the project's Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="argument of the job")
    parser.add_argument("--db-option", action="append", default=[], metavar="NAME=VALUE", help="database connection option")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    given = dict(pair.split("=", 1) for pair in args.set)
    if args.db_option:
        given["db_options"] = dict(pair.split("=", 1) for pair in args.db_option)
    unknown = set(given).difference(inspect.signature(jobs[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session(args.master, app_name=f"roadstats-{args.job}")
    result = jobs[args.job](spark, args.data_dir, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
