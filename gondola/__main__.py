"""Run one job over a landing folder and write its result as Parquet.

    python -m gondola JOB ROOT OUT        e.g. python -m gondola chain_min_prices /landing/tables /out/cmp
    python -m gondola --list

JOB is a function of ``gondola.jobs``; ROOT holds the feed line tables and
request logs; OUT must not exist yet.  The Spark session comes from the
environment (spark-submit or a local default).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gondola import jobs


def available_jobs() -> dict:
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def job_arguments(fn, given: list[str]) -> dict:
    """``name=value`` texts as arguments of a job: numbers and lists (separated by commas) where it takes them."""
    options = list(inspect.signature(fn).parameters.values())[2:]
    kinds = {o.name: str(o.annotation) for o in options}
    out = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in kinds:
            raise ValueError(f"{fn.__name__} takes no {name!r}, only: {', '.join(kinds) or 'nothing'}")
        out[name] = value.split(",") if kinds[name].startswith("list") else int(value) if kinds[name].startswith("int") else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m gondola", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an argument of the job, such as text=leche")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name in sorted(registry):
            summary = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:38s} {summary}")
        return 0
    if not (args.job and args.root and args.out):
        parser.error("JOB, ROOT and OUT are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    try:
        options = job_arguments(registry[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"gondola-{args.job}").getOrCreate()
    registry[args.job](spark, args.root, **options).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
