"""Run one job from the command line.

    python -m heliodesk JOB --tables DIR [name=value ...] [--output PATH] [--show N]

``JOB`` is a function of :mod:`heliodesk.plans.jobs` (for example ``report_date_range``);
``name=value`` pairs are its parameters. Names are taken as they are, spaces included; ``years``,
``groups``, ``plants`` and ``plant_ids`` are lists with commas between their values. The result is
written as Parquet to ``--output`` or shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from heliodesk.plans import jobs
from heliodesk.session import configure


NUMBERS = {"years", "plant_ids", "first_month", "last_month"}
LISTS = {"years", "groups", "plants", "plant_ids"}


def _value(parameter: inspect.Parameter, text: str):
    """``text`` as the job's parameter expects it."""
    number = parameter.name in NUMBERS or parameter.annotation == "int" or type(parameter.default) is int
    values = [int(p) if number else p for p in (text.split(",") if parameter.name in LISTS else [text])]
    return values if parameter.name in LISTS else values[0]


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write or show its result."""
    runnable = {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and name != "tables_for"
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }
    parser = argparse.ArgumentParser(prog="python -m heliodesk", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("--tables", required=True, help="Parquet folder or catalog:<database>")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("params", nargs="*", help="job parameters as name=value")
    args = parser.parse_intermixed_args(argv)
    params = dict(p.split("=", 1) for p in args.params)
    spark = configure(SparkSession.builder.appName(f"heliodesk {args.job}").getOrCreate())
    known = inspect.signature(runnable[args.job]).parameters
    if unknown := set(params) - set(known):
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    values = {name: _value(known[name], text) for name, text in params.items()}
    result = runnable[args.job](spark, args.tables, **values)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
