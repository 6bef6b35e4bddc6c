"""Command line: run one catalogue query, or the whole flow, on the session the launcher provides.

    python -m stratum query <name> <source folder> [--output <path>]
    python -m stratum list

``query`` writes the result as Parquet to a new ``--output`` folder (an existing one is refused, never
replaced) or prints a sample. Settings such as
``spark.checkpoint.dir`` come from the launcher's configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from stratum.plans import audits, catalogue, shows


def _queries() -> dict[str, Callable]:
    return {
        name: fn
        for module in (catalogue, shows, audits)
        for name, fn in vars(module).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
    }


def query_names() -> list[str]:
    return sorted(_queries())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stratum")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the catalogue queries")
    run = sub.add_parser("query", help="run one catalogue query")
    run.add_argument("name", choices=query_names())
    run.add_argument("source", help="folder holding the catalogue tables as <name>.parquet")
    run.add_argument("--output", help="new folder to write the result to as Parquet")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(query_names()))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"stratum {args.name}").getOrCreate()
    result = _queries()[args.name](spark, args.source)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
