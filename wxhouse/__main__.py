"""Run a named query over a folder of tables and store its result.

    spark-submit --py-files wxhouse.zip -m wxhouse fact_weather \\
        --tables s3a://bucket/weather/tables --output s3a://bucket/weather/fact

or locally ``python -m wxhouse fact_weather --tables DIR --output DIR``.
Cluster settings (master, executors, ``spark.checkpoint.dir``) come from
``spark-submit``; ``--list`` prints the query names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wxhouse.plans import queries
from wxhouse.session import builder


def query_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ == queries.__name__ and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wxhouse", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="where to store the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="print the query names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(query_names()))
        return 0
    if args.query not in query_names():
        parser.error(f"unknown query {args.query!r}; use --list")
    if not args.tables or not args.output:
        parser.error("--tables and --output are required")
    spark = builder(f"wxhouse-{args.query}").getOrCreate()
    result = getattr(queries, args.query)(spark, args.tables)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
