"""Run the daily chain, or one of its steps, on lasting folders and tables.

    python -m wxhouse.chain all --tables DIR --work DIR --database NAME

Steps: ``ingest`` appends the landed archive responses to the topic, ``stream``
decodes new messages into the staging folder, ``refresh`` replaces the warehouse
table and ``build`` its models. Each may run again on the same folders. Tables
outlast a run only in a lasting catalog, so set
``spark.sql.catalogImplementation=hive`` and the metastore with ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from wxhouse.plans import jobs
from wxhouse.session import builder
from wxhouse.sources.tables import read_gazetteer, read_responses
from wxhouse.sources.warehouse import create_database
from wxhouse.streaming.staging import read_staging_folder

STEPS = ["ingest", "stream", "refresh", "build"]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wxhouse.chain", description=__doc__.splitlines()[0])
    parser.add_argument("step", choices=[*STEPS, "all"])
    parser.add_argument("--tables", help="folder with archive_responses and gazetteer (ingest)")
    parser.add_argument("--work", required=True, help="folder of the topic, the staging rows and the stream's progress")
    parser.add_argument("--database", default="weather", help="database of the warehouse and its models")
    args = parser.parse_args(argv)
    steps = STEPS if args.step == "all" else [args.step]
    if "ingest" in steps and not args.tables:
        parser.error("ingest needs --tables")
    spark = builder(f"wxhouse-{args.step}").getOrCreate()
    warehouse = f"{args.database}.weather_staging"
    if "ingest" in steps:
        result = jobs.ingest_step(read_responses(spark, args.tables), read_gazetteer(spark, args.tables), args.work)
        print(f"sent {result.sent}, rejected {result.rejected}")
    if "stream" in steps:
        jobs.stream_step(spark, args.work)
    if "refresh" in steps:
        create_database(spark, args.database, f"{args.work}/database")
        jobs.refresh_warehouse(read_staging_folder(spark, f"{args.work}/staging"), warehouse)
    if "build" in steps:
        jobs.build_models(spark, warehouse, args.database)
    return 0


if __name__ == "__main__":
    sys.exit(main())
