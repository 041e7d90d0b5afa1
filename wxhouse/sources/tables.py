"""Stored input tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wxhouse.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA, RESPONSE_SCHEMA, staging_schema


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with a fixed schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed archive responses with the fixed response schema."""
    return read_table(spark, folder, "archive_responses", RESPONSE_SCHEMA)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_requests", REQUEST_SCHEMA)


def read_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gazetteer")


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table with the 22-column staging schema."""
    return read_table(spark, folder, "staging_rows", staging_schema())


def read_posted(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posted_records")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages", MESSAGE_SCHEMA)
