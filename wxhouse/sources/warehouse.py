"""Catalog tables and views for the warehouse and its models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def replace_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Replace a catalog table with ``df`` as a whole and return the stored table."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def replace_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Define (or redefine) a view evaluated on read."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)
