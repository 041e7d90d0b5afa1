"""Intermediate tables in the shared work folder: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wxhouse.session import new_work_dir


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the session's shared work folder and read it back."""
    path = f"{new_work_dir(table.sparkSession, purpose)}/table"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
