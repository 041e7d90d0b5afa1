"""Joins against a derived lookup table that is stored first, so Spark knows its size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wxhouse.session import new_work_dir


def join_lookup(big: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join ``big`` with a derived ``lookup`` table.

    The lookup is written to the shared work folder once. Its real size then
    decides whether Spark broadcasts it or shuffles both sides.
    """
    path = f"{new_work_dir(lookup.sparkSession, 'lookup')}/table"
    lookup.write.parquet(path)
    return big.join(lookup.sparkSession.read.schema(lookup.schema).parquet(path), keys, how)
