"""The staging database over JDBC.

Connection settings (URL, user, password, driver) are always supplied by the
caller; nothing is hard-coded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a database table; no upsert, so repeats are removed downstream."""
    df.write.format("jdbc").options(**properties).option("url", url).option("dbtable", table).mode("append").save()


def jdbc_scan(spark: SparkSession, url: str, table_or_query: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table or a parenthesised query, split into parallel ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").options(**properties).option("url", url).option("dbtable", table_or_query)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
