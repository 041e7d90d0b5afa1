"""Stored tables whose partitions are replaced as a whole while others read them.

Every write makes a new folder. It counts once Spark has marked it as complete,
and each partition is then read from the newest folder that has it. A write that
is cut short changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxhouse.sources.topic import hadoop_path

_PART = "_part"


class VersionedTable:
    """A table of ``schema`` under ``path``; one writer at a time, any number of readers.

    With ``partition``, a write replaces only the values of that column that it
    contains; otherwise it replaces the table. Of the folders that this object
    wrote, the last two of each partition stay, so a reader that began before a
    write can finish.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, partition: str | None = None):
        self.spark, self.path, self.schema, self.partition = spark, path, schema, partition
        self._newest: dict[str, str] = {}
        self._written: dict[str, list[str]] = {}
        self._next = 0
        for name in self._folders(path, "version-"):
            if self._exists(f"{path}/{name}/_SUCCESS"):
                self._newest |= self._parts(f"{path}/{name}")
            self._next = int(name.removeprefix("version-")) + 1

    def _exists(self, path: str) -> bool:
        files, target = hadoop_path(self.spark, path)
        return files.exists(target)

    def _folders(self, path: str, prefix: str) -> list[str]:
        files, target = hadoop_path(self.spark, path)
        found = [f.getPath().getName() for f in files.listStatus(target)] if files.exists(target) else []
        return sorted(name for name in found if name.startswith(prefix))

    def _parts(self, folder: str) -> dict[str, str]:
        if self.partition is None:
            return {"": folder}
        return {name.removeprefix(f"{_PART}="): f"{folder}/{name}" for name in self._folders(folder, f"{_PART}=")}

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The current rows, or only those of the given partition values (as text)."""
        paths = [path for part, path in self._newest.items() if parts is None or part in set(parts)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table, or the partitions that ``rows`` has; ``rows`` may come from the table itself."""
        folder = f"{self.path}/version-{self._next:010d}"
        self._next += 1
        if self.partition is None:
            rows.write.parquet(folder)
        else:
            part = F.col(self.partition).cast("string")
            rows.withColumn(_PART, part).repartition(_PART).write.partitionBy(_PART).parquet(folder)
        for part, path in self._parts(folder).items():
            self._newest[part] = path
            own = self._written.setdefault(part, [])
            own.append(path)
            if len(own) > 2:
                files, target = hadoop_path(self.spark, own.pop(0))
                files.delete(target, True)
