"""CSV exports with a header row that read back exactly.

Null and empty text stay apart (null is written as a marker), quotes are
doubled, timestamps keep microseconds and carry their offset, and doubles
keep NaN and infinities. The export is a folder of part files written in
parallel; a writer replaces the previous export as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Marker for null values; empty text is written as a quoted empty field.
NULL_MARKER = "\\N"

_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    # With quote and escape both '"', the parser would otherwise drop NUL
    # characters inside quoted values (NUL is its default escape-of-escape).
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV export with a header, replacing any earlier export at ``path``.

    Text that starts with a backslash gets another one, so it never equals the null marker.
    """
    texts = {c: F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c, t in df.dtypes if t == "string"}
    df.withColumns(texts).write.mode("overwrite").options(**_OPTIONS).option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV export; with ``schema`` the columns are typed, else types are inferred.

    Inference recognizes numbers and instants (written with their offset);
    zone-less clocks are inferred as text, so pass a schema to read them as
    timestamps.
    """
    reader = spark.read.options(**_OPTIONS).option("emptyValue", "")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    rows = reader.csv(path)
    return rows.withColumns({c: F.when(F.startswith(c, F.lit("\\")), F.expr(f"substring(`{c}`, 2)")).otherwise(F.col(c)) for c, t in rows.dtypes if t == "string"})
