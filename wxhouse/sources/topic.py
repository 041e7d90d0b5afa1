"""Message topics: a Kafka topic, or a folder of Parquet files with the same columns.

A topic folder holds the columns a Kafka source yields (``key`` and
``value`` as bytes, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), so a stream over either looks the same to the decoder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxhouse.schemas import MESSAGE_SCHEMA


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) of a path of any scheme."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def to_message_columns(df: DataFrame, topic: str, first_offset: int = 0) -> DataFrame:
    """(key, value) text columns as topic rows; offsets are unique and start from ``first_offset``."""
    return df.select(
        F.encode(F.col("key"), "UTF-8").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + first_offset).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def next_offset(spark: SparkSession, topic_dir: str, known: int = 0) -> int:
    """The offset after the last message in a topic folder.

    ``known`` is an offset that it has at least; files of lower offsets are then skipped.
    """
    files, target = hadoop_path(spark, topic_dir)
    if not files.exists(target):
        return known
    last = read_topic_folder(spark, topic_dir).where(F.col("offset") >= known).agg(F.max("offset")).first()[0]
    return known if last is None else last + 1


def publish_to_folder(messages: DataFrame, topic_dir: str, topic: str = "weather-hourly", first_offset: int | None = None) -> None:
    """Append (key, value) text messages to a topic folder as binary message rows.

    Offsets continue after those that the folder holds, or from ``first_offset``
    if the caller knows it. One publish at a time may run on a folder.
    """
    first = next_offset(messages.sparkSession, topic_dir) if first_offset is None else first_offset
    to_message_columns(messages, topic, first).write.mode("append").parquet(topic_dir)


def publish_to_kafka(messages: DataFrame, topic: str, options: dict[str, str]) -> None:
    """Write (key, value) messages to a Kafka topic; ``options`` carry the broker settings."""
    (
        messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
        .write.format("kafka")
        .options(**options)
        .option("topic", topic)
        .save()
    )


def read_topic_folder(spark: SparkSession, topic_dir: str) -> DataFrame:
    """All messages in a topic folder, as a batch."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic_dir)


#: Files in one micro-batch of a stored topic table.
FILES_PER_BATCH = 200


def stream_topic_table(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A stored topic table as a stream: a folder of part files, or a single file."""
    files, target = hadoop_path(spark, path)
    if files.getFileStatus(target).isDirectory():
        return stream_topic_folder(spark, path, max_files_per_trigger=max_files_per_trigger)
    # Spark streams folders only, so a single file is picked out of its own.
    return stream_topic_folder(spark, path.rpartition("/")[0], path.rpartition("/")[2], max_files_per_trigger)


def stream_topic_folder(spark: SparkSession, topic_dir: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The messages of a topic folder as a stream from the earliest file.

    ``file_glob`` restricts the stream to matching file names in the folder.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic_dir)


def stream_kafka(spark: SparkSession, topic: str, options: dict[str, str],
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as a stream from the earliest offset.

    ``max_offsets_per_trigger`` bounds each micro-batch, so a replay of a
    long-retained topic proceeds in batches of a known size.
    """
    reader = (
        spark.readStream.format("kafka")
        .options(**options)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()
