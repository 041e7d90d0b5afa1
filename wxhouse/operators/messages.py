"""Keyed JSON messages: encoding observations and decoding topic messages.

Encoding and decoding are plain projections shared by batch and streaming
jobs; neither shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxhouse.functions.jsonfields import decode_records, encode_records
from wxhouse.functions.keys import message_key
from wxhouse.schemas import OBSERVATION_NAMES


def complete_observations(observations: DataFrame) -> DataFrame:
    """Observations whose 21 fields are all non-null (NaN readings and city '' allowed)."""
    cond = F.lit(True)
    for n in OBSERVATION_NAMES:
        cond = cond & F.col(n).isNotNull()
    return observations.where(cond)


def with_null_fields(observations: DataFrame) -> DataFrame:
    """Adds ``errors``: the names of null fields in wire order."""
    names = [F.when(F.col(n).isNull(), F.lit(n)) for n in OBSERVATION_NAMES]
    return observations.withColumn("errors", F.filter(F.array(*names), lambda x: x.isNotNull()))


def encode_messages(observations: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(key, value) text messages for observations with typed staging columns.

    key: local-time digits then the zero-padded location id; value: the 21
    fields as one JSON object (the key is not among them).
    """
    return encode_records(observations, keep or [], message_key(F.col("date"), F.col("location_id")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Staging rows from topic messages: key as UTF-8 text, 21 fields parsed leniently.

    Topic, partition, offset and broker time are dropped. A null value or one
    that is not a single JSON object gives 21 nulls.
    """
    texts = messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("_text"))
    return decode_records(texts, "_text", ["key"])


def decode_messages_text_times(messages: DataFrame) -> DataFrame:
    """As :func:`decode_messages`, but both times stay as their original text."""
    texts = messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("_text"))
    return decode_records(texts, "_text", ["key"], parse_times=False)


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per location: messages, distinct (key, value) messages, redelivered copies, keys, revised keys.

    The location is read from the key's digits after the 14-digit local time,
    so no value is decoded; values are compared by their SHA-256 digest. A
    redelivered copy repeats a key and value; a revised key carries more than one
    distinct value. Messages without a key count as messages only. Aggregated in three
    partial-then-final steps (by message, by key, by location), so copies of
    one busy hour collapse before each shuffle.
    """
    text = messages.select(F.col("key").cast("string").alias("key"), F.sha2(F.col("value"), 256).alias("value"))
    per_message = text.groupBy("key", "value").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_message.groupBy("key").agg(
        F.sum("_copies").alias("_messages"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    loc = F.when(F.col("key").rlike("^[0-9]{17,}$"), F.substring(F.col("key"), 15, 10).try_cast("int"))
    return per_key.groupBy(loc.alias("location_id")).agg(
        F.sum("_messages").alias("messages"),
        F.sum("_distinct").alias("distinct_messages"),
        (F.sum("_messages") - F.sum("_distinct")).alias("redelivered"),
        F.count("key").alias("keys"),
        F.sum(F.when(F.col("key").isNotNull() & (F.col("_distinct") > 1), 1).otherwise(0)).cast("long").alias("revised_keys"),
    )


def arrival_lag_report(messages: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per location: how long messages took to reach the topic after their observation hour.

    The lag is the broker time minus the decoded ``date_UTC`` in hours.
    Messages without a decodable location or hour are counted as
    ``undated``. The median and 95th percentile come from a mergeable
    approximate-percentile sketch (partial aggregation, no global sort).
    """
    decoded = decode_records(
        messages.select(F.col("value").cast("string").alias("_text"), F.col("timestamp").alias("_broker")),
        "_text",
        ["_broker"],
    ).select("_broker", "location_id", "date_UTC")
    lag = (F.unix_micros("_broker") - F.unix_micros("date_UTC")) / F.lit(3_600_000_000.0)
    with_lag = decoded.withColumn("_lag", lag)
    return with_lag.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("_lag").alias("dated"),
        F.count(F.when(F.col("_lag").isNull(), 1)).alias("undated"),
        F.count(F.when(F.col("_lag") > F.lit(late_after_hours), 1)).alias("late"),
        F.min("_lag").alias("min_lag_hours"),
        F.max("_lag").alias("max_lag_hours"),
        F.percentile_approx("_lag", 0.5, 10000).alias("median_lag_hours"),
        F.percentile_approx("_lag", 0.95, 10000).alias("p95_lag_hours"),
    )
