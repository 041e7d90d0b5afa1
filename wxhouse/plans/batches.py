"""Publishing landed responses in daily batches, so that a run that was cut short goes on where it stopped.

A batch is made of the responses fetched on one UTC day. A ledger beside the
topic notes each batch before its first message and after its last one. A run
skips finished batches. Of a batch that was begun, it looks up which messages
arrived and sends only the others, so no message is sent twice, wherever the
earlier run stopped. Nothing that was written is taken back, as in a Kafka topic.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wxhouse.operators.archive import may_have_nulls, normalize_observations, with_shape_check
from wxhouse.operators.geo import reverse_geocode
from wxhouse.operators.messages import complete_observations, encode_messages, with_null_fields
from wxhouse.session import new_work_dir
from wxhouse.sources.topic import hadoop_path, next_offset, publish_to_folder, read_topic_folder

#: Appends (key, value) messages to a topic folder; called with the messages, the folder and ``first_offset``.
Publish = Callable[..., None]

_LEDGER = "batch_date date, first_offset bigint, next_offset bigint, attempt string"


def fetch_day() -> Column:
    """The UTC day on which a response was fetched, whatever the session's zone."""
    return F.expr("date_from_unix_date(cast(floor(unix_seconds(fetched_at) / 86400) as int))").alias("batch_date")


def read_ledger(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row for each batch begun: its first offset, and once it is finished, the offset after its last and the attempt
    whose rejected rows count."""
    files, target = hadoop_path(spark, f"{work_dir}/batches")
    notes = spark.read.schema(_LEDGER).parquet(f"{work_dir}/batches") if files.exists(target) else spark.createDataFrame([], _LEDGER)
    return notes.groupBy("batch_date").agg(F.min("first_offset").alias("first_offset"), F.max("next_offset").alias("next_offset"), F.max("attempt").alias("attempt"))


def _note(spark: SparkSession, work_dir: str, day: dt.date, first: int, after: int | None = None, attempt: str | None = None) -> None:
    spark.createDataFrame([(day, first, after, attempt)], _LEDGER).coalesce(1).write.mode("append").parquet(f"{work_dir}/batches")


def not_yet_sent(messages: DataFrame, sent: DataFrame) -> DataFrame:
    """The (key, value) messages without those in ``sent``, copies counted: of three copies with one sent, two are left."""
    pair = ["key", "value"]
    there = sent.groupBy(*(F.col(c).cast("string").alias(c) for c in pair)).agg(F.count(F.lit(1)).alias("there"))
    left = messages.groupBy(*pair).agg(F.count(F.lit(1)).alias("wanted")).join(there, pair, "left")
    missing = F.col("wanted") - F.coalesce("there", F.lit(0))
    return left.where(missing > 0).select(*pair, F.explode(F.sequence(F.lit(1), missing))).select(*pair)


def publish_daily_batches(responses: DataFrame, gazetteer: DataFrame, work_dir: str, publish: Publish = publish_to_folder) -> None:
    """Publish every batch of ``responses`` that is not finished yet to the topic under ``work_dir``, in order of days.

    A batch that was begun comes first; without its responses nothing is
    published, since later messages could then be taken for its own. Observations with a null field and
    malformed responses are kept beside the topic (see :func:`set_aside`). A day
    counts as finished for good, so publish it once all its responses have
    landed. One run at a time may publish to a topic, and nothing else may.
    """
    spark = responses.sparkSession
    ledger = {row["batch_date"]: row for row in read_ledger(spark, work_dir).collect()}  # one row for each day
    finished = [day for day, row in ledger.items() if row["next_offset"] is not None]
    dated = responses.withColumn("batch_date", fetch_day())
    days = {row[0] for row in dated.select("batch_date").distinct().collect()} - set(finished)
    missing = set(ledger) - set(finished) - days
    if missing:
        raise ValueError(f"batches begun earlier have no responses now: {sorted(map(str, missing))}")
    if not days:
        return
    work, attempt = new_work_dir(spark, "batches"), uuid.uuid4().hex
    # One pass deals the responses, small beside their messages, into a folder for each day.
    dated.where(F.col("batch_date").isin(sorted(days))).write.partitionBy("batch_date").parquet(f"{work}/responses")
    pending = spark.read.schema(dated.schema).parquet(f"{work}/responses")
    reverse_geocode(pending.select("location_id", "latitude", "longitude"), gazetteer).write.parquet(f"{work}/places")
    places = spark.read.parquet(f"{work}/places")
    # Rows to set aside count from the moment at which the ledger names this attempt for their batch.
    with_shape_check(pending).where(F.size("bad_variables") > 0).write.parquet(f"{work_dir}/malformed/attempt={attempt}")
    rejected = with_null_fields(normalize_observations(may_have_nulls(pending), places, keep=["batch_date"])).where(F.size("errors") > 0)
    rejected.write.parquet(f"{work_dir}/rejected/attempt={attempt}")
    # Planned once for all days; the filter on a day then reads that day's folder only.
    encoded = encode_messages(complete_observations(normalize_observations(pending, places, keep=["batch_date"])), keep=["batch_date"])
    first = next_offset(spark, f"{work_dir}/topic", max((ledger[day]["next_offset"] for day in finished), default=0))
    for day in sorted(days, key=lambda d: (d not in ledger, d)):
        # Observing the rows also keeps the offset, new for each batch, out of the code compiled for encoding.
        messages = encoded.where(F.col("batch_date") == day).select("key", "value").observe(Observation(), F.count(F.lit(1)).alias("messages"))
        begun = first
        if day in ledger:
            begun = ledger[day]["first_offset"]
            if begun < first:
                sent = read_topic_folder(spark, f"{work_dir}/topic").where(F.col("offset") >= begun)
                messages = not_yet_sent(messages, sent)
        else:
            _note(spark, work_dir, day, begun)
        publish(messages, f"{work_dir}/topic", first_offset=first)
        first = next_offset(spark, f"{work_dir}/topic", first)
        _note(spark, work_dir, day, begun, first, attempt)


def set_aside(spark: SparkSession, work_dir: str, kind: str) -> DataFrame:
    """The ``rejected`` observations or ``malformed`` responses of all finished batches, each once, with ``batch_date``."""
    counted = read_ledger(spark, work_dir).where("attempt is not null").select("batch_date", "attempt")
    return spark.read.parquet(f"{work_dir}/{kind}").join(F.broadcast(counted), ["batch_date", "attempt"], "left_semi").drop("attempt")


def batch_report(responses: DataFrame, work_dir: str) -> DataFrame:
    """Per batch: its responses, the malformed ones, its rejected observations, and its messages that the topic holds."""
    spark = responses.sparkSession
    # A file of the topic belongs to one batch, so messages are counted by file before they meet the ledger.
    files = read_topic_folder(spark, f"{work_dir}/topic").groupBy("_metadata.file_path").agg(F.min("offset").alias("lowest"), F.count(F.lit(1)).alias("n"))
    ranges = read_ledger(spark, work_dir).where("next_offset is not null")
    sent = files.join(F.broadcast(ranges), F.expr("lowest >= first_offset and lowest < next_offset")).groupBy("batch_date").agg(F.sum("n").alias("messages"))
    report = responses.groupBy(fetch_day()).agg(F.count(F.lit(1)).alias("responses"))
    for kind in ("malformed", "rejected"):
        report = report.join(set_aside(spark, work_dir, kind).groupBy("batch_date").agg(F.count(F.lit(1)).alias(kind)), "batch_date", "left")
    return report.join(sent, "batch_date", "left").na.fill(0).select("batch_date", "responses", "malformed", "rejected", "messages")
