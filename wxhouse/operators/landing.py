"""A lasting store of archive responses: each set of request parameters is fetched once.

The store is a folder of responses with the parameters that each answers. A run
fetches only what the store lacks, so the same requests may be posed every day.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxhouse.operators.fetch import REQUEST_PARAMETERS, Transport, fetch_archive
from wxhouse.schemas import RESPONSE_SCHEMA
from wxhouse.session import new_work_dir
from wxhouse.sources.topic import hadoop_path

#: Takes requests, and returns ``asked`` (the request id) and the response columns for those that were answered.
Fetch = Callable[[DataFrame], DataFrame]


def _parameters() -> Column:
    """One column with all parameters: structs compare field by field, nulls and lists included."""
    return F.struct(*REQUEST_PARAMETERS).alias("parameters")


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored responses, with the ``parameters`` that they answer; none if nothing was stored yet."""
    files, target = hadoop_path(spark, store_dir)
    if files.exists(target):
        return spark.read.parquet(store_dir)
    kinds = {"location_id": "int", "latitude": "double", "longitude": "double", "start_date": "date", "end_date": "date", "hourly_variables": "array<string>", "timezone": "string"}
    none = spark.createDataFrame([], RESPONSE_SCHEMA)
    return none.withColumn("parameters", F.lit(None).cast(f"struct<{','.join(f'{c}:{kinds[c]}' for c in REQUEST_PARAMETERS)}>"))


def from_transport(transport: Transport, **options) -> Fetch:
    """Fetch request by request with a transport, spread over the cluster; a try makes one call for each."""

    def fetch(requests: DataFrame) -> DataFrame:
        answers = fetch_archive(requests, transport, retries=0, **options).where("status = 'ok'")
        return answers.select(F.col("request_id").alias("asked"), *RESPONSE_SCHEMA.names)

    return fetch


def from_responses(requests: DataFrame, responses: DataFrame) -> Fetch:
    """Answer from responses that landed earlier: a set of parameters gets the lowest ``response_id`` of its requests."""
    landed = responses.select("request_id", "response_id").join(requests.select("request_id", _parameters()), "request_id")
    answers = landed.groupBy("parameters").agg(F.min("response_id").alias("response_id"))

    def fetch(asked: DataFrame) -> DataFrame:
        found = asked.select(F.col("request_id").alias("asked"), _parameters()).join(answers, "parameters").select("asked", "response_id")
        return found.join(responses, "response_id").select("asked", *RESPONSE_SCHEMA.names)

    return fetch


def land_responses(requests: DataFrame, fetch: Fetch, store_dir: str, failed_dir: str | None = None, retries: int = 5, backoff_s: float = 0.0) -> DataFrame:
    """``request_id``, ``outcome`` and ``response_id`` of every request, served from the store at ``store_dir``.

    Requests with equal parameters share one response. The first of them, by
    ``requested_at`` and ``request_id``, is 'fetched' when the store lacks it, the
    others are 'reused'. A fetch that fails is tried again up to ``retries`` times;
    if it still fails, all its requests are 'failed' and appended to ``failed_dir``,
    and the next run tries anew. What one try has answered is stored before the
    next begins. One run at a time may write to a store.
    """
    spark = requests.sparkSession
    work = new_work_dir(spark, "landing")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.schema(table.schema).parquet(f"{work}/{name}")

    first = requests.groupBy(_parameters()).agg(F.min(F.struct("requested_at", "request_id")).alias("first"))
    new = kept(first.select("parameters", "first.request_id").join(read_store(spark, store_dir).select("parameters"), "parameters", "left_anti"), "new")
    missing = new
    for attempt in range(retries + 1):
        if missing.isEmpty():
            break
        if attempt:
            time.sleep(backoff_s * 2 ** (attempt - 1))
        answers = kept(fetch(missing.select("request_id", "parameters.*")), f"answers-{attempt}")
        answers.join(missing.withColumnRenamed("request_id", "asked"), "asked").select(*RESPONSE_SCHEMA.names, "parameters").write.mode("append").parquet(store_dir)
        missing = kept(missing.join(answers.select(F.col("asked").alias("request_id")), "request_id", "left_anti"), f"missing-{attempt}")
    served = read_store(spark, store_dir).select("parameters", "response_id")
    fetched = new.select("request_id", F.lit(True).alias("new"))
    outcome = F.when(F.col("response_id").isNull(), "failed").when(F.col("new"), "fetched").otherwise("reused")
    out = kept(requests.select("request_id", _parameters()).join(served, "parameters", "left").join(fetched, "request_id", "left").withColumn("outcome", outcome), "outcomes")
    if failed_dir is not None:
        out.where("outcome = 'failed'").select("request_id", "parameters.*").write.mode("append").parquet(failed_dir)
    return out.select("request_id", "outcome", "response_id")
