"""Laws of the composed jobs: stream equals batch, and refreshes are repeatable."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from wxhouse.functions.keys import message_key
from wxhouse.operators import messages, models
from wxhouse.plans import jobs, queries
from wxhouse.schemas import OBSERVATION_NAMES
from wxhouse.sources import tables


def _folder(data_root, scale="sf0.01"):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


def test_daily_refresh_equals_batch_models(spark, data_root):
    folder = _folder(data_root)
    got = Counter(rows(queries.daily_refresh(spark, folder).toArrow()))
    obs = jobs.archive_observations(tables.read_responses(spark, folder), tables.read_gazetteer(spark, folder))
    staging = messages.complete_observations(obs).select(
        message_key(F.col("date"), F.col("location_id")).alias("key"), *OBSERVATION_NAMES
    )
    w = models.warehouse_rows(staging)
    expected = Counter(rows(models.fact_weather(models.daily_weather(w), models.city_dimension(w)).toArrow()))
    assert got == expected


def test_refresh_twice_leaves_the_same_table(spark, data_root, tmp_path):
    folder = _folder(data_root, "odd")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS twice LOCATION '{tmp_path}/db'")
    staging = tables.read_staging(spark, folder)
    first = Counter(rows(jobs.refresh_warehouse(staging, "twice.weather_staging").toArrow()))
    second = Counter(rows(jobs.refresh_warehouse(staging, "twice.weather_staging").toArrow()))
    assert first == second
    assert sum(first.values()) == models.dedup_observations(staging).count()


def test_replayed_topic_leaves_the_fact_unchanged(spark, data_root):
    folder = _folder(data_root)
    once = queries.stream_to_staging(spark, folder)
    twice = once.unionByName(queries.stream_to_staging(spark, folder))
    fact = lambda s: Counter(rows(models.fact_weather(
        models.daily_weather(models.warehouse_rows(s)), models.city_dimension(models.warehouse_rows(s))).toArrow()))
    assert fact(once) == fact(twice)


def test_ingest_counts_every_observation_once(spark, data_root, tmp_path):
    folder = _folder(data_root, "odd")
    responses, gazetteer = tables.read_responses(spark, folder), tables.read_gazetteer(spark, folder)
    result = jobs.ingest_archive(responses, gazetteer, str(tmp_path / "topic"), str(tmp_path / "rejected"))
    total = jobs.archive_observations(responses, gazetteer).count()
    assert result.sent + result.rejected == total
    assert spark.read.parquet(str(tmp_path / "topic")).count() == result.sent
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == result.rejected


def test_month_partitioned_warehouse_gives_the_same_models_and_prunes(spark, data_root, tmp_path):
    folder = _folder(data_root, "odd")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS monthly LOCATION '{tmp_path}/db'")
    staging = tables.read_staging(spark, folder)
    jobs.refresh_warehouse(staging, "monthly.weather_staging", partition_by_month=True)
    fact = jobs.build_models(spark, "monthly.weather_staging", "monthly")
    w = models.warehouse_rows(staging)
    expected = models.fact_weather(models.daily_weather(w), models.city_dimension(w))
    assert Counter(rows(fact.toArrow())) == Counter(rows(expected.toArrow()))
    feb = spark.table("monthly.weather_staging").where("local_month = '2024-02'")
    plan = feb._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(local_month" in plan
    assert feb.count() == w.where("date >= '2024-02-01' and date < '2024-03-01'").count()
