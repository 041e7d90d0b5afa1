"""Plan shapes and invariances: no Python evaluation, no cartesian products, pushed filters."""

import os

import pytest

from tests.compare import rows
from wxhouse.plans import queries

PLAN_QUERIES = [
    "fact_weather", "daily_weather", "dashboard_temperature", "normalize_observations",
    "reverse_geocode_locations", "forward_geocode_names", "decode_messages", "delivery_report",
    "parse_timestamps", "select_observation_range", "sample_rows", "pending_fetches", "hourly_unnest",
    "arrival_lag_report", "redelivery_report", "hourly_completeness",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, os.path.join(data_root, "sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_month_filter_reaches_the_scan(spark, data_root):
    df = queries.dashboard_precipitation(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-02-01T00:00)" in plan


def test_range_selection_reads_only_needed_columns(spark, data_root):
    plan = _plan(queries.select_observation_range(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<key:string,temperature_2m:double,precipitation:double,location_id:int,date:timestamp_ntz>" in plan


def test_responses_are_not_shuffled_to_attach_names(spark, data_root):
    plan = _plan(queries.normalize_observations(spark, os.path.join(data_root, "sf0.01")))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("zone,partitions", [("America/Los_Angeles", "3"), ("Asia/Kolkata", "17")])
def test_fact_ignores_session_zone_and_partitioning(spark, data_root, zone, partitions):
    folder = os.path.join(data_root, "sf0.01")
    base = sorted(rows(queries.fact_weather(spark, folder).toArrow()), key=repr)
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        other = sorted(rows(queries.fact_weather(spark, folder).toArrow()), key=repr)
        decoded = sorted(rows(queries.decode_messages(spark, folder).toArrow()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert other == base
    assert decoded == sorted(rows(queries.decode_messages(spark, folder).toArrow()), key=repr)


@pytest.mark.parametrize("name", ["decode_messages", "validate_posted_records", "normalize_observations", "fact_weather",
                                  "conform_warehouse_schema", "message_keys"])
def test_results_do_not_depend_on_ansi_mode(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    base = sorted(rows(getattr(queries, name)(spark, folder).toArrow()), key=repr)
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        other = sorted(rows(getattr(queries, name)(spark, folder).toArrow()), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert other == base
