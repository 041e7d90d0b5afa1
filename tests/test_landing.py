"""The response store, backfills and repeated runs: what a second run does, and what it leaves alone."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from wxhouse.functions.keys import message_key
from wxhouse.operators.fetch import REQUEST_PARAMETERS, fetch_plan
from wxhouse.operators.landing import from_responses, from_transport, land_responses, read_store
from wxhouse.operators.messages import complete_observations, with_null_fields
from wxhouse.operators.rain import heaviest_rain
from wxhouse.operators.spells import weather_spells
from wxhouse.plans import jobs, queries
from wxhouse.schemas import RESPONSE_SCHEMA, STAGING_COLUMNS
from wxhouse.sources import tables


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def served(requests, responses):
    """{request: lowest response of any request with the same parameters}, and the requests in order."""
    key = {r["request_id"]: tuple(str(r[c]) for c in REQUEST_PARAMETERS) for r in requests}
    best = {}
    for r in responses:
        if r["request_id"] in key:
            k = key[r["request_id"]]
            best[k] = min(best.get(k, r["response_id"]), r["response_id"])
    ordered = sorted(requests, key=lambda r: (r["requested_at"], r["request_id"]))
    return [(r["request_id"], key[r["request_id"]], best.get(key[r["request_id"]])) for r in ordered]


def test_each_parameter_set_is_fetched_once(spark, folder, tmp_path):
    requests, responses = tables.read_requests(spark, folder), tables.read_responses(spark, folder)
    answer, tries = from_responses(requests, responses), []

    def sometimes(asked):  # a made-up archive that answers a part of the requests at each try
        tries.append(asked.count())
        return answer(asked).where(F.pmod(F.hash("asked"), F.lit(3)) <= len(tries) - 1)

    store, failed = str(tmp_path / "store"), str(tmp_path / "failed")
    got = {r[0]: tuple(r)[1:] for r in land_responses(requests, sometimes, store, failed).collect()}
    seen, expected = set(), {}
    for request, key, response in served(requests.collect(), responses.collect()):
        expected[request] = ("failed" if response is None else "reused" if key in seen else "fetched", response)
        seen.add(key)
    assert got == expected
    assert len(tries) == 6 and tries == sorted(tries, reverse=True)
    assert spark.read.parquet(failed).count() == sum(outcome == "failed" for outcome, _ in expected.values())
    stored = read_store(spark, store).select(*RESPONSE_SCHEMA.names)
    kept = {response for _, response in expected.values() if response is not None}
    assert Counter(rows(stored.toArrow())) == Counter(rows(responses.where(F.col("response_id").isin(list(kept))).toArrow()))
    # A second run asks for the failed sets only.
    tries.clear()
    again = {r[0]: tuple(r)[1:] for r in land_responses(requests, sometimes, store).collect()}
    assert again == {k: ("reused" if outcome == "fetched" else outcome, response) for k, (outcome, response) in expected.items()}
    assert tries[0] == len({key for _, key, response in served(requests.collect(), responses.collect()) if response is None})


def test_landing_through_a_transport(spark, folder, tmp_path):
    def transport(request):  # made up: knows even locations only
        if request["location_id"] % 2:
            raise ValueError("no answer")
        return {"latitude": 1.0, "longitude": 2.0, "elevation": 3.0, "timezone": "JST", "UtcOffsetSeconds": 32400, "hourly": {"time": 0, "time_end": 0, "interval": 3600, "variables": []}}

    requests = tables.read_requests(spark, folder).limit(6)
    got = land_responses(requests, from_transport(transport), str(tmp_path / "s"), retries=1).join(requests, "request_id").collect()
    assert len(got) == 6 and all((r["outcome"] == "failed") == bool(r["location_id"] % 2) for r in got)


def test_backfill_adds_each_missing_hour_once(spark, folder, tmp_path):
    responses, gazetteer, staging = tables.read_responses(spark, folder), tables.read_gazetteer(spark, folder), tables.read_staging(spark, folder)
    staging = staging.where("location_id % 3 > 0 or hour(date_UTC) < 20")
    work = str(tmp_path / "work")
    first = Counter(rows(jobs.backfill_missing_hours(responses, gazetteer, staging, work).toArrow()))
    known = {(r[0], r[1]) for r in staging.select("location_id", "date_UTC").collect()}
    found = complete_observations(jobs.archive_observations(responses, gazetteer)).distinct()
    found = found.withColumn("key", message_key(F.col("date"), F.col("location_id"))).select(*STAGING_COLUMNS).toArrow()
    # Instants are compared as Spark returns them, without a zone.
    known_utc = {(location, t and t.replace(tzinfo=None)) for location, t in known}
    new = [(location, t.replace(tzinfo=None)) not in known_utc for location, t in zip(found["location_id"].to_pylist(), found["date_UTC"].to_pylist())]
    assert first == Counter(rows(found.filter(new))) and first
    assert Counter(rows(jobs.backfill_missing_hours(responses, gazetteer, staging, work).toArrow())) == first


def test_repeated_chain_keeps_its_laws(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first, second = sorted(queries.repeat_daily_refresh(spark, folder).collect())
    for r in (first, second):
        assert r["topic_rows"] == r["topic_positions"] == r["staging_rows"]
    assert first["topic_rows"] < second["topic_rows"] and first["warehouse_rows"] <= second["warehouse_rows"]
    fact = queries.daily_refresh(spark, folder)
    assert second["fact_rows"] == fact.count() and second["rollup_rows"] == fact.select("Date", "location_id").distinct().count()


def test_spells_of_made_up_days(spark):
    days = [(1, "2024-01-01", -1.0, 0.0), (1, "2024-01-02", -3.0, 0.5), (1, "2024-01-03", 0.0, 0.25), (1, "2024-01-05", -2.0, None),
            (1, "2024-01-06", None, 0.0), (None, "2024-01-07", -1.0, 0.0), (2, None, -1.0, 0.0), (2, "2024-02-29", 4.0, 0.0), (2, "2024-03-01", 4.0, 0.0)]
    daily = spark.createDataFrame(days, "location_id long, Date string, MinTemperature double, AccumPrecipitation double").withColumn("Date", F.col("Date").cast("date"))
    got = sorted((r[0], r[1], str(r[2]), str(r[3]), *r[4:]) for r in map(tuple, weather_spells(daily).collect()))
    assert got == [
        (1, "dry", "2024-01-01", "2024-01-01", 1, -1.0, 0.0), (1, "dry", "2024-01-06", "2024-01-06", 1, None, 0.0),
        (1, "frost", "2024-01-01", "2024-01-02", 2, -3.0, 0.5), (1, "frost", "2024-01-05", "2024-01-05", 1, -2.0, None),
        (1, "wet", "2024-01-02", "2024-01-03", 2, -3.0, 0.75), (2, "dry", "2024-02-29", "2024-03-01", 2, 4.0, 0.0)]


def test_fetch_plan_covers_each_missing_day_once(spark, folder):
    requests, responses = tables.read_requests(spark, folder), tables.read_responses(spark, folder)
    day = dt.timedelta(days=1)
    wanted = {(r["location_id"], r["start_date"] + day * k) for r in requests.collect() for k in range((r["end_date"] - r["start_date"]).days + 1)}
    hours = jobs.hourly_unnest(responses, keep=["location_id", "UtcOffsetSeconds"])
    landed = hours.select("location_id", F.expr("date_from_unix_date(cast(floor((unix_seconds(date_UTC) + UtcOffsetSeconds) / 86400) as int))")).distinct().collect()
    missing = sorted(wanted - {tuple(r) for r in landed})
    runs = []
    for location, d in missing:
        if runs and runs[-1][0] == location and runs[-1][2] + day == d:
            runs[-1][2] = d
        else:
            runs.append([location, d, d])
    for quota in (10_000, 3):
        expected = [(loc, a, b, (b - a).days + 1, k // quota + 1) for k, (loc, a, b) in enumerate(runs)]
        assert sorted(map(tuple, fetch_plan(requests, responses, quota).collect())) == expected


def test_heaviest_rain_of_made_up_hours(spark):
    rain = {0: 1.0, 1: 0.5, 2: None, 5: 1.5, 6: float("nan"), 30: 2.5, 31: 0.5, 100: 0.1}
    rows_ = [(1, k * 3600, v) for k, v in rain.items()] + [(2, 0, None), (3, 7200, 0.0), (3, 3600, 0.0)]
    hours = spark.createDataFrame(rows_, "location_id int, at long, precipitation double").withColumn("date_UTC", F.timestamp_seconds("at"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in heaviest_rain(hours).select("location_id", "window_hours", F.unix_seconds("start_UTC") / 3600, "precipitation").collect()}
    assert {k: v for k, v in got.items() if k[0] == 1} == {(1, 1): (30, 2.5), (1, 3): (30, 3.0), (1, 6): (0, 3.0), (1, 12): (0, 3.0), (1, 24): (0, 3.0), (1, 72): (0, 6.0)}
    assert {v for k, v in got.items() if k[0] == 3} == {(1, 0.0)} and not any(k[0] == 2 for k in got)


def test_ingest_keeps_every_rejected_observation(spark, folder, tmp_path):
    responses, gazetteer = tables.read_responses(spark, folder), tables.read_gazetteer(spark, folder)
    # Made-up faults: a zone that is no text, a code out of range, a missing reading.
    broken = responses.limit(3).withColumn("timezone", F.unhex(F.lit("FF")))
    code = responses.limit(2).withColumn("hourly", F.col("hourly").withField("variables", F.transform("hourly.variables", lambda v: F.transform(v, lambda x: (x * 0 + 1e12).cast("float")))))
    gap = responses.limit(2).withColumn("hourly", F.col("hourly").withField("variables", F.transform("hourly.variables", lambda v: F.transform(v, lambda x, i: F.when(i != 3, x)))))
    everything = responses.unionByName(broken).unionByName(code).unionByName(gap)
    result = jobs.ingest_archive(everything, gazetteer, str(tmp_path / "topic"), str(tmp_path / "rejected"))
    flagged = with_null_fields(jobs.archive_observations(everything, gazetteer))
    expected = Counter(rows(flagged.where("size(errors) > 0").toArrow()))
    assert Counter(rows(spark.read.parquet(str(tmp_path / "rejected")).toArrow())) == expected
    assert result.rejected == sum(expected.values()) > 0 and result.sent == flagged.where("size(errors) = 0").count()
