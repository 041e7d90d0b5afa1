"""JSON record queries checked against the row-by-row model in ``record_model``."""

import json
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import record_model as model
from tests.compare import canon, rows
from wxhouse.plans import queries
from wxhouse.schemas import OBSERVATION_NAMES

SCALES = ["sf0.01", "odd"]


def _folder(data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


def _canon_rows(items):
    return Counter(tuple(canon(v) for v in r) for r in items)


@pytest.mark.parametrize("scale", SCALES)
def test_validate_posted_records(spark, data_root, scale):
    folder = _folder(data_root, scale)
    posts = pq.read_table(os.path.join(folder, "posted_records.parquet")).to_pylist()
    expected = {}
    for p in posts:
        errors, _ = model.validate(p["body"])
        expected[p["post_id"]] = (not errors, tuple(errors))
    got = queries.validate_posted_records(spark, folder).toArrow().to_pylist()
    assert len(got) == len(posts)
    mismatches = [
        (r["post_id"], (r["valid"], tuple(r["errors"])), expected[r["post_id"]])
        for r in got
        if (r["valid"], tuple(r["errors"])) != expected[r["post_id"]]
    ]
    assert not mismatches, mismatches[:5]


@pytest.mark.parametrize("scale", SCALES)
def test_delivery_report(spark, data_root, scale):
    folder = _folder(data_root, scale)
    posts = pq.read_table(os.path.join(folder, "posted_records.parquet")).to_pylist()
    expected = Counter()
    for p in posts:
        errors, _ = model.validate(p["body"])
        expected[("sent", "") if not errors else ("rejected", errors[0])] += 1
    got = {(r["status"], r["reason"]): r["posts"] for r in queries.delivery_report(spark, folder).toArrow().to_pylist()}
    assert got == dict(expected)
    assert sum(got.values()) == len(posts)


@pytest.mark.parametrize("scale", SCALES)
def test_produce_messages(spark, data_root, scale):
    folder = _folder(data_root, scale)
    posts = pq.read_table(os.path.join(folder, "posted_records.parquet")).to_pylist()
    expected = {}
    for p in posts:
        errors, rec = model.validate(p["body"])
        if not errors:
            expected[p["post_id"]] = (model.message_key(rec["date"], rec["location_id"]), rec)
    got = queries.produce_messages(spark, folder).toArrow().to_pylist()
    assert {r["post_id"] for r in got} == set(expected)
    for r in got:
        key, rec = expected[r["post_id"]]
        assert r["key"] == key
        value = json.loads(r["value"])
        assert list(value) == OBSERVATION_NAMES
        for name in OBSERVATION_NAMES:
            assert canon(value[name]) == canon(rec[name]), (r["post_id"], name, value[name], rec[name])
            if isinstance(rec[name], int):
                assert isinstance(value[name], int)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_timestamps(spark, data_root, scale):
    folder = _folder(data_root, scale)
    posts = pq.read_table(os.path.join(folder, "posted_records.parquet")).to_pylist()
    expected = []
    for p in posts:
        obj = model.load_object(p["body"])
        if obj is None:
            continue
        expected.append((p["post_id"], model.parse_utc_any_offset(obj.get("date_UTC")), model.parse_clock(obj.get("date"))))
    got = rows(queries.parse_timestamps(spark, folder).toArrow())
    assert Counter(got) == _canon_rows(expected)


def _decoded_expected(folder, parse_times=True):
    msgs = pq.read_table(os.path.join(folder, "topic_messages.parquet")).to_pylist()
    return _canon_rows(model.decode(m["key"], m["value"], parse_times) for m in msgs)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_messages(spark, data_root, scale):
    folder = _folder(data_root, scale)
    got = Counter(rows(queries.decode_messages(spark, folder).toArrow()))
    assert got == _decoded_expected(folder)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", ["stream_to_staging", "stream_decode"])
def test_streams_equal_batch_decode(spark, data_root, name, scale):
    folder = _folder(data_root, scale)
    got = Counter(rows(getattr(queries, name)(spark, folder).toArrow()))
    assert got == _decoded_expected(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_console_stream_keeps_time_text(spark, data_root, scale):
    folder = _folder(data_root, scale)
    got = Counter(rows(queries.console_stream(spark, folder).toArrow()))
    assert got == _decoded_expected(folder, parse_times=False)


@pytest.mark.parametrize("scale", SCALES)
def test_stream_replay_leaves_distinct_rows(spark, data_root, scale):
    folder = _folder(data_root, scale)
    got = Counter(rows(queries.stream_replay(spark, folder).toArrow()))
    assert set(got.values()) == {1}
    assert set(got) == set(_decoded_expected(folder))


@pytest.mark.parametrize("scale", SCALES)
def test_encode_messages_round_trip(spark, data_root, scale):
    folder = _folder(data_root, scale)
    staging = pq.read_table(os.path.join(folder, "staging_rows.parquet")).to_pylist()
    complete = [r for r in staging if all(r[n] is not None for n in OBSERVATION_NAMES)]
    got = queries.encode_messages(spark, folder).toArrow().to_pylist()
    assert len(got) == len(complete)
    decoded = [model.decode(m["key"].encode(), m["value"].encode()) for m in got]
    expected = [tuple([model.message_key(r["date"].strftime("%Y-%m-%d %H:%M:%S"), r["location_id"])] +
                      [r[n] for n in OBSERVATION_NAMES]) for r in complete]
    assert _canon_rows(decoded) == _canon_rows(expected)
    for m in got[:50]:
        assert "NaN" not in m["value"] or '"NaN"' not in m["value"].replace('"city":"NaN"', "")


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_archive_publishes_complete_observations(spark, data_root, scale):
    folder = _folder(data_root, scale)
    obs = queries.normalize_observations(spark, folder).toArrow().to_pylist()
    complete = [o for o in obs if all(o[n] is not None for n in OBSERVATION_NAMES)]
    got = queries.ingest_archive(spark, folder).toArrow().to_pylist()
    assert len(got) == len(complete)
    decoded = [model.decode(m["key"].encode(), m["value"].encode()) for m in got]
    expected = [tuple([model.message_key(o["date"].strftime("%Y-%m-%d %H:%M:%S"), o["location_id"])] +
                      [o[n] for n in OBSERVATION_NAMES]) for o in complete]
    assert _canon_rows(decoded) == _canon_rows(expected)


def test_publish_csv_records_equals_ingest(spark, data_root):
    folder = _folder(data_root, "sf0.01")
    a = queries.publish_csv_records(spark, folder).toArrow().to_pylist()
    b = queries.ingest_archive(spark, folder).toArrow().to_pylist()
    norm = lambda ms: Counter((m["key"], json.dumps(json.loads(m["value"]), sort_keys=True)) for m in ms)
    assert norm(a) == norm(b)


def test_nan_readings_are_bare_tokens(spark):
    from wxhouse.operators.messages import encode_messages
    from wxhouse.schemas import staging_schema
    import datetime as dt

    # Made-up observation with a missing reading and a city literally named "NaN".
    row = [None, dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc), float("nan"), 50.0, 1.0, 2.0, 0.0, 3, 1.0,
           2.0, 10.0, 20.0, 1, 0.0, 7, 35.0, 139.0, 10.0, "NaN", "JST", 32400, dt.datetime(2024, 1, 1, 9, 0)]
    df = spark.createDataFrame([row], staging_schema())
    m = encode_messages(df).first()
    assert m["key"] == "20240101090000007"
    assert '"temperature_2m":NaN' in m["value"]
    assert '"city":"NaN"' in m["value"]
    parsed = json.loads(m["value"])
    assert math.isnan(parsed["temperature_2m"]) and parsed["city"] == "NaN"
    assert parsed["date_UTC"] == "2024-01-01 00:00:00+00:00" and parsed["date"] == "2024-01-01 09:00:00"


def test_observed_counts_equal_the_report(spark, data_root):
    from wxhouse.operators import validation

    folder = _folder(data_root, "odd")
    validated = validation.validate_posts(spark.read.parquet(os.path.join(folder, "posted_records.parquet")))
    counted, obs = validation.delivery_counts(validated)
    counted.write.format("noop").mode("overwrite").save()
    observed = {(r["status"], r["reason"]): r["posts"] for r in validation.report_from_counts(spark, obs.get).collect()}
    aggregated = {(r["status"], r["reason"]): r["posts"] for r in validation.delivery_report(validated).collect()}
    assert observed == aggregated


@pytest.mark.parametrize("scale", SCALES)
def test_arrival_lag_report_counts_match_the_model(spark, data_root, scale):
    folder = _folder(data_root, scale)
    msgs = pq.read_table(os.path.join(folder, "topic_messages.parquet")).to_pylist()
    expected = {}
    for m in msgs:
        row = model.decode(m["key"], m["value"])
        loc, utc = row[OBSERVATION_NAMES.index("location_id") + 1], row[1]
        lag = None if utc is None else (m["timestamp"] - utc).total_seconds() / 3600.0
        e = expected.setdefault(loc, {"messages": 0, "dated": 0, "late": 0, "lags": []})
        e["messages"] += 1
        if lag is not None:
            e["dated"] += 1
            e["late"] += lag > 24.0
            e["lags"].append(lag)
    got = {r["location_id"]: r for r in queries.arrival_lag_report(spark, folder).collect()}
    assert set(got) == set(expected)
    for loc, e in expected.items():
        r = got[loc]
        assert (r["messages"], r["dated"], r["undated"], r["late"]) == (e["messages"], e["dated"], e["messages"] - e["dated"], e["late"])
        if e["lags"]:
            assert math.isclose(r["min_lag_hours"], min(e["lags"])) and math.isclose(r["max_lag_hours"], max(e["lags"]))
            assert min(e["lags"]) <= r["median_lag_hours"] <= r["p95_lag_hours"] <= max(e["lags"])
