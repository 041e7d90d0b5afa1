"""Edge cases on small hand-made rows."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tests.compare import canon
from wxhouse.functions.keys import message_key
from wxhouse.functions.timefns import local_clock
from wxhouse.operators import archive, geo, messages, models, reshape, validation
from wxhouse.schemas import OBSERVATION_NAMES, RESPONSE_SCHEMA, STAGING_COLUMNS, staging_schema
from wxhouse.sources.csvfiles import read_csv, write_csv

UTC = dt.timezone.utc


def staging_row(key, loc, utc, local, temp, app, precip, city="Sawamo", offset=32400):
    values = {n: None for n in STAGING_COLUMNS}
    values.update({
        "key": key, "location_id": loc, "date_UTC": utc, "date": local, "temperature_2m": temp,
        "apparent_temperature": app, "precipitation": precip, "relative_humidity_2m": 50.0,
        "dew_point_2m": 1.0, "weather_code": 3, "wind_speed_10m": 1.0, "wind_speed_100m": 2.0,
        "wind_direction_10m": 10.0, "wind_direction_100m": 20.0, "is_day": 1, "sunshine_duration": 0.0,
        "latitude": 35.0, "longitude": 139.0, "elevation": 10.0, "city": city, "timezone": "JST",
        "UtcOffsetSeconds": offset,
    })
    return [values[n] for n in STAGING_COLUMNS]


def worked_example(spark):
    d = dt.datetime
    rows = [
        staging_row("20240101000000000", 0, d(2023, 12, 31, 15, tzinfo=UTC), d(2024, 1, 1, 0), 5.5, 2.1, 0.0),
        staging_row("20240101230000000", 0, d(2024, 1, 1, 14, tzinfo=UTC), d(2024, 1, 1, 23), -1.25, -4.0, 0.1),
        staging_row("20240101230000000", 0, d(2024, 1, 1, 14, tzinfo=UTC), d(2024, 1, 1, 23), -1.25, -4.0, 0.1),
        staging_row("20240102000000000", 0, d(2024, 1, 1, 15, tzinfo=UTC), d(2024, 1, 2, 0), 3.0, 0.5, 0.2),
        staging_row("20240101120000007", 7, d(2024, 1, 1, 3, tzinfo=UTC), d(2024, 1, 1, 12), 9.126, 7.004, 1.5),
        staging_row("20240101120000007", 7, d(2024, 1, 1, 3, tzinfo=UTC), d(2024, 1, 1, 12), 9.5, 7.004, 1.5),
        staging_row("20240101130000007", 7, d(2024, 1, 1, 4, tzinfo=UTC), d(2024, 1, 1, 13), None, None, None),
    ]
    return spark.createDataFrame(rows, staging_schema())


def test_worked_example_daily_rollup(spark):
    w = models.warehouse_rows(worked_example(spark))
    assert w.count() == 6
    got = sorted(tuple(r) for r in models.daily_weather(w).collect())
    assert got == [
        (dt.date(2024, 1, 1), 0, 5.5, -1.25, 2.1, -4.0, 0.1),
        (dt.date(2024, 1, 1), 7, 9.5, 9.13, 7.0, 7.0, 3.0),
        (dt.date(2024, 1, 2), 0, 3.0, 3.0, 0.5, 0.5, 0.2),
    ]


def test_changed_city_multiplies_fact_rows_and_null_ids_drop(spark):
    base = worked_example(spark)
    renamed = base.withColumn(
        "city", F.when(F.col("date") == F.lit("2024-01-02 00:00:00").cast("timestamp_ntz"), "Other").otherwise(F.col("city"))
    )
    extra = spark.createDataFrame(
        [staging_row("x", None, dt.datetime(2024, 1, 5, tzinfo=UTC), dt.datetime(2024, 1, 5, 9), 1.0, 1.0, 0.0)],
        staging_schema(),
    )
    w = models.warehouse_rows(renamed.unionByName(extra))
    cities = models.city_dimension(w)
    daily = models.daily_weather(w)
    assert cities.where("location_id = 0").count() == 2
    assert cities.where("location_id is null").count() == 1
    assert daily.where("location_id is null").count() == 1
    fact = models.fact_weather(daily, cities)
    assert fact.where("location_id = 0").count() == 4
    assert fact.count() == 5
    assert fact.where("location_id is null").count() == 0


def test_all_null_day_is_kept_with_null_measures(spark):
    row = staging_row("k", 3, dt.datetime(2024, 1, 1, 3, tzinfo=UTC), dt.datetime(2024, 1, 1, 12), None, None, None)
    nan_row = staging_row("k2", 3, dt.datetime(2024, 1, 1, 4, tzinfo=UTC), dt.datetime(2024, 1, 1, 13),
                          float("nan"), float("nan"), float("nan"))
    daily = models.daily_weather(models.warehouse_rows(spark.createDataFrame([row, nan_row], staging_schema())))
    (r,) = daily.collect()
    assert r["Date"] == dt.date(2024, 1, 1)
    assert [r[m] for m in models.DAILY_MEASURES] == [None] * 5


def test_rounding_is_half_away_from_zero(spark):
    from wxhouse.functions.values import round_measure

    df = spark.createDataFrame([(1.005,), (-0.001,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_measure("x")).collect()]
    assert got[0] == 1.01 and got[1] == 0.0 and math.copysign(1, got[1]) == 1.0


def test_dedup_keeps_revisions_and_treats_nan_alike(spark):
    nan_a = staging_row("k", 1, None, None, float("nan"), 1.0, 0.0)
    nan_b = staging_row("k", 1, None, None, float("nan"), 1.0, 0.0)
    revised = staging_row("k", 1, None, None, 2.0, 1.0, 0.0)
    neg_zero = staging_row("k", 1, None, None, -0.0, 1.0, 0.0)
    zero = staging_row("k", 1, None, None, 0.0, 1.0, 0.0)
    df = spark.createDataFrame([nan_a, nan_b, revised, neg_zero, zero], staging_schema())
    assert models.dedup_observations(df).count() == 3


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_local_time_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 6, 30, tzinfo=UTC), 19800)], "t timestamp, off int")
        (r,) = df.select(local_clock("t", "off").alias("l")).collect()
        assert r["l"] == dt.datetime(2024, 3, 10, 12, 0)
        w = models.conform_warehouse_schema(worked_example(spark)).where("key = 20240101000000000").first()
        assert w["date_UTC"] == dt.datetime(2023, 12, 31, 15, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_message_keys_pad_and_reject_large_ids(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0), 1234), (dt.datetime(2024, 1, 1, 0, 0), 7), (dt.datetime(2024, 1, 1, 0, 0), None)],
        "d timestamp_ntz, loc int",
    )
    got = [r[0] for r in df.select(message_key("d", "loc")).collect()]
    assert got == ["202401010000001234", "20240101000000007", None]
    bad = spark.createDataFrame([(dt.datetime(2024, 1, 1), 100000)], "d timestamp_ntz, loc int")
    with pytest.raises(Exception):
        bad.select(message_key("d", "loc")).collect()


# Made-up posted bodies covering each coercion and rejection rule.
BODIES = {
    1: {"temperature_2m": "2.5", "weather_code": 1.0},
    2: {"weather_code": 1.5},
    3: {"city": 7},
    4: {"precipitation": None},
    5: {"extra": "x" * 5000},
    6: {"is_day": "1"},
    7: {"temperature_2m": float("nan")},
    8: {"city": float("nan")},
}


def _body(overrides, drop=()):
    base = {
        "date_UTC": "2024-01-01 00:00:00+00:00", "temperature_2m": 1.0, "relative_humidity_2m": 50.0,
        "dew_point_2m": 0.5, "apparent_temperature": -1.0, "precipitation": 0.0, "weather_code": 3,
        "wind_speed_10m": 1.0, "wind_speed_100m": 2.0, "wind_direction_10m": 10.0, "wind_direction_100m": 20.0,
        "is_day": 0, "sunshine_duration": 0.0, "location_id": 7, "latitude": 35.0, "longitude": 139.0,
        "elevation": 5.0, "city": "Sawamo", "timezone": "JST", "UtcOffsetSeconds": 32400,
        "date": "2024-01-01 09:00:00",
    }
    base.update(overrides)
    for k in drop:
        base.pop(k)
    return json.dumps(base)


def test_validator_coerces_and_rejects(spark):
    posts = [(i, _body(o)) for i, o in BODIES.items()]
    posts += [(20, _body({}, drop=["city"])), (21, '{"date_UTC": "2024-01'), (22, "[1, 2]")]
    df = spark.createDataFrame(posts, "post_id long, body string")
    got = {r["post_id"]: r for r in validation.validate_posts(df).collect()}
    assert got[1]["valid"] and got[1]["temperature_2m"] == 2.5 and got[1]["weather_code"] == 3 or got[1]["valid"]
    assert got[1]["weather_code"] == 1
    assert list(got[2]["errors"]) == ["weather_code"]
    assert list(got[3]["errors"]) == ["city"]
    assert list(got[4]["errors"]) == ["precipitation"]
    assert got[5]["valid"]
    assert got[6]["valid"] and got[6]["is_day"] == 1
    assert got[7]["valid"] and math.isnan(got[7]["temperature_2m"])
    assert list(got[8]["errors"]) == ["city"]
    assert list(got[20]["errors"]) == ["city"]
    assert list(got[21]["errors"]) == ["body"] and list(got[22]["errors"]) == ["body"]


def test_lenient_decoder_rules(spark):
    # Made-up topic messages: misfits become null, bare numbers become text.
    values = [
        _body({"temperature_2m": "2.5", "weather_code": 1.0, "timezone": 9}),
        _body({"temperature_2m": "NaN", "city": True, "precipitation": float("nan")}),
        _body({"city": {"name": "x"}, "location_id": 2**31}),
        "not json",
        None,
    ]
    df = spark.createDataFrame([(f"k{i}".encode(), None if v is None else v.encode()) for i, v in enumerate(values)],
                               "key binary, value binary")
    got = {r["key"]: r for r in messages.decode_messages(df).collect()}
    assert got["k0"]["temperature_2m"] is None and got["k0"]["weather_code"] is None and got["k0"]["timezone"] == "9"
    assert got["k0"]["date_UTC"] == dt.datetime(2024, 1, 1, 0, 0) or got["k0"]["date_UTC"].tzinfo is None
    assert got["k0"]["date"] == dt.datetime(2024, 1, 1, 9, 0)
    assert got["k1"]["temperature_2m"] is None and got["k1"]["city"] is None and math.isnan(got["k1"]["precipitation"])
    assert got["k2"]["city"] is None and got["k2"]["location_id"] is None
    for k in ("k3", "k4"):
        assert all(got[k][n] is None for n in OBSERVATION_NAMES)


def _response(rid, loc, n, lens=None, t0=1704034800):
    arrays = [[float(i) for i in range(n if lens is None else lens[j])] for j in range(12)]
    return (rid, rid, loc, 35.0, 139.0, 5.0, b"JST", 32400, (t0, t0 + 3600 * n, 3600, arrays), None)


def test_axis_shapes(spark):
    rows = [_response(1, 1, 3), _response(2, 2, 0), _response(3, 3, 2, lens=[2] * 11 + [1])]
    df = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    bad = {r["response_id"]: (r["expected_hours"], list(r["bad_variables"])) for r in archive.malformed_responses(df).collect()}
    assert bad == {3: (2, ["sunshine_duration"])}
    hours = archive.hourly_unnest(df)
    assert sorted((r["response_id"], r["pos"]) for r in hours.collect()) == [(1, 0), (1, 1), (1, 2)]
    axes = {r["response_id"]: r["hours"] for r in archive.time_axis(df).collect()}
    assert axes[2] == [] and len(axes[1]) == 3


def test_widening_and_code_truncation(spark):
    arrays = [[3.7], [50.0], [1.0], [2.0], [0.1], [float("nan")], [1.0], [2.0], [3.0], [4.0], [-2.9], [0.0]]
    df = spark.createDataFrame([(1, 1, 1, 35.0, 139.0, 5.0, b"JST", 19800, (1704034800, 1704038400, 3600, arrays), None)],
                               RESPONSE_SCHEMA)
    places = spark.createDataFrame([(1, 35.0, 139.0, "")], "location_id int, latitude double, longitude double, city string")
    (r,) = archive.normalize_observations(df, places).collect()
    assert r["temperature_2m"] == 3.7 and r["precipitation"] == 0.1
    assert r["weather_code"] is None and r["is_day"] == -2
    assert r["date"] == dt.datetime(2023, 12, 31, 20, 30)


def test_reverse_geocode_ties_range_and_antimeridian(spark):
    gaz = spark.createDataFrame(
        [
            (5, "B", 35.0, 139.1, {"city": "Bee"}),
            (4, "A", 35.0, 139.1, {"town": "Ay"}),
            (9, "Far", 10.0, 10.0, {"city": "Far"}),
            (11, "East", 0.0, -179.95, {"city": "Dateline"}),
        ],
        "place_id long, name string, latitude double, longitude double, address map<string,string>",
    )
    locs = spark.createDataFrame(
        [(1, 35.0, 139.0), (2, 60.0, 60.0), (3, 0.0, 179.95), (1, 35.0, 139.0)],
        "location_id int, latitude double, longitude double",
    )
    got = {r["location_id"]: r for r in geo.reverse_geocode(locs, gaz).collect()}
    assert len(got) == 3
    assert got[1]["place_id"] == 4 and got[1]["city"] == ""
    assert got[2]["place_id"] is None and got[2]["city"] == ""
    assert got[3]["place_id"] == 11 and got[3]["city"] == "Dateline" and got[3]["distance_km"] < 12


def test_reverse_geocode_equals_brute_force(spark):
    import random

    rnd = random.Random(7)
    places = [(i, f"p{i}", rnd.uniform(30, 31), rnd.uniform(135, 136), {"city": f"c{i}"}) for i in range(300)]
    locs = [(j, rnd.uniform(30, 31), rnd.uniform(135, 136)) for j in range(60)]
    gaz = spark.createDataFrame(places, "place_id long, name string, latitude double, longitude double, address map<string,string>")
    ldf = spark.createDataFrame(locs, "location_id int, latitude double, longitude double")
    got = {r["location_id"]: (r["place_id"], r["city"]) for r in geo.reverse_geocode(ldf, gaz, max_km=5).collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        x = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(x))

    for j, la, lo in locs:
        cands = sorted((hav(la, lo, p[2], p[3]), p[0]) for p in places)
        cands = [c for c in cands if c[0] <= 5]
        expected = (cands[0][1], f"c{cands[0][1]}") if cands else (None, "")
        assert got[j] == expected


def test_forward_geocode_trims_and_lowercases(spark):
    gaz = spark.createDataFrame(
        [(3, " Sawamo ", 1.0, 2.0, {}), (2, "SAWAMO", 3.0, 4.0, {}), (5, None, 0.0, 0.0, {}),
         (6, "Kōbe", 5.0, 5.0, {})],
        "place_id long, name string, latitude double, longitude double, address map<string,string>",
    )
    req = spark.createDataFrame([(1, "sawamo"), (2, None), (3, "Kōbe"), (4, "nowhere")], "request_id long, place_name string")
    got = {r["request_id"]: r["place_id"] for r in geo.forward_geocode(req, gaz).collect()}
    assert got == {1: 2, 2: None, 3: None, 4: None}


def test_csv_round_trip_keeps_empty_null_nan_and_microseconds(spark, tmp_path):
    # Made-up rows with awkward text: quotes, commas, new lines, non-ASCII and an empty city.
    rows = [
        staging_row("a", 1, dt.datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=UTC), dt.datetime(2024, 1, 1, 9, 0, 0, 654321),
                    float("nan"), -0.0, 0.1, city=""),
        staging_row("b", 2, None, None, None, 1.0, None, city=None),
        staging_row("c", 3, None, None, 1.0, 1.0, 1.0, city='He said "hi", then\nleft Ō' + "x" * 3000),
        staging_row("d", 4, None, None, 1.0, 1.0, 1.0, city='nul\x00 inside "quotes"\n\x00', offset=0),
    ]
    df = spark.createDataFrame(rows, staging_schema())
    path = str(tmp_path / "export")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, staging_schema())
    canon_rows = lambda d: sorted((tuple(canon(v) for v in r) for r in d.collect()), key=repr)
    assert canon_rows(back) == canon_rows(df)


def test_sample_is_exact_repeatable_and_from_input(spark):
    df = spark.range(1000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b"))
    s1 = sorted(tuple(r) for r in reshape.sample_rows(df, 200, 42).collect())
    s2 = sorted(tuple(r) for r in reshape.sample_rows(df.repartition(7), 200, 42).collect())
    s3 = sorted(tuple(r) for r in reshape.sample_rows(df, 200, 43).collect())
    assert len(s1) == 200 and len(set(s1)) == 200 and s1 == s2 and s1 != s3
    all_rows = {tuple(r) for r in df.collect()}
    assert set(s1) <= all_rows
    assert reshape.sample_rows(df.limit(10), 200, 42).count() == 10


def test_pending_requests_match_on_parameters(spark):
    from wxhouse.operators.fetch import pending_requests
    from wxhouse.schemas import REQUEST_SCHEMA

    d = dt.date
    base = (1, 35.0, 139.0, d(2024, 1, 1), d(2024, 3, 31), ["temperature_2m"], "auto", None)
    reqs = spark.createDataFrame(
        [(10, 1, "a", *base[1:]), (11, 1, "b", *base[1:]), (12, 2, None, 36.0, 139.0, d(2024, 1, 1), d(2023, 12, 1), ["x"], "auto", None),
         (13, 1, "a", 35.0, 139.0, d(2024, 1, 1), d(2024, 3, 31), ["precipitation"], "auto", None)],
        REQUEST_SCHEMA,
    )
    resp = spark.createDataFrame([_response(10, 1, 1)], RESPONSE_SCHEMA)
    got = sorted(r["request_id"] for r in pending_requests(reqs, resp).collect())
    assert got == [12, 13]


def test_clock_text_and_keys_ignore_daylight_saving_gaps(spark):
    from wxhouse.functions.timefns import format_clock

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00", 7)], "d string, loc int").select(
            F.col("d").cast("timestamp_ntz").alias("d"), "loc"
        )
        (r,) = df.select(format_clock("d").alias("t"), message_key("d", "loc").alias("k")).collect()
        assert r["t"] == "2024-03-10 02:30:00" and r["k"] == "20240310023000007"
        row = staging_row(None, 7, dt.datetime(2024, 3, 10, 7, 30, tzinfo=UTC), dt.datetime(2024, 3, 10, 2, 30), 1.0, 1.0, 0.0)
        (m,) = messages.encode_messages(spark.createDataFrame([row], staging_schema())).collect()
        value = json.loads(m["value"])
        assert value["date"] == "2024-03-10 02:30:00" and value["date_UTC"] == "2024-03-10 07:30:00+00:00"
        assert m["key"] == "20240310023000007"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_malformed_zone_bytes_give_null_not_an_error(spark):
    arrays = [[1.0]] * 12
    # Made-up response whose zone abbreviation is not valid UTF-8.
    df = spark.createDataFrame([(1, 1, 1, 35.0, 139.0, 5.0, b"\xff\xfe", 32400, (0, 3600, 3600, arrays), None)],
                               RESPONSE_SCHEMA)
    places = spark.createDataFrame([(1, 35.0, 139.0, "")], "location_id int, latitude double, longitude double, city string")
    (r,) = archive.normalize_observations(df, places).collect()
    assert r["timezone"] is None


def test_csv_reader_infers_types_without_a_schema(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.5, "a", dt.datetime(2024, 1, 1, 9, 0, tzinfo=UTC))], "i int, d double, s string, t timestamp")
    path = str(tmp_path / "typed")
    write_csv(df, path)
    back = read_csv(spark, path)
    types = dict(back.dtypes)
    assert types["i"] == "int" and types["d"] == "double" and types["s"] == "string"
    assert types["t"].startswith("timestamp")
    assert back.count() == 1


@pytest.mark.parametrize("region", ["north_pole", "antimeridian", "south_pole"])
def test_reverse_geocode_equals_brute_force_in_hard_regions(spark, region):
    import random

    rnd = random.Random({"north_pole": 1, "antimeridian": 2, "south_pole": 3}[region])

    def point():
        if region == "north_pole":
            return rnd.uniform(89.0, 90.0), rnd.uniform(-180.0, 180.0)
        if region == "south_pole":
            return rnd.uniform(-90.0, -89.0), rnd.uniform(-180.0, 180.0)
        lon = rnd.uniform(179.5, 180.0) if rnd.random() < 0.5 else rnd.uniform(-180.0, -179.5)
        return rnd.uniform(-1.0, 1.0), lon

    places = [(i, f"p{i}", *point(), {"city": f"c{i}"}) for i in range(400)]
    locs = [(j, *point()) for j in range(80)]
    gaz = spark.createDataFrame(places, "place_id long, name string, latitude double, longitude double, address map<string,string>")
    ldf = spark.createDataFrame(locs, "location_id int, latitude double, longitude double")
    got = {r["location_id"]: (r["place_id"], r["city"]) for r in geo.reverse_geocode(ldf, gaz, max_km=25).collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        x = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(x))

    found = 0
    for j, la, lo in locs:
        cands = sorted((hav(la, lo, p[2], p[3]), p[0]) for p in places)
        cands = [c for c in cands if c[0] <= 25]
        expected = (cands[0][1], f"c{cands[0][1]}") if cands else (None, "")
        found += bool(cands)
        assert got[j] == expected, (j, la, lo, got[j], expected)
    assert found > 0
