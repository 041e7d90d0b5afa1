"""Property tests on generated rows: decoding an encoded row returns it; CSV export round-trips."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import canon
from wxhouse.operators.messages import decode_messages, encode_messages
from wxhouse.schemas import DOUBLE, INT, LOCAL_TIME, OBSERVATION_FIELDS, STRING, UTC_TIME, staging_schema
from wxhouse.sources.csvfiles import read_csv, write_csv

UTC = dt.timezone.utc

doubles = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True, width=64),
    st.sampled_from([0.0, -0.0, 0.1, 1e-300, 1.7976931348623157e308]),
)
ints = st.integers(min_value=-(2**31), max_value=2**31 - 1)
texts = st.text(min_size=0, max_size=40)
instants = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 1, 1)).map(
    lambda d: d.replace(microsecond=0, tzinfo=UTC)
)
clocks = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 1, 1)).map(
    lambda d: d.replace(microsecond=0)
)


def field_strategy(name, kind):
    if name == "location_id":
        return st.integers(min_value=0, max_value=99999)
    return {DOUBLE: doubles, INT: ints, STRING: texts, UTC_TIME: instants, LOCAL_TIME: clocks}[kind]


observation = st.tuples(*[field_strategy(n, k) for n, k in OBSERVATION_FIELDS])


def _canon(r):
    return tuple(canon(v) for v in r)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(observation, min_size=1, max_size=40))
def test_decoding_an_encoded_row_returns_it(spark, rows):
    df = spark.createDataFrame([(None, *r) for r in rows], staging_schema())
    encoded = encode_messages(df, keep=list(df.columns)[1:])
    msgs = encoded.selectExpr("cast(key as binary) as key", "cast(value as binary) as value")
    back = decode_messages(msgs).collect()
    expected = sorted((_canon(r) for r in rows), key=repr)
    got = sorted((_canon(tuple(r)[1:]) for r in back), key=repr)
    assert got == expected
    keys = sorted(r["key"] for r in back)
    assert all(len(k) >= 17 and k.isdigit() for k in keys)


nullable = lambda s: st.one_of(st.none(), s)
staging_row = st.tuples(nullable(texts), *[nullable(field_strategy(n, k)) for n, k in OBSERVATION_FIELDS])


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(staging_row, min_size=1, max_size=30))
def test_csv_export_round_trips(spark, tmp_path_factory, rows):
    df = spark.createDataFrame(list(rows), staging_schema())
    path = str(tmp_path_factory.mktemp("csv") / "export")
    write_csv(df, path)
    back = read_csv(spark, path, staging_schema()).collect()
    # The null marker cannot be told apart from a text that is exactly the marker.
    ok = [r for r in rows if not any(isinstance(v, str) and v == "\\N" for v in r)]
    if len(ok) == len(rows):
        assert sorted((_canon(r) for r in back), key=repr) == sorted((_canon(r) for r in rows), key=repr)
    assert len(back) == len(rows)


def test_round_trips_hold_under_a_daylight_saving_session_zone(spark, tmp_path):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        clocks = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 11, 3, 1, 30), dt.datetime(2024, 3, 10, 3, 0)]
        instants = [dt.datetime(2024, 3, 10, 7, 30, tzinfo=UTC), dt.datetime(2024, 11, 3, 5, 30, tzinfo=UTC),
                    dt.datetime(2024, 11, 3, 6, 30, tzinfo=UTC)]
        base = [0.5, 50.0, 1.0, 2.0, 0.0, 3, 1.0, 2.0, 10.0, 20.0, 1, 0.0, 7, 35.0, 139.0, 10.0, "X", "EST", -18000]
        rows = [(instants[i], *base, clocks[i]) for i in range(3)]
        df = spark.createDataFrame([(None, *r) for r in rows], staging_schema())
        encoded = encode_messages(df).selectExpr("cast(key as binary) as key", "cast(value as binary) as value")
        back = sorted((_canon(tuple(r)[1:]) for r in decode_messages(encoded).collect()), key=repr)
        assert back == sorted((_canon(r) for r in rows), key=repr)
        path = str(tmp_path / "export")
        write_csv(df, path)
        again = sorted((_canon(tuple(r)) for r in read_csv(spark, path, staging_schema()).collect()), key=repr)
        assert again == sorted((_canon(tuple(r)) for r in df.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
