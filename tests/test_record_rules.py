"""Generated JSON bodies: the Spark validator and decoder agree with the row-by-row model."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import record_model as model
from tests.compare import canon
from wxhouse.operators.messages import decode_messages
from wxhouse.operators.validation import validate_posts
from wxhouse.schemas import OBSERVATION_FIELDS, OBSERVATION_NAMES

numeric_text = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.sampled_from(["2.5", " 2.5 ", "+1", "-7", "1e3", ".5", "5.", "inf", "-Infinity", "NaN", "nan", "007",
                     "1.5d", "0x10", "1,5", "", "abc", "3.0", "true"]),
)
value = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=True, allow_infinity=True),
    st.sampled_from([1.0, -3.0, 2.5, 0.0, 1e20]),
    numeric_text,
    st.text(max_size=12),
    st.lists(st.integers(), max_size=2),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(), max_size=2),
)


@st.composite
def bodies(draw):
    kind = draw(st.sampled_from(["object"] * 8 + ["array", "number", "broken", "empty"]))
    if kind == "array":
        return "[1, 2]"
    if kind == "number":
        return "5"
    if kind == "broken":
        return '{"date_UTC": "2024-01'
    if kind == "empty":
        return "{}"
    obj = {}
    for name, _ in OBSERVATION_FIELDS:
        if draw(st.integers(0, 9)) == 0:
            continue
        obj[name] = draw(value)
    if draw(st.booleans()):
        obj["extra"] = draw(st.text(max_size=20))
    return json.dumps(obj)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bodies(), min_size=20, max_size=60))
def test_validator_agrees_with_model(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "post_id long, body string")
    got = {r["post_id"]: r for r in validate_posts(df).collect()}
    for i, text in enumerate(texts):
        errors, record = model.validate(text)
        assert list(got[i]["errors"]) == errors, (text, list(got[i]["errors"]), errors)
        if record is not None:
            for name in OBSERVATION_NAMES:
                assert canon(got[i][name]) == canon(record[name]), (text, name)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bodies(), min_size=20, max_size=60))
def test_decoder_agrees_with_model(spark, texts):
    rows = [(f"k{i}".encode(), t.encode()) for i, t in enumerate(texts)]
    got = {r["key"]: tuple(r) for r in decode_messages(spark.createDataFrame(rows, "key binary, value binary")).collect()}
    for k, v in rows:
        expected = tuple(canon(x) for x in model.decode(k, v))
        actual = tuple(canon(x) for x in got[k.decode()])
        assert actual == expected, (v, actual, expected)
