"""JSON observation records: lenient decoding, strict validation and encoding.

Each body is parsed once per row with ``from_json``. Fields whose JSON type
matters are read as variants, which keep the type of the value (integer,
decimal, double including NaN, string, boolean, null, object, array):

- the strict validator (the producer's rules) reads all 21 fields as
  variants, coerces numeric strings and integral floats, and names every
  field that is missing, null or misfit; text that is not exactly one
  JSON object has no fields at all;
- the lenient reader (the stream consumer) reads numbers with a typed parse
  and only the four text fields as variants, taking a value only when its
  JSON type fits and leaving null otherwise;
- the encoder renders the 21 fields with ``to_json`` and writes non-finite
  readings as bare tokens.

The DataFrame-level functions compute the parse and the per-field probes in
separate projections; the optimizer does not inline an expensive expression
that later expressions use more than once, so no body is parsed twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxhouse.schemas import (
    DOUBLE,
    DOUBLE_FIELDS,
    INT,
    LOCAL_TIME,
    OBSERVATION_FIELDS,
    OBSERVATION_NAMES,
    STRING,
    UTC_TIME,
)
from wxhouse.functions.timefns import format_clock, format_utc_text, parse_local_text, parse_utc_wire_text

BODY_MAP_TYPE = T.MapType(T.StringType(), T.VariantType(), True)
_FIELDS_AS_VARIANTS = T.StructType([T.StructField(n, T.VariantType(), True) for n, _ in OBSERVATION_FIELDS])
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

# A numeric string for a double field: a decimal number with an optional
# exponent, or the words inf / infinity / nan, with optional sign and
# surrounding ASCII white space (space, tab, new line, carriage return, form
# feed, vertical tab); Java-only forms such as "1.5d" or hex floats are not numbers here.
_NUMERIC_TEXT = (
    r"^[ \t\n\r\f\x0B]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))[ \t\n\r\f\x0B]*\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: A name that no text can know; it marks the end of a text that was read as a whole.
_END = f"end-{uuid.uuid4().hex}"


def _single_object(text, kind: T.DataType) -> Column:
    """The text as the first entry of a list of two, if it is exactly one JSON value; see :func:`_object_of`.

    The parser stops after the first value, so the text is put into a list with a
    mark after it. Trailing text, a second object or a missing brace then break
    the list, hide the mark or move it to another place.
    """
    if isinstance(kind, T.StructType):
        kind = T.StructType([*kind.fields, T.StructField(_END, T.BooleanType())])
    whole = F.concat(F.lit("["), _col(text), F.lit(f',{{"{_END}":true}}]'))
    return F.from_json(whole, T.ArrayType(kind), {"allowSingleQuotes": "false"})


def _object_of(parsed: Column) -> Column:
    """The object; null unless the list has only it and the mark."""
    return F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1))[_END].isNotNull(), F.get(parsed, F.lit(0)))


def parse_body(text) -> Column:
    """The top-level JSON object as a map of variants; null when the text is not one object.

    For one-off reads of a few fields (such as the two times of a post).
    """
    return _object_of(_single_object(text, BODY_MAP_TYPE))


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def lenient_value(v: Column, kind: str) -> Column:
    """The value of variant ``v`` for a field of ``kind`` when its JSON type fits, else null.

    A double takes any number (NaN included); an int an integer literal in
    32-bit range; a string a JSON string or the text of a bare number. Times
    are taken as text here.
    """
    t = _json_type(v)
    if kind == DOUBLE:
        return F.when(_is_number(t), F.try_variant_get(v, "$", "double"))
    if kind == INT:
        n = F.try_variant_get(v, "$", "bigint")
        return F.when((t == "BIGINT") & n.between(_INT_MIN, _INT_MAX), n.cast("int"))
    return F.when((t == "STRING") | _is_number(t), F.try_variant_get(v, "$", "string"))


def _value_col(i: int) -> str:
    return f"_v{i}"


def _type_col(i: int) -> str:
    return f"_t{i}"


def with_parsed_fields(df: DataFrame, text, keep: list[str]) -> DataFrame:
    """``keep`` columns plus, per observation field i, its variant ``_v<i>`` and JSON type ``_t<i>``.

    Also ``_object``: whether the text is one JSON object. Only the 21 fields are
    materialized; unknown fields, however long, are skipped by the parser.
    The parse and the type probes are separate projections, so each body is
    parsed once and each value's type is computed once.
    """
    parsed = df.select(
        *keep,
        _single_object(text, _FIELDS_AS_VARIANTS).alias("_p"),
    ).select(*keep, _object_of(F.col("_p")).alias("_b"))
    values = parsed.select(
        *keep,
        F.col("_b").isNotNull().alias("_object"),
        *[F.col("_b")[n].alias(_value_col(i)) for i, n in enumerate(OBSERVATION_NAMES)],
    )
    return values.select(
        *keep,
        "_object",
        *[F.col(_value_col(i)) for i in range(len(OBSERVATION_NAMES))],
        *[F.schema_of_variant(F.col(_value_col(i))).alias(_type_col(i)) for i in range(len(OBSERVATION_NAMES))],
    )


_NUMBER_TOKEN = r"(-?(?:[0-9]+)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity)"


def _number_token(text: Column, name: str, value: Column) -> Column:
    """The literal text of the bare number ``value`` given for field ``name`` in the JSON text.

    Nested objects may hold the same name, so the last token of that value counts.
    """
    found = F.regexp_extract_all(text, F.lit('"' + name + r'"\s*:\s*' + _NUMBER_TOKEN), F.lit(1))
    return F.element_at(F.filter(found, lambda token: token.try_cast("double").eqNullSafe(value)), -1)


_DOUBLES_AS_VARIANTS = T.StructType([T.StructField(n, T.VariantType(), True) for n in DOUBLE_FIELDS])


def _decode_schema() -> T.StructType:
    fields = []
    for name, kind in OBSERVATION_FIELDS:
        if kind == DOUBLE:
            fields.append(T.StructField(name, T.DoubleType(), True))
        elif kind == INT:
            fields.append(T.StructField(name, T.IntegerType(), True))
        else:
            fields.append(T.StructField(name, T.VariantType(), True))
    return T.StructType(fields)


def decode_records(df: DataFrame, text, keep: list[str], parse_times: bool = True) -> DataFrame:
    """Lenient decode of JSON observations into the 21 fields, after the ``keep`` columns.

    A double takes any number (NaN included); an int an integer literal in
    32-bit range; a string a JSON string or the text of a bare number; a
    missing, null or misfit value gives null, and text that is not one JSON
    object gives 21 nulls. With ``parse_times`` the wire time texts become an
    instant and a local clock (any other text gives null); otherwise both
    stay text.

    Numbers are read by a typed parse (the cheap path). The parser also turns
    the strings "NaN" and "Infinity" into numbers, so a record with a non-finite
    double is read again as variants, which tell strings from numbers. Text
    fields are read as variants so that only JSON strings and bare numbers
    are taken; a bare number is given as its literal text in the JSON.
    """
    parsed = df.select(*keep, _col(text).alias("_text"), _single_object(text, _decode_schema()).alias("_p"))
    parsed = parsed.select(*keep, "_text", _object_of(F.col("_p")).alias("_r"))
    odd = F.lit(False)
    for name in DOUBLE_FIELDS:
        odd = odd | F.isnan(F.col("_r")[name]) | (F.abs(F.col("_r")[name]) == F.lit(float("inf")))
    fields = parsed.select(
        *keep,
        "_text",
        F.when(odd, _object_of(_single_object("_text", _DOUBLES_AS_VARIANTS))).alias("_doubles"),
        *[F.col("_r")[n].alias(n) for n in OBSERVATION_NAMES],
        *[F.schema_of_variant(F.col("_r")[n]).alias(f"_t_{n}") for n, k in OBSERVATION_FIELDS
          if k not in (DOUBLE, INT)],
    )
    out = []
    for name, kind in OBSERVATION_FIELDS:
        c = F.col(name)
        if kind == DOUBLE:
            number = _is_number(F.schema_of_variant(F.col("_doubles")[name]))
            c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.when(number, c)).otherwise(c)
        elif kind != INT:
            t = F.col(f"_t_{name}")
            c = F.when(t == "STRING", F.try_variant_get(c, "$", "string")).when(
                _is_number(t), _number_token(F.col("_text"), name, F.try_variant_get(c, "$", "double"))
            )
        out.append(c.alias(name))
    raw = fields.select(*keep, *out)
    if not parse_times:
        return raw
    timed = []
    for n, kind in OBSERVATION_FIELDS:
        c = F.col(n)
        if kind == UTC_TIME:
            c = parse_utc_wire_text(c)
        elif kind == LOCAL_TIME:
            c = parse_local_text(c)
        timed.append(c.alias(n))
    return raw.select(*keep, *timed)


def _probes(i: int, kind: str) -> list[Column]:
    """Typed readings of field i that the strict rules need, each computed once."""
    v = F.col(_value_col(i))
    out = []
    if kind in (DOUBLE, INT):
        out.append(F.try_variant_get(v, "$", "double").alias(f"_d{i}"))
    if kind == INT:
        out.append(F.try_variant_get(v, "$", "bigint").alias(f"_l{i}"))
    out.append(F.try_variant_get(v, "$", "string").alias(f"_s{i}"))
    return out


def _strict(i: int, kind: str) -> tuple[Column, Column]:
    """(fits, coerced value) of field i under the producer's rules."""
    t = F.col(_type_col(i))
    if kind == DOUBLE:
        as_double = F.col(f"_d{i}")
        numeric_text = (t == "STRING") & F.col(f"_s{i}").rlike(_NUMERIC_TEXT) & as_double.isNotNull()
        fits = _is_number(t) | numeric_text
        return fits, F.when(fits, as_double)
    if kind == INT:
        as_double, as_long, text = F.col(f"_d{i}"), F.col(f"_l{i}"), F.col(f"_s{i}")
        integral_number = (
            (t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"))
            & ~F.isnan(as_double)
            & (F.abs(as_double) < F.lit(float("inf")))
            & (as_double == F.floor(as_double))
        )
        digit_string = (t == "STRING") & text.rlike(r"^[+-]?[0-9]+\z")
        value = F.when((t == "BIGINT") | integral_number, as_long).when(digit_string, text.try_cast("long"))
        return value.isNotNull(), value
    fits = t == "STRING"
    return fits, F.when(fits, F.col(f"_s{i}"))


def validate_records(df: DataFrame, text, keep: list[str]) -> DataFrame:
    """Strict validation of JSON observation bodies.

    Adds ``errors`` (the missing, null or misfit fields in wire order;
    ``['body']`` when the text is not one JSON object; empty when valid)
    and the 21 coerced values (ints as 64-bit, times as their text) after
    the ``keep`` columns. A double takes a number or a numeric string; an
    int an integer, an integral float or a digit string, within 64 bits; a
    string only a JSON string. Unknown fields are ignored.
    """
    fields = with_parsed_fields(df, text, keep)
    kinds = [STRING if k in (UTC_TIME, LOCAL_TIME) else k for _, k in OBSERVATION_FIELDS]
    probed = fields.select(
        *keep,
        "_object",
        *[F.col(_type_col(i)) for i in range(len(kinds))],
        *[p for i, k in enumerate(kinds) for p in _probes(i, k)],
    )
    checks, values = [], []
    for i, (name, _) in enumerate(OBSERVATION_FIELDS):
        fits, value = _strict(i, kinds[i])
        checks.append(F.when(~F.coalesce(fits, F.lit(False)), F.lit(name)))
        values.append(value.alias(name))
    errors = F.when(~F.col("_object"), F.array(F.lit("body"))).otherwise(F.array_compact(F.array(*checks)))
    return probed.select(*keep, errors.alias("errors"), *values)


_NON_FINITE_IN_DOUBLE_FIELD = r'("(?:' + "|".join(DOUBLE_FIELDS) + r')":)"(NaN|Infinity|-Infinity)"'


def encode_observation(record: Column | None = None, times_as_text: bool = False) -> Column:
    """One JSON object of the 21 fields from typed staging columns.

    Times are written as 'yyyy-MM-dd HH:mm:ss+00:00' (UTC clock) and
    'yyyy-MM-dd HH:mm:ss' (local clock); numbers as JSON numbers. Non-finite
    doubles come out quoted; :func:`bare_non_finite` turns them into bare
    tokens (see :func:`encode_records`). ``record`` defaults to the current row's
    columns of those names. With ``times_as_text`` both times are already text
    and are written unchanged.
    """
    def field(name: str) -> Column:
        return record[name] if record is not None else F.col(name)

    parts = []
    for name, kind in OBSERVATION_FIELDS:
        c = field(name)
        if kind == UTC_TIME and not times_as_text:
            c = format_utc_text(c)
        elif kind == LOCAL_TIME and not times_as_text:
            c = format_clock(c)
        parts.append(c.alias(name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def bare_non_finite(json_text) -> Column:
    """Unquote "NaN" / "Infinity" / "-Infinity" written for double fields, making them bare tokens.

    The pattern is applied only to texts that contain such a quoted value
    (a substring test), so the usual finite record costs one scan.
    """
    t = _col(json_text)
    suspect = t.contains('"NaN"') | t.contains('Infinity"')
    return F.when(suspect, F.regexp_replace(t, _NON_FINITE_IN_DOUBLE_FIELD, "$1$2")).otherwise(t)


def encode_records(df: DataFrame, keep: list[str], key: Column, times_as_text: bool = False) -> DataFrame:
    """``keep`` columns, ``key`` and ``value`` (the record's JSON) for rows of typed observation columns.

    The JSON text is built in one projection and finished in the next, so it
    is rendered once per row.
    """
    rendered = df.select(*keep, key.alias("key"), encode_observation(times_as_text=times_as_text).alias("_json"))
    return rendered.select(*keep, "key", bare_non_finite(F.col("_json")).alias("value"))


__all__ = [
    "decode_records",
    "bare_non_finite",
    "encode_observation",
    "encode_records",
    "lenient_value",
    "parse_body",
    "validate_records",
    "with_parsed_fields",
]
