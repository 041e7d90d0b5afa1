"""A row-by-row Python model of the record rules, used as a brute-force check.

It states the producer's strict validation and the consumer's lenient
decoding directly with Python's JSON parser, independently of the Spark
expressions under test.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from wxhouse.schemas import DOUBLE, INT, LOCAL_TIME, OBSERVATION_FIELDS, STRING, UTC_TIME

_NUMERIC = re.compile(
    r"[ \t\n\r\f\v]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))[ \t\n\r\f\v]*"
)
_UTC = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00")
_CLOCK = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
_OFFSET = re.compile(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})([+-])(\d{2}):(\d{2})")


class _Float(float):
    """A parsed float that remembers its literal text."""

    raw: str


class _Int(int):
    """A parsed integer that remembers its literal text."""

    raw: str


def _float(text):
    v = _Float(text)
    v.raw = text
    return v


def _int(text):
    v = _Int(text)
    v.raw = text
    return v


def load_object(text):
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_float=_float, parse_int=_int, parse_constant=_float)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _in_64_bits(n: int) -> bool:
    return -(2**63) <= n < 2**63


def strict_field(v, kind):
    """(fits, value) under the producer's rules; integers must fit 64 bits."""
    if v is None:
        return False, None
    if kind == DOUBLE:
        if _is_number(v):
            return True, float(v)
        if isinstance(v, str) and _NUMERIC.fullmatch(v):
            return True, float(v)
        return False, None
    if kind == INT:
        if isinstance(v, bool):
            return False, None
        if isinstance(v, int):
            return _in_64_bits(v), (v if _in_64_bits(v) else None)
        if isinstance(v, float):
            if math.isfinite(v) and v == math.floor(v) and _in_64_bits(int(v)):
                return True, int(v)
            return False, None
        if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v) and _in_64_bits(int(v)):
            return True, int(v)
        return False, None
    return (True, v) if isinstance(v, str) else (False, None)


def validate(body):
    """(errors, coerced record or None)."""
    obj = load_object(body)
    if obj is None:
        return ["body"], None
    errors, record = [], {}
    for name, kind in OBSERVATION_FIELDS:
        k = STRING if kind in (UTC_TIME, LOCAL_TIME) else kind
        fits, value = strict_field(obj.get(name), k)
        if not fits:
            errors.append(name)
        record[name] = value
    return errors, (record if not errors else None)


def parse_utc_wire(text):
    if isinstance(text, str) and _UTC.fullmatch(text):
        try:
            return dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            return None
    return None


def parse_utc_any_offset(text):
    if not isinstance(text, str):
        return None
    m = _OFFSET.fullmatch(text)
    try:
        if m:
            base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
            sign = 1 if m.group(2) == "+" else -1
            off = dt.timedelta(hours=int(m.group(3)), minutes=int(m.group(4)))
            return (base - sign * off).replace(tzinfo=dt.timezone.utc)
        if _CLOCK.fullmatch(text):
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return None


def parse_clock(text):
    if isinstance(text, str) and _CLOCK.fullmatch(text):
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return None


def _number_text(v) -> str:
    return getattr(v, "raw", str(v))


def lenient_field(v, kind):
    if v is None:
        return None
    if kind == DOUBLE:
        return float(v) if _is_number(v) else None
    if kind == INT:
        if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
            return v
        return None
    if isinstance(v, str):
        return v
    return _number_text(v) if _is_number(v) else None


def decode(key_bytes, value_bytes, parse_times=True):
    key = key_bytes.decode("utf-8") if key_bytes is not None else None
    obj = load_object(value_bytes.decode("utf-8") if value_bytes is not None else None) or {}
    row = [key]
    for name, kind in OBSERVATION_FIELDS:
        v = lenient_field(obj.get(name), kind)
        if parse_times and kind == UTC_TIME:
            v = parse_utc_wire(v)
        elif parse_times and kind == LOCAL_TIME:
            v = parse_clock(v)
        row.append(v)
    return tuple(row)


def message_key(local_text: str, location_id: int) -> str:
    digits = local_text.replace("-", "").replace(" ", "").replace(":", "")[:14]
    return digits + f"{location_id:03d}"
