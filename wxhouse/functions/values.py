"""Numeric conversions for readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def widen_float(value) -> Column:
    """A 32-bit float as the double of its shortest decimal text (3.7 stays 3.7, NaN stays NaN)."""
    return _col(value).cast("string").cast("double")


def truncate_code(value) -> Column:
    """A float code truncated toward zero to an int; NaN or out of range gives null."""
    return _col(value).try_cast("int")


def nan_to_null(value) -> Column:
    """NaN becomes null; other values are unchanged."""
    c = _col(value)
    return F.when(~F.isnan(c), c)


def round_measure(value) -> Column:
    """Round to 2 places, halves away from zero; adding 0.0 turns -0.0 into 0.0."""
    return F.round(_col(value), 2) + F.lit(0.0)


def utf8_text(value) -> Column:
    """Bytes as UTF-8 text; null (not an error) when the bytes are not valid UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)
