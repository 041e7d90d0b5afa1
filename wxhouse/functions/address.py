"""Gazetteer address helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def address_city(address) -> Column:
    """The address map's 'city' entry exactly as stored, or '' when the map has no 'city' key."""
    a = F.col(address) if isinstance(address, str) else address
    return F.when(F.map_contains_key(a, F.lit("city")), a[F.lit("city")]).otherwise(F.lit(""))


def normalized_name(name) -> Column:
    """A place name for matching: white space trimmed at both ends, letters lower-cased.

    No Unicode normalization is applied, so composed and decomposed forms differ.
    """
    n = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(n, r"(?U)^\s+|\s+$", ""))
