"""Warehouse rows and the dashboard models.

- ``dedup_observations``: remove rows equal in all 22 staging columns.
  Revised readings that share a key but differ elsewhere all stay.
- ``conform_warehouse_schema``: warehouse names and types.
- ``city_dimension``: distinct location attributes.
- ``daily_weather``: per local day and location, min/max temperatures and
  total precipitation, rounded after aggregating.
- ``fact_weather``: the rollup joined with the dimension on location_id.
- ``dashboard_temperature`` / ``dashboard_precipitation``: per-day series
  over one month and a set of locations.

Aggregations run as partial (map-side) plus final hash aggregates, so
repeated rows and hot locations collapse before the shuffle. The rollup is
aggregated before it is joined, and the join is left to adaptive execution,
which broadcasts the dimension only when its measured size allows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxhouse.functions.keys import key_number
from wxhouse.functions.timefns import local_date, utc_clock
from wxhouse.functions.values import nan_to_null, round_measure
from wxhouse.schemas import (
    DAILY_MEASURES,
    DIMENSION_COLUMNS,
    INT_FIELDS,
    READING_COLUMNS,
    STAGING_COLUMNS,
)


def dedup_observations(staging: DataFrame) -> DataFrame:
    """Distinct rows over all 22 columns (null = null, NaN = NaN, -0.0 = 0.0); no column added or dropped."""
    return staging.select(*STAGING_COLUMNS).distinct()


def conform_warehouse_schema(rows: DataFrame) -> DataFrame:
    """Warehouse names and types for staging rows; no row is removed.

    key: its digits as a 64-bit integer (null when not all digits or out of
    range); integer fields widened to 64 bits; date_UTC as its UTC clock
    (zone-less, whatever the session zone); date unchanged; NaN readings null.
    """
    exprs = {
        "key": key_number(F.col("key")),
        "date_UTC": utc_clock(F.col("date_UTC")),
        **{c: F.col(c).cast("long") for c in INT_FIELDS},
        **{c: nan_to_null(F.col(c)) for c in READING_COLUMNS},
    }
    return rows.select(*[(exprs[c] if c in exprs else F.col(c)).alias(c) for c in STAGING_COLUMNS])


def warehouse_rows(staging: DataFrame) -> DataFrame:
    """Deduplicate first, then conform: rows that conforming makes equal stay separate."""
    return conform_warehouse_schema(dedup_observations(staging))


def city_dimension(warehouse: DataFrame) -> DataFrame:
    """Each distinct (location_id, latitude, longitude, elevation, city, timezone); null = null."""
    return warehouse.select(*DIMENSION_COLUMNS).distinct()


def cities_sorted(warehouse: DataFrame) -> DataFrame:
    """The dimension in ascending location_id order, nulls first."""
    return city_dimension(warehouse).orderBy(F.col("location_id").asc_nulls_first())


def daily_weather(warehouse: DataFrame, *more: Column) -> DataFrame:
    """One row per local day (``Date``) and location_id; nulls form their own groups.

    Max/min of temperature_2m and apparent_temperature and the sum of
    precipitation, each rounded to 2 places after aggregating. Nulls are
    skipped; an all-null group gives null. ``more`` aggregates are added as they are.
    """
    agg = warehouse.groupBy(local_date(F.col("date")).alias("Date"), F.col("location_id")).agg(
        F.max("temperature_2m").alias("MaxTemperature"),
        F.min("temperature_2m").alias("MinTemperature"),
        F.max("apparent_temperature").alias("MaxApparentTemperature"),
        F.min("apparent_temperature").alias("MinApparentTemperature"),
        F.sum("precipitation").alias("AccumPrecipitation"),
        *more,
    )
    return agg.withColumns({m: round_measure(m) for m in DAILY_MEASURES})


def fact_weather(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Rollup rows paired with every dimension row of the same non-null location_id."""
    dim = cities.select("location_id", "city", "latitude", "longitude").where(F.col("location_id").isNotNull())
    return daily.join(dim, "location_id", "inner").select(
        "Date", "location_id", "city", "latitude", "longitude", *DAILY_MEASURES
    )


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First and last day of a 'yyyy-MM' month."""
    first = dt.date.fromisoformat(f"{month}-01")
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def _month_fact(fact: DataFrame, month: str, locations: Iterable[int] | None) -> DataFrame:
    first, last = month_bounds(month)
    df = fact.where(F.col("Date").between(F.lit(first), F.lit(last)))
    if locations is not None:
        df = df.where(F.col("location_id").isin(list(locations)))
    return df


def dashboard_temperature(fact: DataFrame, month: str, locations: Iterable[int] | None = None) -> DataFrame:
    """Per day of ``month``: the max of daily maxima and the min of daily minima across locations."""
    return _month_fact(fact, month, locations).groupBy("Date").agg(
        F.max("MaxTemperature").alias("MaxTemperature"),
        F.min("MinTemperature").alias("MinTemperature"),
    )


def dashboard_precipitation(fact: DataFrame, month: str, locations: Iterable[int] | None = None) -> DataFrame:
    """Per day of ``month``: the sum of daily precipitation across locations (per day, not running)."""
    return _month_fact(fact, month, locations).groupBy("Date").agg(
        F.sum("AccumPrecipitation").alias("AccumPrecipitation")
    )


def hourly_completeness(warehouse: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Per location and local day: rows, distinct hours present, hours missing, and revised hours.

    A revised hour has more than one distinct row (a reading sent again with
    other values). Two partial-then-final aggregations: by hour, then by day.
    """
    hour = F.hour(F.col("date")).alias("_hour")
    per_hour = warehouse.groupBy("location_id", local_date(F.col("date")).alias("Date"), hour).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_day = per_hour.groupBy("location_id", "Date").agg(
        F.sum("_rows").alias("rows"),
        F.count("_hour").alias("hours_present"),
        F.sum(F.when(F.col("_rows") > 1, 1).otherwise(0)).cast("long").alias("revised_hours"),
    )
    return per_day.withColumn("missing_hours", F.greatest(F.lit(hours_per_day) - F.col("hours_present"), F.lit(0)).cast("long"))
