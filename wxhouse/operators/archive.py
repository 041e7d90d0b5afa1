"""Archive responses: time axes, shape checks, unnesting and normalization.

A response holds one location's hourly series as 12 parallel float arrays
over a half-open axis ``[time, time_end)`` with step ``interval`` (epoch
seconds). All work here is row-local (projections and generators), so it
runs where the responses are read, with no shuffle; only the place-name
lookup joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxhouse.functions.timefns import axis_length, local_clock, time_axis as _time_axis
from wxhouse.functions.values import truncate_code, utf8_text, widen_float
from wxhouse.operators.joins import join_lookup
from wxhouse.schemas import CODE_VARIABLES, HOURLY_VARIABLES, OBSERVATION_NAMES


def _n() -> Column:
    return axis_length(F.col("hourly.time"), F.col("hourly.time_end"), F.col("hourly.interval"))


def _array(i: int) -> Column:
    return F.try_element_at(F.col("hourly.variables"), F.lit(i + 1))


def _bad_flags(n: Column) -> list[Column]:
    return [~F.coalesce(F.size(_array(i)) == n, F.lit(False)) for i in range(len(HOURLY_VARIABLES))]


def time_axis(responses: DataFrame) -> DataFrame:
    """response_id and its hourly instants, end excluded; an empty list for an empty axis."""
    return responses.select(
        "response_id",
        _time_axis(F.col("hourly.time"), F.col("hourly.time_end"), F.col("hourly.interval")).alias("hours"),
    )


def with_shape_check(responses: DataFrame) -> DataFrame:
    """Adds ``expected_hours`` and ``bad_variables`` (names of arrays whose length differs)."""
    n = _n()
    names = [
        F.when(flag, F.lit(name)) for flag, name in zip(_bad_flags(n), HOURLY_VARIABLES)
    ]
    return responses.withColumns({
        "expected_hours": n,
        "bad_variables": F.filter(F.array(*names), lambda x: x.isNotNull()),
    })


def malformed_responses(responses: DataFrame) -> DataFrame:
    """Responses whose variable arrays do not all have the axis length."""
    checked = with_shape_check(responses)
    return checked.where(F.size("bad_variables") > 0).select("response_id", "expected_hours", "bad_variables")


def well_formed(responses: DataFrame) -> DataFrame:
    """Responses whose 12 arrays all have the axis length (an empty axis with empty arrays included)."""
    n = _n()
    ok = F.lit(True)
    for flag in _bad_flags(n):
        ok = ok & ~flag
    return responses.where(ok)


def hourly_unnest(responses: DataFrame, keep: Iterable[str] = ("response_id", "location_id")) -> DataFrame:
    """One row per (well-formed response, hour): ``keep`` columns, pos, date_UTC and the 12 raw values.

    The arrays are zipped and exploded with their position; values stay 32-bit
    floats, NaN kept.
    """
    keep = list(keep)
    zipped = well_formed(responses).select(
        *keep,
        F.col("hourly.time").alias("_t0"),
        F.col("hourly.interval").alias("_step"),
        F.arrays_zip(*[_array(i).alias(v) for i, v in enumerate(HOURLY_VARIABLES)]).alias("_z"),
    )
    exploded = zipped.select(*keep, "_t0", "_step", F.posexplode("_z").alias("pos", "_v"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.timestamp_seconds(F.col("_t0") + F.col("pos").cast("long") * F.col("_step")).alias("date_UTC"),
        *[F.col("_v")[v].alias(v) for v in HOURLY_VARIABLES],
    )


def may_have_nulls(responses: DataFrame) -> DataFrame:
    """The responses that can give an observation with a null field; all others give complete ones.

    Nulls come from a null column or reading, a zone that is not UTF-8, or a code
    that is no 32-bit whole number, such as NaN.
    """
    columns = ["location_id", "latitude", "longitude", "elevation", "UtcOffsetSeconds", "hourly.time", "hourly.interval"]
    found = reduce(or_, [F.col(c).isNull() for c in columns]) | utf8_text(F.col("timezone")).isNull()
    for i, variable in enumerate(HOURLY_VARIABLES):
        # Spark sorts NaN above all other numbers, so the comparison finds it too.
        misfit = (lambda x: x.isNull() | (F.abs(x) >= 2.0**31)) if variable in CODE_VARIABLES else (lambda x: x.isNull())
        found |= F.coalesce(F.exists(_array(i), misfit), F.lit(True))
    return responses.where(found)


def normalize_observations(responses: DataFrame, places: DataFrame,
                           offset_seconds: int | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """The 21-column hourly observations of the well-formed responses.

    ``places`` names each response location: columns ``location_id``,
    ``latitude``, ``longitude`` (as returned in the response) and ``city``
    (see :func:`wxhouse.operators.geo.reverse_geocode`); it has one row per
    distinct location, so it is joined by broadcast after a size check and
    the responses with their arrays are not shuffled. Floats are widened
    through their shortest text, codes truncated toward zero (NaN gives
    null), the zone abbreviation decoded as UTF-8 (malformed bytes give null,
    so validation sets the row aside), and the local clock is the UTC
    instant shifted by the row's offset, or by ``offset_seconds`` when given.
    Columns of the responses named in ``keep`` come first.
    """
    key = ["location_id", "latitude", "longitude"]
    named = join_lookup(well_formed(responses), places.select(*key, "city"), key, "left")
    rows = hourly_unnest(
        named,
        keep=[*keep, "location_id", "latitude", "longitude", "elevation", "city", "timezone", "UtcOffsetSeconds"],
    )
    offset = F.col("UtcOffsetSeconds") if offset_seconds is None else F.lit(offset_seconds)
    columns = {
        "date_UTC": F.col("date_UTC"),
        **{
            v: (truncate_code(v) if v in CODE_VARIABLES else widen_float(v))
            for v in HOURLY_VARIABLES
        },
        "location_id": F.col("location_id"),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "elevation": F.col("elevation"),
        "city": F.coalesce(F.col("city"), F.lit("")),
        "timezone": utf8_text(F.col("timezone")),
        "UtcOffsetSeconds": F.col("UtcOffsetSeconds"),
        "date": local_clock(F.col("date_UTC"), offset),
    }
    return rows.select(*keep, *[columns[n].alias(n) for n in OBSERVATION_NAMES])


def select_observation_range(observations: DataFrame, start: dt.date, end: dt.date,
                             locations: Iterable[int] | DataFrame | None = None,
                             variables: Iterable[str] | None = None,
                             keep: Iterable[str] = ("key", "location_id", "date")) -> DataFrame:
    """Observations on local days ``start`` .. ``end`` (both included) at chosen locations.

    The day range is a range on the zone-less ``date`` column, so it reaches
    the Parquet scan as a pushed filter. ``locations`` is a list of ids or a
    DataFrame with ``location_id`` (a semi join); None keeps all.
    """
    lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(end + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    df = observations.where((F.col("date") >= lo) & (F.col("date") < hi))
    if isinstance(locations, DataFrame):
        df = df.join(locations.select("location_id"), "location_id", "left_semi")
    elif locations is not None:
        df = df.where(F.col("location_id").isin(list(locations)))
    cols = list(keep) + list(variables if variables is not None else HOURLY_VARIABLES)
    return df.select(*cols)
