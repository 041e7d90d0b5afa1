"""Place names from a gazetteer: nearest-place (reverse) and by-name (forward) lookups.

Reverse lookup is a distance join. Every point is placed on the unit sphere
and bucketed into cubic cells whose edge is the chord of the search radius;
two points within the radius differ by at most one cell on each axis. The
locations are replicated into their 27 neighbouring cells and equi-joined
with the places on the cell, so the join is a plain hash or sort-merge join
(no cartesian product), works across the antimeridian and near the poles,
and never caps the number of candidates. The great-circle distance is then
computed exactly and the nearest place per location kept with one
``min(struct(distance, place_id, ...))`` aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxhouse.functions.address import address_city, normalized_name

EARTH_RADIUS_KM = 6371.0
DEFAULT_MAX_KM = 25.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def _cell_edge(max_km: float) -> float:
    chord = 2.0 * math.sin(max_km / (2.0 * EARTH_RADIUS_KM))
    return chord * (1.0 + 1e-9) + 1e-12


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def _cells(lat: Column, lon: Column, edge: float) -> list[Column]:
    return [F.floor(c / F.lit(edge)).cast("long") for c in _unit_vector(lat, lon)]


def reverse_geocode(locations: DataFrame, gazetteer: DataFrame, max_km: float = DEFAULT_MAX_KM) -> DataFrame:
    """Nearest gazetteer place within ``max_km`` of each distinct location.

    ``locations`` has ``location_id``, ``latitude`` and ``longitude``. Output:
    one row per distinct triple with ``place_id`` and ``distance_km`` of the
    nearest place (ties to the lower place_id; both null when none is in
    range) and ``city``, that place's address 'city' entry ('' when it has
    none or no place is in range).
    """
    edge = _cell_edge(max_km)
    key = ["location_id", "latitude", "longitude"]
    points = locations.select(*key).distinct()
    cx, cy, cz = _cells(F.col("latitude"), F.col("longitude"), edge)
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    probes = (
        points.withColumns({"_cx": cx, "_cy": cy, "_cz": cz})
        .withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_dz", F.explode(offsets))
        .select(
            *key,
            (F.col("_cx") + F.col("_dx")).alias("_cx"),
            (F.col("_cy") + F.col("_dy")).alias("_cy"),
            (F.col("_cz") + F.col("_dz")).alias("_cz"),
        )
    )
    gx, gy, gz = _cells(F.col("p_lat"), F.col("p_lon"), edge)
    places = gazetteer.select(
        F.col("place_id"),
        F.col("latitude").alias("p_lat"),
        F.col("longitude").alias("p_lon"),
        address_city("address").alias("p_city"),
    ).withColumns({"_cx": gx, "_cy": gy, "_cz": gz})
    candidates = (
        probes.join(places, ["_cx", "_cy", "_cz"], "inner")
        .withColumn("distance_km", haversine_km(F.col("latitude"), F.col("longitude"), F.col("p_lat"), F.col("p_lon")))
        .where(F.col("distance_km") <= F.lit(max_km))
    )
    nearest = candidates.groupBy(*key).agg(
        F.min(F.struct("distance_km", "place_id", "p_city")).alias("_best")
    )
    return points.join(nearest, key, "left").select(
        *key,
        F.col("_best.place_id").alias("place_id"),
        F.col("_best.distance_km").alias("distance_km"),
        F.coalesce(F.col("_best.p_city"), F.lit("")).alias("city"),
    )


def forward_geocode(names: DataFrame, gazetteer: DataFrame, name_col: str = "place_name") -> DataFrame:
    """Match each row's ``name_col`` to gazetteer names (trimmed, lower-cased).

    The gazetteer is first reduced to one winner per normalized name (the
    lowest place_id), so the join has at most one match per row. Adds
    ``place_id``, ``latitude`` and ``longitude``; null when there is no match.
    """
    winners = (
        gazetteer.where(F.col("name").isNotNull())
        .groupBy(normalized_name("name").alias("_norm"))
        .agg(F.min(F.struct("place_id", "latitude", "longitude")).alias("_p"))
    )
    keyed = names.withColumn("_norm", normalized_name(name_col))
    return keyed.join(winners, "_norm", "left").select(
        *[c for c in names.columns],
        F.col("_p.place_id").alias("place_id"),
        F.col("_p.latitude").alias("latitude"),
        F.col("_p.longitude").alias("longitude"),
    )


def _with_deletions(name: str) -> Column:
    """Digests of a name and of what is left of it without any one character."""
    shorter = F.transform(F.sequence(F.lit(0), F.length(name)), lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i), F.substring(name, i + 2, F.length(name)))))
    return F.array_distinct(shorter)


def check_places(requests: DataFrame, gazetteer: DataFrame, max_km: float = DEFAULT_MAX_KM) -> DataFrame:
    """Whether each request's coordinates lie at a place that its ``place_name`` can mean.

    A place fits if the names, trimmed and in lower case, differ in one character
    at most. One row per request with the fitting place nearest its coordinates
    (ties to the lower place_id), its distance, whether the name is ``misspelt``, and
    a ``verdict``: 'unnamed', 'unknown' (no place fits), 'right' or 'misplaced'
    (farther than ``max_km``).

    Two names that differ in one character are equal once one character or none
    is taken from each, so different names meet by an equi-join, and only then places.
    """
    asked = requests.withColumn("_asked", normalized_name("place_name"))
    places = gazetteer.where("name is not null").select(
        normalized_name("name").alias("_name"), F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"), "place_id")
    left = asked.where("_asked is not null").select("_asked").distinct().select("_asked", F.explode(_with_deletions("_asked")).alias("_part"))
    right = places.select("_name").distinct().select("_name", F.explode(_with_deletions("_name")).alias("_part"))
    fitting = left.join(right, "_part").where(F.levenshtein("_asked", "_name") <= 1).select("_asked", "_name").distinct()
    key = ["_asked", "latitude", "longitude"]
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("p_lat"), F.col("p_lon"))
    nearest = (
        asked.select(*key).distinct().join(fitting, "_asked").join(places, "_name")
        .groupBy(*key).agg(F.min(F.struct(distance.alias("distance_km"), "place_id", (F.col("_asked") != F.col("_name")).alias("misspelt"))).alias("_best")))
    verdict = (
        F.when(F.col("place_name").isNull(), "unnamed").when(F.col("_best").isNull(), "unknown")
        .when(F.col("_best.distance_km") <= max_km, "right").otherwise("misplaced"))
    return asked.join(nearest, key, "left").select(
        "request_id", "place_name", "_best.place_id", "_best.distance_km", "_best.misspelt", verdict.alias("verdict"))
