"""Requests whose typed name and coordinates are held against the gazetteer."""

import math
import os

import pytest

from wxhouse.operators.geo import check_places
from wxhouse.sources.tables import read_table


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :] and len(b) == len(a) + 1)


def distance(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def expected(requests, places):
    out = {}
    for r in requests:
        name = r["place_name"]
        fits = [] if name is None else [
            (distance((r["latitude"], r["longitude"]), (p["latitude"], p["longitude"])), p["place_id"], p["name"].strip().lower() != name.strip().lower())
            for p in places if p["name"] is not None and one_apart(p["name"].strip().lower(), name.strip().lower())]
        km, place, misspelt = min(fits, default=(None, None, None))
        out[r["request_id"]] = (name, place, km and round(km, 6), misspelt, "unnamed" if name is None else "unknown" if not fits else "right" if km <= 25 else "misplaced")
    return out


def found(requests, places):
    return {r["request_id"]: (r["place_name"], r["place_id"], r["distance_km"] and round(r["distance_km"], 6), r["misspelt"], r["verdict"]) for r in check_places(requests, places).collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requests_equal_brute_force(spark, data_root, scale):
    requests, places = (read_table(spark, os.path.join(data_root, scale), name) for name in ("fetch_requests", "gazetteer"))
    assert found(requests, places) == expected(requests.collect(), places.collect())


def test_one_character_apart(spark):
    # Made-up names: one character more, less, other, at each end, outside the 16-bit characters, and two apart.
    names = ["Oslo", " oslo", "slo", "Osloo", "Os\U0001f600o", "Olso", "", "o", None, "xOslo", "Osl"]
    requests = spark.createDataFrame([(i, n, 1.0, 2.0) for i, n in enumerate(names)], "request_id long, place_name string, latitude double, longitude double")
    places = spark.createDataFrame([(1, "OSLO", 1.0, 2.5), (2, "oslo ", 1.0, 2.1), (3, None, 1.0, 2.0), (4, "", 60.0, 2.0)], "place_id long, name string, latitude double, longitude double")
    assert found(requests, places) == expected(requests.collect(), places.collect())
    assert [found(requests, places)[i][4] for i in (0, 4, 5, 7, 8)] == ["right", "right", "unknown", "misplaced", "unnamed"]
