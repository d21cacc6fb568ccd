"""Nearest points against a comparison of all pairs, on places made up for the test."""

from __future__ import annotations

import math
import random

import pytest

from airshed.operators.nearest import EARTH_RADIUS_KM, nearest_point
from airshed.plans.dimensions import locate_gazetteer_records


LINES = "line_no long, tambon_e string, amphoe_e string, changwat_e string, lat string, long string"


def distance(a, b):
    (p, q), (r, s) = ([math.radians(v) for v in x] for x in (a, b))
    x = math.hypot(math.cos(r) * math.sin(s - q), math.cos(p) * math.sin(r) - math.sin(p) * math.cos(r) * math.cos(s - q))
    y = math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(s - q)
    return round(EARTH_RADIUS_KM * math.atan2(x, y), 6)


def places(rng, n):
    odd = [(90.0, 0.0), (-90.0, 50.0), (0.0, 180.0), (0.0, -180.0), (10.0, 179.999), (0.0, 0.0)]
    dense = [(15 + rng.random(), 100 + rng.random()) for _ in range(n)]
    return odd + dense + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n // 4)] + dense[:5]


@pytest.mark.parametrize("everywhere", [True, False])
def test_nearest_equals_all_pairs(spark, everywhere):
    rng = random.Random(3)
    rows = places(rng, 150)
    points = places(rng, 200) if everywhere else [(15.0, 100.0), (15.0, 100.0), (15.5, 100.0)]
    frames = [spark.createDataFrame([(i, *p) for i, p in enumerate(x)], f"{n} long, lat double, long double")
              for x, n in ((rows, "row"), (points, "point"))]
    got = {r.row: (r.distance_km, r.point) for r in nearest_point(*frames, ["row"], "point").collect()}
    want = {i: min((distance(a, b), j) for j, b in enumerate(points)) for i, a in enumerate(rows)}
    assert got.keys() == want.keys()
    for i, (far, point) in want.items():
        assert got[i][0] == pytest.approx(far, abs=2e-6)
        assert got[i][1] == point or distance(rows[i], points[got[i][1]]) == pytest.approx(far, abs=2e-6)


def test_records_without_a_point_are_left_out(spark):
    lines = [(1, "T", "D", " Alpha\t", "1", "1"), (2, "T", "D", " ", "5", "5"), (3, "T", "D", "Beta", "95", "5")]
    records = spark.createDataFrame(
        [(1, 1, " Beta ", 5.0, 5.0), (1, 2, " ", 1.0, 1.0), (1, 3, "Alpha", None, 1.0), (1, 4, "Alpha", 1.0, 181.0)],
        "file_id long, record_no long, changwat_e string, lat double, long double",
    )
    got = locate_gazetteer_records(records, spark.createDataFrame(lines, LINES)).collect()
    assert sorted((r[1], *r[2:5]) for r in got) == [(1, "Beta", 1, "Alpha"), (2, None, 1, "Alpha")]
    none = locate_gazetteer_records(records, spark.createDataFrame(lines[1:], LINES)).collect()
    assert [tuple(r[3:]) for r in none] == [(None, None, None)] * 2
