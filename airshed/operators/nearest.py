"""Nearest point on the globe for every row, without comparing all pairs.

Points lie in cubes around the globe, each divided into smaller ones.  A row
starts with the few largest cubes and goes down: among the cubes it still
considers, the nearest far side bounds how far its nearest point can be, and
cubes that begin beyond that are dropped.  Distances to cubes are straight
lines through the globe, so neither poles nor the date line are special.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Cubes along each axis, level by level; the smallest are about 6 km wide.
LEVELS = (4, 32, 256, 2048)
AXES = ("x", "y", "z")
# Straight distances (radius 1) that differ by less may belong to equal rounded ones.
SLACK = 1e-8


def great_circle_km(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """Distance on the sphere, precise for near, far and opposite points alike."""
    a, b, turn = F.radians(lat), F.radians(other_lat), F.radians(other_long - long)
    across = F.hypot(F.cos(b) * F.sin(turn), F.cos(a) * F.sin(b) - F.sin(a) * F.cos(b) * F.cos(turn))
    return EARTH_RADIUS_KM * F.atan2(across, F.sin(a) * F.sin(b) + F.cos(a) * F.cos(b) * F.cos(turn))


def _on_sphere(rows: DataFrame) -> DataFrame:
    lat, long = F.radians("lat"), F.radians("long")
    return rows.withColumns({"x": F.cos(lat) * F.cos(long), "y": F.cos(lat) * F.sin(long), "z": F.sin(lat)})


def _cube(size: int) -> Column:
    """Number of the cube that holds a point, with ``size`` cubes along each axis."""
    x, y, z = (F.least(F.floor((F.col(a) + 1) / 2 * size), F.lit(size - 1)) for a in AXES)
    return (x * size + y) * size + z


def _cubes(places: DataFrame, level: int) -> DataFrame:
    """The cubes of a level that hold points, with the box around these, by the cube one level up."""
    above = _cube(LEVELS[level - 1]) if level else F.lit(0).cast("long")
    sides = [f(a).alias(f"{n}_{a}") for a in AXES for n, f in (("low", F.min), ("high", F.max))]
    return places.groupBy(above.alias("above"), _cube(LEVELS[level]).alias("cube")).agg(*sides)


def _begins(side) -> Column:
    gaps = [F.greatest(side(f"low_{a}") - F.col(a), F.col(a) - side(f"high_{a}"), F.lit(0.0)) for a in AXES]
    return F.sqrt(sum(g * g for g in gaps))


def _ends(side) -> Column:
    gaps = [F.greatest(F.abs(side(f"low_{a}") - F.col(a)), F.abs(side(f"high_{a}") - F.col(a))) for a in AXES]
    return F.sqrt(sum(g * g for g in gaps))


def nearest_point(rows: DataFrame, points: DataFrame, key: Sequence[str], point_key: str) -> DataFrame:
    """``key``, the ``point_key`` of each row's nearest point and ``distance_km``.

    ``rows`` and ``points`` have ``lat`` and ``long`` in degrees, none null;
    ``key`` identifies a row.  Distances are compared after rounding to 6
    decimals, ties going to the smallest ``point_key``.  Without points there
    are no rows.
    """
    places = _on_sphere(points.groupBy("lat", "long").agg(F.min(point_key).alias(point_key)))
    # At most 4 x 4 x 4 cubes.
    largest = _cubes(places, 0).collect()
    columns = (*key, "lat", "long", *AXES)
    if not largest:
        return rows.select(*key, F.lit(None).cast("long").alias(point_key), F.lit(None).cast("double").alias("distance_km")).limit(0)
    cubes = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in cube.asDict().items()]) for cube in largest])
    seen = F.transform(cubes, lambda c: F.struct(c["cube"].alias("cube"), _begins(c.getField).alias("begins"), _ends(c.getField).alias("ends")))
    left = _on_sphere(rows).withColumn("seen", seen)
    reach = F.array_min(F.transform("seen", lambda c: c["ends"])) + SLACK
    left = left.withColumn("reach", reach).select(*columns, F.explode(F.filter("seen", lambda c: c["begins"] <= F.col("reach"))).alias("kept"))
    left = left.select(*columns, F.col("kept.cube").alias("above"))
    for level in range(1, len(LEVELS)):
        inner = left.join(_cubes(places, level), "above").withColumns({"begins": _begins(F.col), "ends": _ends(F.col)})
        inner = inner.withColumn("reach", F.min("ends").over(Window.partitionBy(*key)) + SLACK)
        left = inner.where("begins <= reach").select(*columns, F.col("cube").alias("above"))
    near = places.select(_cube(LEVELS[-1]).alias("above"), point_key, F.col("lat").alias("to_lat"), F.col("long").alias("to_long"))
    far = F.round(great_circle_km(F.col("lat"), F.col("long"), F.col("to_lat"), F.col("to_long")), 6)
    found = left.join(near, "above").groupBy(*key).agg(F.min(F.struct(far.alias("distance_km"), point_key)).alias("best"))
    return found.select(*key, f"best.{point_key}", "best.distance_km")
