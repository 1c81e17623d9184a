"""Nearness on the globe, without comparing every point with every place.

Positions become points on a unit sphere, whose space is cut into cubes. Two
positions no farther apart than a cube's edge lie in the same or in touching
cubes, at any latitude and across the date line. So joins on cubes find all pairs
within a distance, and the nearest places of a point once a cube size is chosen
that surely holds enough of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
# The coarsest cube holds the whole sphere; each level halves the edge, down to about 100 m.
LEVELS = 18
WHOLE = 2.5


def known_position(latitude: Column | str, longitude: Column | str) -> Column:
    """Whether both coordinates are there, in range, and neither is the 0 that stands for unknown."""
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (latitude, longitude))
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & (lat != 0) & (lon != 0), F.lit(False))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance on a sphere of 6371 km (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2))
    arc = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), arc)))


def _point(lat: str, lon: str) -> dict[str, Column]:
    """Where a position lies on the unit sphere, counted from the corner of the coarsest cube."""
    flat = F.cos(F.radians(lat))
    axes = [flat * F.cos(F.radians(lon)), flat * F.sin(F.radians(lon)), F.sin(F.radians(lat))]
    return {name: axis + 1 for name, axis in zip(("_x", "_y", "_z"), axes)}


def _cube(lat: str, lon: str, edge: Column) -> list[Column]:
    """Cube coordinates of a position."""
    return [F.floor(axis / edge).alias(name) for name, axis in _point(lat, lon).items()]


def _touching(frame: DataFrame) -> DataFrame:
    """One row for the cube of each row and for each of the 26 around it."""
    for name in ("_x", "_y", "_z"):
        others = [c for c in frame.columns if c != name]
        frame = frame.select(*others, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])).alias(name))
    return frame


def _edge(level: Column | str) -> Column:
    return F.lit(WHOLE) / F.pow(F.lit(2.0), level)


def within_km(points: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """Pairs of a point and a place at most ``km`` apart, with all columns of both and ``distancia_km``.

    ``points`` have ``latitude, longitude``, ``places`` ``place_latitude,
    place_longitude``; positions must be known ones. The smaller side should be ``points``.
    """
    edge = F.lit(1.001 * km / EARTH_KM)
    near = _touching(points.select("*", *_cube("latitude", "longitude", edge)))
    pairs = near.join(places.select("*", *_cube("place_latitude", "place_longitude", edge)), ["_x", "_y", "_z"])
    apart = distance_km(*map(F.col, ("latitude", "longitude", "place_latitude", "place_longitude")))
    return pairs.drop("_x", "_y", "_z").withColumn("distancia_km", apart).where(F.col("distancia_km") <= km)


def nearest_places(points: DataFrame, places: DataFrame, count: int, order: Sequence[str]) -> DataFrame:
    """The ``count`` nearest places of every distinct position, nearest first as ``ordem``.

    ``points`` have ``latitude, longitude``; ``places`` ``place_latitude,
    place_longitude`` and the columns ``order``, which settle equal distances
    and are returned with ``distancia_km``. Positions must be known ones.

    Any ``count`` places in the cube of a point bound how far its nearest ones can
    be. So each point first takes its tightest bound over all cube sizes, from a
    few places per cube, and then looks only at the cubes within that distance.
    What is sorted and moved is a few places per point, however many there are.
    """
    spot, cube = ["place_latitude", "place_longitude"], ["_level", "_x", "_y", "_z"]
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("_level")

    def first(frame: DataFrame, within: Sequence[str], by: Sequence[str], rank: str) -> DataFrame:
        return frame.withColumn(rank, F.row_number().over(Window.partitionBy(*within).orderBy(*by))).where(F.col(rank) <= count)

    # Of places at the same spot, only the first ones can be among the nearest.
    sized = first(places.select(*spot, *order).distinct(), spot, order, "_rank").drop("_rank").select("*", levels)
    sized = sized.select("*", *_cube(*spot, _edge("_level")))
    some = first(sized.select(*cube, *spot), cube, spot, "_rank").groupBy(*cube).agg(F.collect_list(F.struct(*spot)).alias("_some"))
    asked = points.select("latitude", "longitude").distinct().select("*", levels)
    asked = asked.select("*", *_cube("latitude", "longitude", _edge("_level")))
    apart = lambda lat, lon: distance_km(F.col("latitude"), F.col("longitude"), lat, lon)
    farthest = F.array_max(F.transform("_some", lambda place: apart(place.place_latitude, place.place_longitude)))
    bounds = asked.join(some.where(F.size("_some") == count), cube, "left").groupBy("latitude", "longitude").agg(F.min(farthest).alias("_km"))
    # Fewer places than asked for: all of them count, wherever they are. The margin covers rounding.
    bounds = bounds.withColumn("_km", F.coalesce("_km", F.lit(4 * EARTH_KM)) * 1.000001 + 0.000001)
    reach = F.col("_km") / EARTH_KM
    level = F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.floor(F.log2(F.lit(WHOLE / 2) / reach)).cast("int")))
    around = bounds.select("*", level.alias("_level"))
    for name, axis in _point("latitude", "longitude").items():
        ends = [F.floor((axis + far) / _edge("_level")) for far in (-reach, reach)]
        around = around.select("*", F.explode(F.sequence(*ends)).alias(name))
    # A place has a row per cube size, so the table is larger than it looks to the planner: never sent whole to every task.
    found = around.join(sized.hint("merge"), cube).withColumn("distancia_km", apart(*map(F.col, spot))).where("distancia_km <= _km")
    nearest = first(found.select("latitude", "longitude", "distancia_km", *order), ["latitude", "longitude"], ["distancia_km", *order], "ordem")
    return nearest.select("latitude", "longitude", "ordem", "distancia_km", *order)
