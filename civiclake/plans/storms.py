"""Storms followed across the infrared images of the satellite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.columns import parse_decimal, parse_time_of_day
from civiclake.operators.components import connected
from civiclake.session import shared_root, use_utc
from civiclake.sources.scan import read_feed

# Cloud tops at most this warm, in kelvin, belong to a storm.
COLD_K = 235.0
# Cells nearer than this in latitude and in longitude touch.
TOUCHING_DEGREES = 0.05
SCAN_MINUTES = 10


def cold_cells(feed: DataFrame) -> DataFrame:
    """``cell, scan, latitude, longitude, cmi`` of every cold cell of every scan, numbered and stored.

    Rows without a valid time, position or value don't count; repeated ones count once, with the lowest value.
    """
    shared_root(feed.sparkSession)
    number = lambda name: parse_decimal(name, allow_nan=False).alias(name)
    scan = F.concat_ws(" ", "data_particao", "horario").try_cast("timestamp_ntz").alias("scan")
    typed = feed.where(parse_time_of_day("horario").isNotNull()).select(scan, *map(number, ("latitude", "longitude", "cmi")))
    cold = typed.where(F.col("cmi") <= COLD_K).dropna().groupBy("scan", "latitude", "longitude").agg(F.min("cmi").alias("cmi"))
    # Stored, because the numbers would change if the rows were computed again.
    return cold.select(F.monotonically_increasing_id().alias("cell"), "*").checkpoint()


def touching_cells(cells: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of cells that touch, in one scan or from one scan to the next.

    Cells are looked up by scan and square of the map, so each is only compared with those around it.
    """
    # Slightly wider than the limit, so that rounding never puts touching cells two squares apart.
    square = lambda name: F.rint(F.col(name) / (1.001 * TOUCHING_DEGREES))
    placed = cells.select("cell", "scan", "latitude", "longitude", square("latitude").alias("row"), square("longitude").alias("column"))
    next_scan = F.col("scan") + F.expr(f"INTERVAL {SCAN_MINUTES} MINUTES")
    looked_at = F.array(F.struct("scan", F.lit(True).alias("same")), F.struct(next_scan.alias("scan"), F.lit(False).alias("same")))
    here = [F.col(name).alias(new) for name, new in (("cell", "a"), ("latitude", "lat"), ("longitude", "lon"))]
    around = placed.select(*here, "row", "column", F.explode(looked_at).alias("at")).select("a", "lat", "lon", "row", "column", "at.*")
    for name in ("row", "column"):
        around = around.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    near = lambda one, other: F.round(F.abs(F.col(one) - F.col(other)), 9) < TOUCHING_DEGREES
    pairs = around.join(placed, ["scan", "row", "column"]).where(near("lat", "latitude") & near("lon", "longitude"))
    return pairs.where("NOT same OR a < cell").select("a", F.col("cell").alias("b"))


def track_storms(feed: DataFrame) -> DataFrame:
    """One row per storm: first and last scan, greatest size, lowest value, and its mean position at both ends.

    A storm is all cold cells that touch, directly or through others; a lone cell is one too.
    """
    cells = cold_cells(feed)
    groups = connected(touching_cells(cells))
    storm = F.coalesce("component", "cell").alias("storm")
    member = cells.join(groups, cells["cell"] == groups["node"], "left").select(storm, "scan", "latitude", "longitude", "cmi")
    scans = member.groupBy("storm", "scan").agg(
        F.count(F.lit(1)).alias("cells"), F.min("cmi").alias("cmi"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")
    )
    return (
        scans.groupBy("storm")
        .agg(
            F.min("scan").alias("inicio"),
            F.max("scan").alias("fim"),
            F.max("cells").alias("celulas_max"),
            F.min("cmi").alias("cmi_min"),
            F.min_by("latitude", "scan").alias("latitude_inicio"),
            F.min_by("longitude", "scan").alias("longitude_inicio"),
            F.max_by("latitude", "scan").alias("latitude_fim"),
            F.max_by("longitude", "scan").alias("longitude_fim"),
        )
        .drop("storm")
    )


def storm_tracks(spark: SparkSession, root: str) -> DataFrame:
    """When each storm began and ended, how large and cold it grew, and where it moved."""
    use_utc(spark)
    return track_storms(read_feed(spark, root, "satellite_infrared_feed"))


# DuckDB reference SQL over the raw feed, used by the tests.
_NUMBER = "CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({c} AS DOUBLE) + 0.0 END"
STORM_TRACKS_SQL = f"""
WITH RECURSIVE typed AS (
  SELECT data_particao + TRY_CAST(horario AS TIME) AS scan, {_NUMBER.format(c="latitude")} AS lat, {_NUMBER.format(c="longitude")} AS lon, {_NUMBER.format(c="cmi")} AS cmi
  FROM satellite_infrared_feed WHERE regexp_full_match(horario, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
cells AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY scan, lat, lon) AS id, * FROM (
    SELECT scan, lat, lon, min(cmi) AS cmi FROM typed WHERE cmi <= {COLD_K} AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL)),
links AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b FROM cells a JOIN (SELECT *, unnest([-{SCAN_MINUTES}, 0, {SCAN_MINUTES}]) AS apart FROM cells) b
    ON a.scan = b.scan + to_minutes(apart) WHERE round(abs(a.lat - b.lat), 9) < {TOUCHING_DEGREES} AND round(abs(a.lon - b.lon), 9) < {TOUCHING_DEGREES}),
reached AS (SELECT id AS a, id AS b FROM cells UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
storms AS (SELECT a AS id, min(b) AS storm FROM reached GROUP BY a),
scans AS (
  SELECT storm, scan, count(*) AS n, min(cmi) AS cmi, avg(lat) AS lat, avg(lon) AS lon FROM cells JOIN storms USING (id) GROUP BY ALL)
SELECT min(scan) AS inicio, max(scan) AS fim, max(n) AS celulas_max, min(cmi) AS cmi_min, arg_min(lat, scan) AS latitude_inicio,
  arg_min(lon, scan) AS longitude_inicio, arg_max(lat, scan) AS latitude_fim, arg_max(lon, scan) AS longitude_fim
FROM scans GROUP BY storm
"""
