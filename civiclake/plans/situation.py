"""What surrounds an incident: rain at its start, cameras nearby, and how many others were open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.columns import parse_decimal, parse_instant, wall_clock
from civiclake.operators.space import known_position, nearest_places
from civiclake.operators.timeline import latest_at, running_total
from civiclake.plans import rain
from civiclake.plans.reports import CITY_ZONE, INSTANT_SQL, reading_time
from civiclake.session import use_utc
from civiclake.sources.scan import read_feed
from civiclake.sources.schemas import RAIN_15MIN_MEASURES

CAMERAS_PER_INCIDENT = 3


def newest_positions(feed: DataFrame, *columns: str) -> DataFrame:
    """``id_evento``, typed position and ``columns`` of every incident's newest version; several rows if versions tie."""
    typed = feed.select(
        "id_evento",
        "created_at",
        parse_instant("data_inicio").alias("data_inicio"),
        parse_decimal("latitude", allow_nan=False).alias("latitude"),
        parse_decimal("longitude", allow_nan=False).alias("longitude"),
    )
    versions = typed.select("id_evento", "created_at", *columns, "latitude", "longitude").distinct()
    newest = versions.groupBy("id_evento").agg(F.max("created_at").alias("created_at"))
    return versions.join(newest, ["id_evento", "created_at"]).drop("created_at").distinct()


def _places(table: DataFrame, *columns: str) -> DataFrame:
    """Distinct places with a known position."""
    typed = table.select(
        *columns,
        parse_decimal("latitude", allow_nan=False).alias("place_latitude"),
        parse_decimal("longitude", allow_nan=False).alias("place_longitude"),
    )
    return typed.where(known_position("place_latitude", "place_longitude")).distinct()


def incident_rain(spark: SparkSession, root: str) -> DataFrame:
    """Rain that the nearest gauge had measured when each incident began.

    The reading is the station's latest at or before the start in the city's
    wall-clock time, however old. Without a known position there is no station,
    and without a known start no reading; the incident stays.
    """
    use_utc(spark)
    incidents = newest_positions(read_feed(spark, root, "incident_feed"), "data_inicio")
    gauges = _places(read_feed(spark, root, "rain_station_registry"), "id_estacao")
    near = nearest_places(incidents.where(known_position("latitude", "longitude")), gauges, 1, ["id_estacao"])
    placed = incidents.join(near.drop("ordem"), ["latitude", "longitude"], "left")
    placed = placed.withColumn("at", wall_clock("data_inicio", CITY_ZONE))
    table = rain.rain_15min(spark, root)
    readings = table.select("id_estacao", reading_time(table).alias("at"), *RAIN_15MIN_MEASURES)
    return latest_at(placed, readings, "id_estacao", "at", RAIN_15MIN_MEASURES).select(
        "id_evento", "data_inicio", "latitude", "longitude", "id_estacao", "distancia_km", F.col("reading_at").alias("data_medicao"), *RAIN_15MIN_MEASURES
    )


def incident_cameras(spark: SparkSession, root: str) -> DataFrame:
    """The three street cameras nearest to each incident, nearest first.

    An incident without a known position, or a city without placed cameras,
    gives one row without a camera.
    """
    use_utc(spark)
    incidents = newest_positions(read_feed(spark, root, "incident_feed"))
    cameras = _places(read_feed(spark, root, "camera_registry"), "id_camera", "endereco_camera")
    placed = incidents.where(known_position("latitude", "longitude"))
    near = nearest_places(placed, cameras, CAMERAS_PER_INCIDENT, ["id_camera", "endereco_camera"])
    return incidents.join(near, ["latitude", "longitude"], "left").select(
        "id_evento", "latitude", "longitude", "ordem", "id_camera", "endereco_camera", "distancia_km"
    )


def open_incidents(spark: SparkSession, root: str) -> DataFrame:
    """How many incidents were open after every moment at which one began or ended.

    An incident lasts from its earliest start to its latest end over all
    versions. Moments are summed first, then counted within days and from day to
    day, so no task holds the whole history.
    """
    use_utc(spark)
    feed = read_feed(spark, root, "incident_feed")
    lasting = feed.groupBy("id_evento").agg(
        F.min(parse_instant("data_inicio")).alias("begin"), F.max(parse_instant("data_fim")).alias("end")
    )
    lasting = lasting.where(F.col("begin").isNotNull() & (F.col("end").isNull() | (F.col("end") > F.col("begin"))))
    moments = lasting.selectExpr("stack(2, begin, 1, end, 0) AS (momento, opens)")
    counts = moments.where(F.col("momento").isNotNull()).groupBy("momento").agg(
        F.sum("opens").alias("iniciadas"), F.sum(1 - F.col("opens")).alias("encerradas")
    )
    changes = counts.withColumn("change", F.col("iniciadas") - F.col("encerradas"))
    return running_total(changes, "momento", "change", "abertas").select("momento", "iniciadas", "encerradas", "abertas")


# DuckDB reference SQL over the raw feeds, used by the tests.
_COORDINATE = "CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({c} AS DOUBLE) + 0.0 END AS {c}"
_POSITION = f"{_COORDINATE.format(c='latitude')}, {_COORDINATE.format(c='longitude')}"
_KNOWN = "coalesce({t}.latitude BETWEEN -90 AND 90 AND {t}.longitude BETWEEN -180 AND 180 AND {t}.latitude <> 0 AND {t}.longitude <> 0, false)"
_APART = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(i.latitude - s.latitude) / 2), 2)
  + cos(radians(i.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(i.longitude - s.longitude) / 2), 2))))"""
_NEWEST = "(SELECT *, max(created_at) OVER (PARTITION BY id_evento) AS newest FROM incident_feed) WHERE created_at = newest"

INCIDENT_RAIN_SQL = f"""
WITH i AS (SELECT DISTINCT id_evento, {INSTANT_SQL.format(c="data_inicio")} AS data_inicio, {_POSITION} FROM {_NEWEST}),
s AS (SELECT DISTINCT id_estacao, {_POSITION} FROM rain_station_registry),
near AS (
  SELECT i.latitude, i.longitude, s.id_estacao, {_APART} AS km
  FROM (SELECT DISTINCT latitude, longitude FROM i WHERE {_KNOWN.format(t="i")}) i, s WHERE {_KNOWN.format(t="s")}
  QUALIFY row_number() OVER (PARTITION BY i.latitude, i.longitude ORDER BY km, s.id_estacao) = 1),
r AS (SELECT *, data_particao + CAST(horario AS TIME) AS at FROM ({rain.CLEANED_RAIN_15MIN_SQL}) WHERE horario IS NOT NULL AND id_estacao IS NOT NULL),
placed AS (SELECT i.*, near.id_estacao, near.km, i.data_inicio AT TIME ZONE '{CITY_ZONE}' AS started FROM i LEFT JOIN near USING (latitude, longitude))
SELECT p.id_evento, p.data_inicio, p.latitude, p.longitude, p.id_estacao, p.km AS distancia_km, r.at AS data_medicao, {", ".join(RAIN_15MIN_MEASURES)}
FROM placed p ASOF LEFT JOIN r ON p.id_estacao = r.id_estacao AND p.started >= r.at
"""

INCIDENT_CAMERAS_SQL = f"""
WITH i AS (SELECT DISTINCT id_evento, {_POSITION} FROM {_NEWEST}),
s AS (SELECT DISTINCT id_camera, endereco_camera, {_POSITION} FROM camera_registry),
near AS (
  SELECT i.latitude, i.longitude, s.id_camera, s.endereco_camera, {_APART} AS km,
    row_number() OVER (PARTITION BY i.latitude, i.longitude ORDER BY {_APART}, s.id_camera) AS ordem
  FROM (SELECT DISTINCT latitude, longitude FROM i WHERE {_KNOWN.format(t="i")}) i, s WHERE {_KNOWN.format(t="s")} QUALIFY ordem <= {CAMERAS_PER_INCIDENT})
SELECT id_evento, latitude, longitude, ordem, id_camera, endereco_camera, km AS distancia_km FROM i LEFT JOIN near USING (latitude, longitude)
"""

OPEN_INCIDENTS_SQL = f"""
WITH lasting AS (
  SELECT min({INSTANT_SQL.format(c="data_inicio")}) AS b, max({INSTANT_SQL.format(c="data_fim")}) AS e FROM incident_feed GROUP BY id_evento),
moments AS (
  SELECT b AS momento, 1 AS opens, 0 AS closes FROM lasting WHERE b IS NOT NULL AND (e IS NULL OR e > b)
  UNION ALL SELECT e, 0, 1 FROM lasting WHERE e > b),
counts AS (SELECT momento, sum(opens) AS iniciadas, sum(closes) AS encerradas FROM moments GROUP BY momento)
SELECT momento, iniciadas, encerradas, sum(iniciadas - encerradas) OVER (ORDER BY momento) AS abertas FROM counts
"""
