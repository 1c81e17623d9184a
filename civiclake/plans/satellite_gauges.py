"""How well the satellite's rain rate agrees with gauges on the ground."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.columns import parse_decimal, parse_not_negative, parse_time_of_day
from civiclake.operators.space import known_position, within_km
from civiclake.operators.timeline import latest_at
from civiclake.plans import rain
from civiclake.plans.networks import STATE_RAIN_SQL
from civiclake.session import use_utc
from civiclake.sources.scan import read_feed

# A station is compared with the mean of the cells this near to it.
NEAR_KM = 6.0


def satellite_gauge_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per station of the state network and month: pairs of values, their means, and the root mean squared difference.

    A scan is paired with the station's latest hourly rain of the hour after it.
    Only cells near a station are compared and de-duplicated, found through cubes
    of space rather than by comparing every cell with every station. The pairs of a
    station and a cell, a few per station, are sent to the grid's rows; the grid
    itself, whose files are far smaller than its rows, never leaves its tasks whole.
    """
    use_utc(spark)
    feed = read_feed(spark, root, "rain_partner_feed").where("rede = 'estado'")
    coordinate = lambda name: parse_decimal(name, allow_nan=False).alias(name)
    stations = feed.where(F.col("id_estacao").isNotNull()).select("id_estacao", coordinate("latitude"), coordinate("longitude")).distinct()
    stations = stations.where(known_position("latitude", "longitude"))

    grid = read_feed(spark, root, "satellite_grid_feed")
    cell = [parse_decimal(name, allow_nan=False).alias(f"place_{name}") for name in ("latitude", "longitude")]
    near = within_km(stations, grid.select(*cell).distinct().dropna(), NEAR_KM).drop("distancia_km")
    scans = grid.withColumnsRenamed({"latitude": "cell_latitude", "longitude": "cell_longitude"}).select(
        "*", *[parse_decimal(f"cell_{name}", allow_nan=False).alias(f"place_{name}") for name in ("latitude", "longitude")]
    )
    scan = F.concat_ws(" ", "data_particao", parse_time_of_day("horario")).try_cast("timestamp_ntz").alias("scan")
    rate = parse_not_negative("rrqpe").alias("rate")
    place = ["place_latitude", "place_longitude"]
    beside = scans.where(parse_time_of_day("horario").isNotNull()).join(F.broadcast(near.select(*place).distinct()), place, "left_semi")
    seen = beside.distinct().join(F.broadcast(near), place)
    station = ["id_estacao", "latitude", "longitude"]
    satellite = seen.select(*station, scan, rate).where(F.col("rate").isNotNull() & ~F.isnan("rate")).groupBy(*station, "scan").agg(F.avg("rate").alias("rate"))

    hourly = F.col("acumulado_chuva_1_h").alias("rained")
    gauges = rain.clean_rain_state(feed).select("id_estacao", F.col("data_medicao").alias("at"), hourly).where(F.col("rained").isNotNull() & ~F.isnan("rained"))
    hour_later = satellite.withColumn("at", F.col("scan") + F.expr("INTERVAL 1 HOUR"))
    pairs = latest_at(hour_later, gauges, "id_estacao", "at", ["rained"]).where(F.col("reading_at") > F.col("scan"))
    return pairs.groupBy(*station, F.trunc("scan", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("pares"),
        F.avg("rate").alias("satelite_mm"),
        F.avg("rained").alias("pluviometro_mm"),
        F.sqrt(F.avg(F.pow(F.col("rate") - F.col("rained"), F.lit(2)))).alias("erro_mm"),
    )


# DuckDB reference SQL over the raw feeds, used by the tests.
_NUMBER = "CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({c} AS DOUBLE) + 0.0 END"
SATELLITE_GAUGE_COMPARISON_SQL = f"""
WITH s AS (
  SELECT DISTINCT id_estacao, {_NUMBER.format(c="latitude")} AS lat, {_NUMBER.format(c="longitude")} AS lon
  FROM rain_partner_feed WHERE rede = 'estado' AND id_estacao IS NOT NULL),
c AS (
  SELECT data_particao + TRY_CAST(horario AS TIME) AS scan, {_NUMBER.format(c="latitude")} AS lat, {_NUMBER.format(c="longitude")} AS lon, {_NUMBER.format(c="rrqpe")} AS rate
  FROM (SELECT DISTINCT * FROM satellite_grid_feed)),
sat AS (
  SELECT id_estacao, s.lat, s.lon, scan, avg(rate) AS rate FROM s JOIN c ON
    2 * 6371 * asin(sqrt(pow(sin(radians(s.lat - c.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(s.lon - c.lon) / 2), 2))) <= {NEAR_KM}
  WHERE rate >= 0 AND s.lat BETWEEN -90 AND 90 AND s.lon BETWEEN -180 AND 180 AND s.lat <> 0 AND s.lon <> 0 GROUP BY ALL),
g AS (SELECT id_estacao, data_medicao AS t, acumulado_chuva_1_h AS rained FROM ({STATE_RAIN_SQL}) WHERE data_medicao IS NOT NULL AND rained IS NOT NULL AND NOT isnan(rained))
SELECT sat.id_estacao, lat AS latitude, lon AS longitude, CAST(date_trunc('month', scan) AS DATE) AS mes, count(*) AS pares,
  avg(rate) AS satelite_mm, avg(rained) AS pluviometro_mm, sqrt(avg(pow(rate - rained, 2))) AS erro_mm
FROM sat ASOF JOIN g ON sat.id_estacao = g.id_estacao AND sat.scan + INTERVAL 1 HOUR >= g.t WHERE g.t > scan GROUP BY ALL
"""
