"""Reports for the operations centre, built on the curated tables.

They answer who came to an incident and how fast, and where the measuring
networks have gaps. Incidents, agencies and readings meet in joins on their
ids after each side is reduced, so repeated deliveries never multiply rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.columns import canonical_numeric_id, parse_instant, wall_clock
from civiclake.plans import rain, river, weather
from civiclake.session import use_utc
from civiclake.sources.scan import read_feed

CITY_ZONE = "America/Sao_Paulo"
OUTAGE_HOURS = 6


def first_arrivals(activities: DataFrame) -> DataFrame:
    """``id_evento, sigla, data_chegada``: when each agency that acted on an incident first arrived."""
    return activities.groupBy("id_evento", "sigla").agg(F.min(parse_instant("data_chegada")).alias("data_chegada"))


def agency_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of each agency's wait per month, from incident start to first arrival.

    An incident starts when its newest version says, at the earliest if several
    are newest. Months are those of the city's wall clock; pairs without both
    times do not count.
    """
    use_utc(spark)
    start = parse_instant("data_inicio")
    # Greatest creation text first; among its versions the one with the earliest start.
    newest = F.max(F.struct("created_at", start.isNotNull(), -F.unix_micros(start), start.alias("start")))
    starts = read_feed(spark, root, "incident_feed").groupBy("id_evento").agg(newest["start"].alias("start"))
    arrivals = first_arrivals(read_feed(spark, root, "agency_activity_feed").where(F.col("sigla").isNotNull()))
    wait = (F.unix_micros("data_chegada") - F.unix_micros("start")) / 60e6
    pairs = starts.join(arrivals, "id_evento").select(
        "sigla", F.trunc(wall_clock("start", CITY_ZONE).cast("date"), "month").alias("mes"), wait.alias("wait")
    )
    return (
        pairs.where(F.col("wait").isNotNull())
        .groupBy("sigla", "mes")
        .agg(
            F.count(F.lit(1)).alias("incidentes"),
            F.percentile("wait", F.lit(0.5)).alias("mediana_min"),
            F.percentile("wait", F.lit(0.9)).alias("p90_min"),
        )
    )


def incident_agency_callouts(spark: SparkSession, root: str) -> DataFrame:
    """Agencies that each incident's procedure calls for, whether they acted, and when they first arrived.

    The procedure is that of the newest version; if several are newest, each
    one's counts. Ids without a listed procedure have no row.
    """
    use_utc(spark)
    versions = read_feed(spark, root, "incident_feed").select("id_evento", "id_pop", "created_at").distinct()
    newest = versions.groupBy("id_evento").agg(F.max("created_at").alias("created_at"))
    procedures = versions.join(newest, ["id_evento", "created_at"]).select("id_evento", canonical_numeric_id("id_pop").alias("id_pop"))
    called = procedures.join(read_feed(spark, root, "procedure_agency").select("id_pop", "sigla").distinct(), "id_pop").distinct()
    acted = first_arrivals(read_feed(spark, root, "agency_activity_feed")).withColumn("atuou", F.lit(True))
    return called.join(acted, ["id_evento", "sigla"], "left").select(
        "id_evento", "id_pop", "sigla", F.coalesce("atuou", F.lit(False)).alias("atuou"), "data_chegada"
    )


def reading_time(table: DataFrame) -> Column:
    """When a reading was taken: ``data_medicao``, or date and time of day in tables without it."""
    if "data_medicao" in table.columns:
        return F.col("data_medicao")
    return F.when(F.col("horario").isNotNull(), F.concat_ws(" ", "data_particao", "horario").try_cast("timestamp_ntz"))


def reading_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The curated tables of station readings, by name."""
    use_utc(spark)
    return {
        "rain_15min": rain.rain_15min(spark, root),
        "rain_5min": rain.rain_5min(spark, root),
        "rain_network2": rain.rain_network2(spark, root),
        "weather_street": weather.weather_street(spark, root),
        "weather_synoptic": weather.weather_synoptic(spark, root),
        "river_level": river.river_level(spark, root),
    }


def station_outages(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of more than six hours without a reading, per station of the rain, weather and river tables.

    A station that is still silent at its table's newest reading has an open
    stretch, whose end is NULL. Distinct reading times are found before
    stations are gathered, so a station repeated in many deliveries is small.
    """
    readings = [
        table.select(F.lit(name).alias("tabela"), "id_estacao", reading_time(table).alias("inicio")).dropna()
        for name, table in reading_tables(spark, root).items()
    ]
    times = functools.reduce(DataFrame.unionByName, readings).distinct()
    newest = times.groupBy("tabela").agg(F.max("inicio").alias("newest"))
    following = F.lead("inicio").over(Window.partitionBy("tabela", "id_estacao").orderBy("inicio"))
    hours = F.timestamp_diff("SECOND", F.col("inicio"), F.coalesce("fim", "newest")) / 3600
    return (
        times.withColumn("fim", following)
        .join(F.broadcast(newest), "tabela")  # six rows
        .select("tabela", "id_estacao", "inicio", "fim", hours.alias("horas"))
        .where(F.col("horas") > OUTAGE_HOURS)
    )


# DuckDB reference SQL over the raw feeds, used by the tests.
INSTANT_SQL = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST({c} || '+00' AS TIMESTAMPTZ)
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST({c} AS TIMESTAMPTZ) END"""

AGENCY_RESPONSE_TIMES_SQL = f"""
WITH starts AS (
  SELECT id_evento, min({INSTANT_SQL.format(c="data_inicio")}) AS start
  FROM (SELECT *, max(created_at) OVER (PARTITION BY id_evento) AS newest FROM incident_feed) WHERE created_at = newest GROUP BY id_evento),
arrivals AS (
  SELECT id_evento, sigla, min({INSTANT_SQL.format(c="data_chegada")}) AS arrival FROM agency_activity_feed WHERE sigla IS NOT NULL GROUP BY ALL),
waits AS (
  SELECT sigla, CAST(date_trunc('month', start AT TIME ZONE '{CITY_ZONE}') AS DATE) AS mes, (epoch_us(arrival) - epoch_us(start)) / 60e6 AS wait
  FROM starts JOIN arrivals USING (id_evento) WHERE start IS NOT NULL AND arrival IS NOT NULL)
SELECT sigla, mes, count(*) AS incidentes, quantile_cont(wait, 0.5) AS mediana_min, quantile_cont(wait, 0.9) AS p90_min FROM waits GROUP BY ALL
"""

INCIDENT_AGENCY_CALLOUTS_SQL = f"""
WITH newest AS (
  SELECT DISTINCT id_evento, CASE WHEN regexp_full_match(id_pop, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(CAST(round(CAST(id_pop AS DOUBLE)) AS BIGINT) AS VARCHAR) END AS id_pop
  FROM (SELECT *, max(created_at) OVER (PARTITION BY id_evento) AS last FROM incident_feed) WHERE created_at = last),
acted AS (SELECT id_evento, sigla, min({INSTANT_SQL.format(c="data_chegada")}) AS data_chegada FROM agency_activity_feed GROUP BY ALL)
SELECT DISTINCT n.id_evento, n.id_pop, p.sigla, a.id_evento IS NOT NULL AS atuou, a.data_chegada
FROM newest n JOIN procedure_agency p ON n.id_pop = p.id_pop LEFT JOIN acted a ON a.id_evento = n.id_evento AND a.sigla = p.sigla
"""

STATION_OUTAGES_SQL = f"""
WITH readings AS (
  SELECT 'rain_15min' AS tabela, id_estacao, CAST(data_particao AS DATE) + CAST(horario AS TIME) AS t FROM ({rain.CLEANED_RAIN_15MIN_SQL})
  UNION SELECT 'rain_5min', id_estacao, data_medicao FROM ({rain.CLEANED_RAIN_5MIN_SQL})
  UNION SELECT 'rain_network2', id_estacao, data_medicao FROM ({rain.CLEANED_RAIN_NETWORK2_SQL})
  UNION SELECT 'weather_street', id_estacao, data_medicao FROM ({weather.CLEANED_WEATHER_STREET_SQL})
  UNION SELECT 'weather_synoptic', id_estacao, CAST(data_particao AS DATE) + CAST(horario AS TIME) FROM ({weather.CLEANED_WEATHER_SYNOPTIC_SQL})
  UNION SELECT 'river_level', id_estacao, data_medicao FROM ({river.CLEANED_RIVER_LEVEL_SQL})),
gaps AS (
  SELECT tabela, id_estacao, t AS inicio, lead(t) OVER (PARTITION BY tabela, id_estacao ORDER BY t) AS fim, max(t) OVER (PARTITION BY tabela) AS newest
  FROM readings WHERE id_estacao IS NOT NULL AND t IS NOT NULL)
SELECT tabela, id_estacao, inicio, fim, date_diff('second', inicio, coalesce(fim, newest)) / 3600 AS horas
FROM gaps WHERE date_diff('second', inicio, coalesce(fim, newest)) > {OUTAGE_HOURS * 3600}
"""
