"""A live board of all stations, kept from the feeds read as streams.

What is stored is each station's distinct reading times, by week. A late reading
then finds the silence it falls into, however late it comes, and repeated files
change nothing. The board itself is folded from one summary per station and day.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.plans import rain, river, weather
from civiclake.plans.reports import OUTAGE_HOURS, reading_time
from civiclake.sources.store import read_monthly
from civiclake.streaming.jobs import read_new_files, stream_distinct

# Each table of readings with its feed and cleaning.
BOARD_TABLES = {
    "rain_15min": ("rain_gauge_feed", rain.clean_rain_15min),
    "rain_5min": ("rain_fast_feed", rain.clean_rain_5min),
    "rain_network2": ("rain_network2_feed", rain.clean_rain_network2),
    "weather_street": ("street_weather_feed", weather.clean_weather_street),
    "weather_synoptic": ("weather_station_feed", weather.clean_weather_synoptic),
    "river_level": ("river_level_feed", river.clean_river_level),
}


def station_board(times: DataFrame) -> DataFrame:
    """Last reading, present silence and earlier silences of every station, from ``tabela, id_estacao, at`` without repeats."""
    station = ["tabela", "id_estacao"]

    def silent(before: str, after: str, order) -> Column:
        apart = F.timestamp_diff("SECOND", F.lag(before).over(order), F.col(after)) > OUTAGE_HOURS * 3600
        return F.coalesce(apart, F.lit(False)).cast("long")

    within = Window.partitionBy(*station, "day").orderBy("at")
    days = times.withColumn("day", F.col("at").cast("date")).withColumn("silences", silent("at", "at", within))
    days = days.groupBy(*station, "day").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("silences").alias("silences"))
    across = Window.partitionBy(*station).orderBy("day")
    board = days.withColumn("silences", F.col("silences") + silent("last", "first", across))
    board = board.groupBy(*station).agg(F.max("last").alias("ultima_leitura"), F.sum("silences").alias("silencios"))
    newest = board.groupBy("tabela").agg(F.max("ultima_leitura").alias("newest"))
    behind = F.timestamp_diff("SECOND", F.col("ultima_leitura"), F.col("newest")) > OUTAGE_HOURS * 3600
    return board.join(F.broadcast(newest), "tabela").select(*station, "ultima_leitura", behind.alias("silenciosa"), "silencios")  # a row per table


def station_board_stream(
    spark: SparkSession, sources: Mapping[str, str], path: str, checkpoint: str, files_per_batch: int | None = None, parallelism: int = 3
) -> DataFrame:
    """Takes in all files that have arrived in ``sources`` (a folder per feed) and returns the board.

    Called again, it goes on where the last run stopped.
    """
    def take_in(name: str) -> DataFrame | None:
        feed, clean = BOARD_TABLES[name]

        def times(batch: DataFrame) -> DataFrame:
            table = clean(batch)
            seen = table.select("id_estacao", reading_time(table).alias("at")).dropna().distinct()
            # Times are few bytes each, so the store divides them by week rather than by day.
            return seen.withColumn("data_particao", F.trunc("at", "week"))

        stream_distinct(read_new_files(spark, sources[feed], feed, files_per_batch), times, "at", f"{path}/{name}", f"{checkpoint}/{name}")
        stored = read_monthly(spark, f"{path}/{name}")
        return None if stored is None else stored.select(F.lit(name).alias("tabela"), "id_estacao", "at")

    # The tables are independent, so their streams run side by side.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        tables = [table for table in pool.map(take_in, BOARD_TABLES) if table is not None]
    if not tables:
        return spark.createDataFrame([], "tabela string, id_estacao string, ultima_leitura timestamp_ntz, silenciosa boolean, silencios long")
    return station_board(functools.reduce(DataFrame.unionByName, tables))


# DuckDB reference SQL over the raw feeds, used by the tests.
_AT = "data_particao + CAST(horario AS TIME)"
_TIMES = " UNION ".join(
    f"SELECT '{name}' AS tabela, id_estacao, {at} AS t FROM ({sql})"
    for name, at, sql in (
        ("rain_15min", _AT, rain.CLEANED_RAIN_15MIN_SQL),
        ("rain_5min", "data_medicao", rain.CLEANED_RAIN_5MIN_SQL),
        ("rain_network2", "data_medicao", rain.CLEANED_RAIN_NETWORK2_SQL),
        ("weather_street", "data_medicao", weather.CLEANED_WEATHER_STREET_SQL),
        ("weather_synoptic", _AT, weather.CLEANED_WEATHER_SYNOPTIC_SQL),
        ("river_level", "data_medicao", river.CLEANED_RIVER_LEVEL_SQL),
    )
)
STATION_BOARD_SQL = f"""
WITH gaps AS (
  SELECT *, t - lag(t) OVER (PARTITION BY tabela, id_estacao ORDER BY t) > INTERVAL {OUTAGE_HOURS} HOUR AS silent, max(t) OVER (PARTITION BY tabela) AS newest
  FROM ({_TIMES}) WHERE t IS NOT NULL AND id_estacao IS NOT NULL)
SELECT tabela, id_estacao, max(t) AS ultima_leitura, any_value(newest) - max(t) > INTERVAL {OUTAGE_HOURS} HOUR AS silenciosa, count(*) FILTER (silent) AS silencios
FROM gaps GROUP BY tabela, id_estacao
"""
