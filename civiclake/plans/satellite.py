"""Satellite grid jobs: one typed row per delivered cell value.

The grids are the largest feeds (cells x scans), and the jobs are pure
projections: no shuffle, no de-duplication and no masking, so each task
streams its input files straight to output. The key is built from the raw
text of date, time and cell, so ``-25`` and ``-25.0`` stay different cells.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.columns import concat_key, hour_to_time, parse_decimal, parse_time_of_day
from civiclake.operators.incremental import capped_high_water, since_cursor_hour
from civiclake.operators.ordering import days_together
from civiclake.session import use_utc
from civiclake.sources.scan import read_feed


def clean_satellite_grid(feed: DataFrame, value: str = "rrqpe", by_day: bool = False) -> DataFrame:
    """Scan time from the delivered ``horario`` text; ``value`` is the measured band."""
    return days_together(feed, by_day).select(
        concat_key(F.col("data_particao").cast("string"), "horario", "latitude", "longitude").alias("primary_key"),
        parse_decimal("longitude", allow_nan=False).alias("longitude"),
        parse_decimal("latitude", allow_nan=False).alias("latitude"),
        parse_decimal(value).alias(value),
        parse_time_of_day("horario").alias("horario"),
        F.col("data_particao"),
    )


def clean_satellite_grid_hourly(feed: DataFrame, value: str = "rrqpe", by_day: bool = False) -> DataFrame:
    """Scan time from the ``hora`` partition; the key holds the unpadded hour."""
    hour_text = F.concat(F.col("hora").cast("string"), F.lit(":00:00"))
    return days_together(feed, by_day).select(
        concat_key(F.col("data_particao").cast("string"), hour_text, "latitude", "longitude").alias("primary_key"),
        parse_decimal("longitude", allow_nan=False).alias("longitude"),
        parse_decimal("latitude", allow_nan=False).alias("latitude"),
        parse_decimal(value).alias(value),
        hour_to_time("hora").alias("horario"),
        F.col("data_particao"),
    )


def scan_hour(feed: DataFrame):
    """Scan hour of a grid row: its date partition at midnight plus ``hora`` hours."""
    return F.timestamp_add("HOUR", F.col("hora"), F.col("data_particao").cast("timestamp_ntz"))


# ---------------------------------------------------------------- queries


def satellite_rain_rate(spark: SparkSession, root: str) -> DataFrame:
    """First load of the satellite rain-rate table."""
    use_utc(spark)
    return clean_satellite_grid(read_feed(spark, root, "satellite_grid_feed"))


def satellite_rain_rate_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Rain-rate grid typed with the hour partition as the scan time."""
    use_utc(spark)
    return clean_satellite_grid_hourly(read_feed(spark, root, "satellite_grid_feed"))


def satellite_since_cursor(
    spark: SparkSession, root: str, cursor: dt.datetime = dt.datetime(2024, 3, 31, 23)
) -> DataFrame:
    """One incremental run: scans at or after the cursor hour, chronologically."""
    use_utc(spark)
    return clean_satellite_grid(since_cursor_hour(read_feed(spark, root, "satellite_grid_feed"), cursor))


def satellite_water_since_cursor(
    spark: SparkSession, root: str, cursor: dt.datetime = dt.datetime(2024, 3, 31, 23)
) -> DataFrame:
    """One incremental run of the precipitable-water grid from its cursor hour."""
    use_utc(spark)
    return clean_satellite_grid(since_cursor_hour(read_feed(spark, root, "satellite_water_feed"), cursor), "tpw")


def satellite_since_cursor_componentwise(
    spark: SparkSession, root: str, cursor: dt.datetime = dt.datetime(2024, 3, 31, 23)
) -> DataFrame:
    """One incremental run with year, month, date and hour each compared on its own."""
    use_utc(spark)
    feed = since_cursor_hour(read_feed(spark, root, "satellite_grid_feed"), cursor, componentwise=True)
    return clean_satellite_grid(feed)


def satellite_cursor(spark: SparkSession, root: str, now: dt.datetime = dt.datetime(2024, 6, 15, 12)) -> DataFrame:
    """Load cursor of the grid: latest scan hour, capped at ``now``.

    Reads only the date and hour partition columns.
    """
    use_utc(spark)
    feed = read_feed(spark, root, "satellite_grid_feed")
    return capped_high_water(feed, scan_hour(feed), now)


def satellite_duplicate_scans(spark: SparkSession, root: str) -> DataFrame:
    """Grid keys the curated rain-rate table holds more than once, with counts."""
    from civiclake.operators.quality import duplicate_keys

    return duplicate_keys(satellite_rain_rate(spark, root), "primary_key")


_GRID_SELECT = """
  CAST(data_particao AS VARCHAR) || '_' || horario || '_' || latitude || '_' || longitude AS primary_key,
  CASE WHEN regexp_full_match(longitude, '-?[0-9]+(\\.[0-9]+)?') THEN (CAST(longitude AS DOUBLE) + 0.0) END AS longitude,
  CASE WHEN regexp_full_match(latitude, '-?[0-9]+(\\.[0-9]+)?') THEN (CAST(latitude AS DOUBLE) + 0.0) END AS latitude,
  CASE WHEN regexp_full_match(rrqpe, '-?[0-9]+(\\.[0-9]+)?') THEN (CAST(rrqpe AS DOUBLE) + 0.0)
       WHEN lower(rrqpe) = 'nan' THEN 'NaN'::DOUBLE END AS rrqpe,
  CASE WHEN regexp_full_match(horario, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN horario END AS horario,
  data_particao
"""

CLEANED_SATELLITE_RAIN_RATE_SQL = f"SELECT {_GRID_SELECT} FROM satellite_grid_feed"
SATELLITE_SINCE_CURSOR_SQL = (
    f"SELECT {_GRID_SELECT} FROM satellite_grid_feed "
    "WHERE data_particao > DATE '2024-03-31' OR (data_particao = DATE '2024-03-31' AND hora >= 23)"
)
SATELLITE_WATER_SINCE_CURSOR_SQL = SATELLITE_SINCE_CURSOR_SQL.replace("rrqpe", "tpw").replace("satellite_grid_feed", "satellite_water_feed")
SATELLITE_SINCE_CURSOR_COMPONENTWISE_SQL = (
    f"SELECT {_GRID_SELECT} FROM satellite_grid_feed "
    "WHERE ano_particao >= 2024 AND mes_particao >= 3 AND data_particao >= DATE '2024-03-31' AND hora >= 23"
)
SATELLITE_RAIN_RATE_HOURLY_SQL = """
SELECT
  CAST(data_particao AS VARCHAR) || '_' || CAST(hora AS VARCHAR) || ':00:00' || '_' || latitude || '_' || longitude AS primary_key,
  CASE WHEN regexp_full_match(longitude, '-?[0-9]+(\\.[0-9]+)?') THEN (CAST(longitude AS DOUBLE) + 0.0) END AS longitude,
  CASE WHEN regexp_full_match(latitude, '-?[0-9]+(\\.[0-9]+)?') THEN (CAST(latitude AS DOUBLE) + 0.0) END AS latitude,
  CASE WHEN regexp_full_match(rrqpe, '-?[0-9]+(\\.[0-9]+)?') THEN (CAST(rrqpe AS DOUBLE) + 0.0)
       WHEN lower(rrqpe) = 'nan' THEN 'NaN'::DOUBLE END AS rrqpe,
  lpad(CAST(hora AS VARCHAR), 2, '0') || ':00:00' AS horario,
  data_particao
FROM satellite_grid_feed
"""
SATELLITE_CURSOR_SQL = """
SELECT max(CAST(data_particao AS TIMESTAMP) + hora * INTERVAL 1 HOUR) AS high_water,
       CASE WHEN max(CAST(data_particao AS TIMESTAMP) + hora * INTERVAL 1 HOUR) > TIMESTAMP '2024-06-15 12:00:00'
            THEN TIMESTAMP '2024-06-15 12:00:00'
            ELSE max(CAST(data_particao AS TIMESTAMP) + hora * INTERVAL 1 HOUR) END AS cursor
FROM satellite_grid_feed
"""
SATELLITE_DUPLICATE_SCANS_SQL = """
SELECT CAST(data_particao AS VARCHAR) || '_' || horario || '_' || latitude || '_' || longitude AS primary_key, count(*) AS n
FROM satellite_grid_feed
GROUP BY 1 HAVING primary_key IS NOT NULL AND count(*) > 1
"""
