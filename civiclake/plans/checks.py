"""Declared data-quality checks of the curated tables, and reports over them.

``DECLARED_CHECKS`` holds the 45 uniqueness and not-null tests the curated
tables declare. Time-series weather tables declare ``id_estacao`` unique,
which cannot hold once a station reports twice; that check is kept with
severity ``warn`` and a ``primary_key`` uniqueness check is added beside it.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.quality import Check, duplicate_keys, run_checks
from civiclake.plans import rain, weather
from civiclake.plans.jobs import JOBS, read_table, table_path
from civiclake.sources.store import path_exists


def _key_checks(table: str) -> list[Check]:
    return [
        Check(table, "primary_key", "unique"),
        Check(table, "primary_key", "not_null"),
        Check(table, "id_estacao", "not_null"),
    ]


def _station_checks(table: str) -> list[Check]:
    return [Check(table, "id_estacao", "unique"), Check(table, "id_estacao", "not_null")]


def _reading_checks(table: str) -> list[Check]:
    return [
        Check(table, "id_estacao", "unique", "warn"),
        Check(table, "id_estacao", "not_null"),
        Check(table, "primary_key", "unique"),
    ]


RAIN_TABLES = ["rain_15min", "rain_5min", "rain_network2", "rain_state_network", "rain_siren_network"]
WEATHER_TABLES = ["weather_street", "weather_synoptic", "weather_airfield", "weather_synoptic_backfill"]
STATION_TABLES = [
    "stations_city_gauges",
    "stations_network2",
    "stations_siren",
    "stations_state_rain",
    "stations_state_river",
    "stations_synoptic",
    "stations_airfield",
]

DECLARED_CHECKS: list[Check] = (
    [c for t in RAIN_TABLES for c in _key_checks(t)]
    + [c for t in WEATHER_TABLES for c in _reading_checks(t)]
    + [c for t in STATION_TABLES for c in _station_checks(t)]
    + [Check("wind_bands", "intensidade_vento", "unique"), Check("wind_bands", "intensidade_vento", "not_null")]
    + [Check("cameras", "id_camera", "unique"), Check("cameras", "id_camera", "not_null")]
)


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Runs every declared check whose table is given; one count row per check."""
    return run_checks(tables, [c for c in DECLARED_CHECKS if c.table in tables])


def stored_table_checks(spark: SparkSession, warehouse: str) -> DataFrame:
    """The checks that the tables declare, on the tables as stored, so that later damage shows.

    Each stored table is read once. Columns: table_name, column_name, check_name
    (``unique`` or ``not_null``) and failures, which is NULL for a table that is
    not stored, for instance because a strict registry refused its input.
    """
    # The added key checks of the weather tables are not declared by them.
    declared = [c for c in DECLARED_CHECKS if not (c.table in WEATHER_TABLES and c.column == "primary_key")]
    parts = []
    for name in dict.fromkeys(c.table for c in declared):
        checks = [c for c in declared if c.table == name]
        names = spark.createDataFrame([(c.table, c.name, c.column, c.kind) for c in checks], "table_name string, name string, column_name string, kind string")
        if path_exists(spark, table_path(warehouse, JOBS[name])):
            found = run_checks({name: read_table(spark, warehouse, name)}, checks).select(F.col("check_name").alias("name"), "failures")
            names = names.join(F.broadcast(found), "name")  # a row per check
        else:
            names = names.withColumn("failures", F.lit(None).cast("long"))
        parts.append(names.select("table_name", "column_name", F.col("kind").alias("check_name"), "failures"))
    return functools.reduce(DataFrame.unionByName, parts)


def rain_key_checks(spark: SparkSession, root: str) -> DataFrame:
    """Key checks of the three curated rain tables built from their feeds."""
    tables = {
        "rain_15min": rain.rain_15min(spark, root),
        "rain_5min": rain.rain_5min(spark, root),
        "rain_network2": rain.rain_network2(spark, root),
    }
    return quality_report(tables)


def weather_key_checks(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness and not-null checks of the street and synoptic weather tables."""
    tables = {
        "weather_street": weather.weather_street(spark, root),
        "weather_synoptic": weather.weather_synoptic(spark, root),
    }
    return quality_report(tables)


def weather_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Street weather keys held by two or more stored rows, with ``n``."""
    return duplicate_keys(weather.weather_street(spark, root), "primary_key")


# DuckDB reference SQL over the raw feeds, used by the tests.
def _checks_sql(table: str, body: str, checks: list[Check]) -> str:
    parts = []
    for c in checks:
        if c.kind == "unique":
            failures = (
                f"(SELECT count(*) FROM (SELECT {c.column} FROM t WHERE {c.column} IS NOT NULL "
                f"GROUP BY {c.column} HAVING count(*) > 1))"
            )
        else:
            failures = f"(SELECT count(*) FROM t WHERE {c.column} IS NULL)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c.name}' AS check_name, '{c.severity}' AS severity, "
            f"{failures} AS failures"
        )
    return f"(WITH t AS ({body}) " + " UNION ALL ".join(parts) + ")"


def _declared(table: str) -> list[Check]:
    return [c for c in DECLARED_CHECKS if c.table == table]


RAIN_KEY_CHECKS_SQL = " UNION ALL ".join(
    _checks_sql(t, sql, _declared(t))
    for t, sql in [
        ("rain_15min", rain.CLEANED_RAIN_15MIN_SQL),
        ("rain_5min", rain.CLEANED_RAIN_5MIN_SQL),
        ("rain_network2", rain.CLEANED_RAIN_NETWORK2_SQL),
    ]
)
WEATHER_KEY_CHECKS_SQL = " UNION ALL ".join(
    _checks_sql(t, sql, _declared(t))
    for t, sql in [
        ("weather_street", weather.CLEANED_WEATHER_STREET_SQL),
        ("weather_synoptic", weather.CLEANED_WEATHER_SYNOPTIC_SQL),
    ]
)
WEATHER_DUPLICATE_KEYS_SQL = f"""
SELECT primary_key, count(*) AS n FROM ({weather.CLEANED_WEATHER_STREET_SQL})
WHERE primary_key IS NOT NULL GROUP BY primary_key HAVING count(*) > 1
"""
