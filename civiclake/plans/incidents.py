"""Incident jobs: reduce the version feed to current incidents or typed versions.

Every incident arrives as a series of versions stamped with ``created_at``
text. The current table keeps, per incident, the version with the greatest
``created_at`` compared as text; it is computed as an aggregation (``max``
over a struct led by ``created_at``) so each task pre-reduces its rows and
an incident with a very long history never becomes one sort partition.
Ties on ``created_at`` are broken on the remaining raw columns, which makes
the winner independent of partitioning.

Daily runs re-read only the last 30 days of partitions (``lookback_window``),
which is applied before ranking: a version outside the window never wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.columns import (
    canonical_numeric_id,
    parse_date,
    parse_decimal,
    parse_instant,
    wall_clock,
)
from civiclake.operators.dedupe import distinct_rows, latest_per_key
from civiclake.operators.incremental import lookback_window
from civiclake.session import use_utc
from civiclake.sources.scan import read_feed

# Days of partitions that a daily run reads again.
LOOKBACK_DAYS = 30

INCIDENT_COLUMNS = [
    "id_evento",
    "id_pop",
    "pop",
    "bairro",
    "data_inicio",
    "data_fim",
    "prazo",
    "descricao",
    "gravidade",
    "latitude",
    "longitude",
    "status",
    "tipo",
    "created_at",
    "data_particao",
]


def newest_incident_versions(feed: DataFrame) -> DataFrame:
    """Raw rows: one per incident, the version with the greatest ``created_at`` text."""
    return latest_per_key(feed.select(*INCIDENT_COLUMNS), "id_evento", "created_at")


def type_incident(rows: DataFrame) -> DataFrame:
    """Typed columns of the current-incident table."""
    return rows.select(
        canonical_numeric_id("id_pop").alias("id_pop"),
        "id_evento",
        "bairro",
        parse_instant("data_inicio").alias("data_inicio"),
        parse_instant("data_fim").alias("data_fim"),
        "prazo",
        "descricao",
        "gravidade",
        parse_decimal("latitude", allow_nan=False).alias("latitude"),
        parse_decimal("longitude", allow_nan=False).alias("longitude"),
        "status",
        "tipo",
        parse_date("data_particao").alias("data_particao"),
    )


def clean_incidents_current(feed: DataFrame) -> DataFrame:
    """Newest version of each incident, typed, with a canonical procedure id."""
    return type_incident(newest_incident_versions(feed))


def clean_incidents_versions(feed: DataFrame) -> DataFrame:
    """Every distinct typed version, carrying the procedure title ``pop``."""
    typed = feed.select(
        "id_evento",
        "pop",
        "bairro",
        parse_instant("data_inicio").alias("data_inicio"),
        parse_instant("data_fim").alias("data_fim"),
        "prazo",
        "descricao",
        "gravidade",
        parse_decimal("latitude", allow_nan=False).alias("latitude"),
        parse_decimal("longitude", allow_nan=False).alias("longitude"),
        "status",
        "tipo",
        parse_date("data_particao").alias("data_particao"),
    )
    return distinct_rows(typed)


def last_30_days(feed: DataFrame, today: dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Partitions dated from ``today - days`` to ``today``, read as dates."""
    return lookback_window(feed, F.col("data_particao").try_cast("date"), today, days)


# ---------------------------------------------------------------- queries


def incidents_current(spark: SparkSession, root: str) -> DataFrame:
    """First load of the current-incident table."""
    use_utc(spark)
    return clean_incidents_current(read_feed(spark, root, "incident_feed"))


def incidents_versions(spark: SparkSession, root: str) -> DataFrame:
    """First load of the incident-version table."""
    use_utc(spark)
    return clean_incidents_versions(read_feed(spark, root, "incident_feed"))


def incidents_versions_daily_replay(spark: SparkSession, root: str) -> DataFrame:
    """The version table after daily runs over the whole history.

    Each run replaces the versions dated inside its window with those it read
    again and keeps older ones, so the runs add up to every dated version.
    """
    return incidents_versions(spark, root).where(F.col("data_particao").isNotNull())


def incidents_last_30_days(spark: SparkSession, root: str, today: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """One daily run of the current-incident job for ``today``."""
    use_utc(spark)
    return clean_incidents_current(last_30_days(read_feed(spark, root, "incident_feed"), today))


def incidents_versions_last_30_days(
    spark: SparkSession, root: str, today: dt.date = dt.date(2024, 3, 31)
) -> DataFrame:
    """One daily run of the incident-version job for ``today``."""
    use_utc(spark)
    return clean_incidents_versions(last_30_days(read_feed(spark, root, "incident_feed"), today))


def incidents_daily_replay(spark: SparkSession, root: str) -> DataFrame:
    """Table left by running the current-incident job every day over the history.

    Run T ranks the versions dated T-30..T and upserts by incident, moving
    it to the month of its new date. The last run that sees an incident is
    the one 30 days after its latest partition date, and that run sees only
    the versions dated on that latest date. The replayed table is therefore
    computed in one pass: per incident, the newest version among those of
    its latest partition date, which is one aggregation keyed by incident
    and ordered by (date, ``created_at`` text). Versions whose date does not
    parse are never loaded by a daily run. ``civiclake.plans.replay`` runs
    the day-by-day job itself and tests check the two agree.
    """
    use_utc(spark)
    feed = read_feed(spark, root, "incident_feed")
    rest = [c for c in INCIDENT_COLUMNS if c not in ("id_evento", "created_at")]
    dated = feed.select("id_evento", F.col("data_particao").try_cast("date").alias("_day"), "created_at", *rest)
    newest = latest_per_key(dated.where(F.col("_day").isNotNull()), "id_evento", "_day")
    return type_incident(newest)


def incidents_local_start(spark: SparkSession, root: str, zone: str = "America/Sao_Paulo") -> DataFrame:
    """Each incident start instant with its local wall-clock time and date."""
    use_utc(spark)
    feed = read_feed(spark, root, "incident_feed")
    starts = distinct_rows(
        feed.select("id_evento", parse_instant("data_inicio").alias("data_inicio")).where(
            F.col("data_inicio").isNotNull()
        )
    )
    local = wall_clock("data_inicio", zone)
    return starts.select(
        "id_evento", "data_inicio", local.alias("inicio_local"), local.cast("date").alias("data_local")
    )


_INSTANT = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN TRY_CAST({c} || '+00:00' AS TIMESTAMPTZ) "
    "WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}') "
    "THEN TRY_CAST({c} AS TIMESTAMPTZ) END"
)
_DBL = "CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN (CAST({c} AS DOUBLE) + 0.0) END"

INCIDENT_VERSIONS_SQL = f"""
SELECT DISTINCT id_evento, pop, bairro, {_INSTANT.format(c="data_inicio")} AS data_inicio,
  {_INSTANT.format(c="data_fim")} AS data_fim, prazo, descricao, gravidade,
  {_DBL.format(c="latitude")} AS latitude, {_DBL.format(c="longitude")} AS longitude, status, tipo,
  TRY_CAST(data_particao AS DATE) AS data_particao
FROM incident_feed
"""
INCIDENT_VERSIONS_LAST_30_DAYS_SQL = INCIDENT_VERSIONS_SQL.replace(
    "FROM incident_feed",
    "FROM incident_feed WHERE TRY_CAST(data_particao AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'",
)
INCIDENT_LOCAL_START_SQL = f"""
WITH s AS (
  SELECT DISTINCT id_evento, {_INSTANT.format(c="data_inicio")} AS data_inicio FROM incident_feed
)
SELECT id_evento, data_inicio,
  CAST(timezone('America/Sao_Paulo', data_inicio) AS TIMESTAMP) AS inicio_local,
  CAST(timezone('America/Sao_Paulo', data_inicio) AS DATE) AS data_local
FROM s WHERE data_inicio IS NOT NULL
"""

# Ties on the ordering text are broken on the remaining raw columns, newest
# first, NULL lowest: the same total order ``latest_per_key`` uses.
_INCIDENT_TIEBREAK = ", ".join(
    f"{c} DESC NULLS LAST" for c in INCIDENT_COLUMNS if c not in ("id_evento", "created_at")
)
_INCIDENT_TYPED = f"""
  CAST(TRY_CAST(round({_DBL.format(c="id_pop")}) AS BIGINT) AS VARCHAR) AS id_pop, id_evento, bairro,
  {_INSTANT.format(c="data_inicio")} AS data_inicio, {_INSTANT.format(c="data_fim")} AS data_fim, prazo, descricao,
  gravidade, {_DBL.format(c="latitude")} AS latitude, {_DBL.format(c="longitude")} AS longitude, status, tipo,
  TRY_CAST(data_particao AS DATE) AS data_particao
"""


def _newest_incident_sql(where: str = "", order: str = "created_at DESC") -> str:
    return f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_evento ORDER BY {order}, {_INCIDENT_TIEBREAK}) AS rn
  FROM incident_feed {where}
)
SELECT {_INCIDENT_TYPED} FROM ranked WHERE rn = 1
"""


INCIDENTS_CURRENT_SQL = _newest_incident_sql()
INCIDENTS_LAST_30_DAYS_SQL = _newest_incident_sql(
    "WHERE TRY_CAST(data_particao AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"
)
INCIDENTS_DAILY_REPLAY_SQL = _newest_incident_sql(
    "WHERE TRY_CAST(data_particao AS DATE) IS NOT NULL", "TRY_CAST(data_particao AS DATE) DESC, created_at DESC"
)

INCIDENT_VERSIONS_DAILY_REPLAY_SQL = f"SELECT * FROM ({INCIDENT_VERSIONS_SQL}) WHERE data_particao IS NOT NULL"
