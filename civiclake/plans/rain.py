"""Rain gauge jobs: one cleaned reading per station and reading time.

Every rain feed delivers pre-computed accumulations (15 minutes, 1 hour, ...)
as text, with repeats and corrected re-deliveries. The jobs parse the text,
null out negative sentinels, and collapse each (station, raw reading time)
group to the minimum of each measure. The plan is a single projection, one
aggregation with a map-side partial step (so a station holding a large share
of the rows is combined before the shuffle), and a final projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.columns import (
    concat_key,
    parse_local_datetime,
    parse_not_negative,
    strip_id_suffix,
)
from civiclake.operators.dedupe import collapse_min
from civiclake.operators.incremental import since_cursor_date, since_cursor_ymd
from civiclake.operators.ordering import days_in_turn
from civiclake.session import use_utc
from civiclake.sources.scan import read_feed
from civiclake.sources.schemas import (
    RAIN_5MIN_MEASURES,
    RAIN_15MIN_MEASURES,
    RAIN_NETWORK2_MEASURES,
    RAIN_STATE_MEASURES,
)


READING = ["id_estacao", "data_medicao"]


def _parsed(feed: DataFrame, station: Column, measures: list[str]) -> DataFrame:
    return feed.select(
        station.alias("id_estacao"),
        F.col("data_medicao"),
        *[parse_not_negative(m).alias(m) for m in measures],
    )


def _collapse(feed: DataFrame, station: Column, measures: list[str], by_day: bool) -> DataFrame:
    """``by_day`` brings the readings of a day together for storing, in the one shuffle that reducing them takes."""
    parsed = _parsed(feed, station, measures)
    if not by_day:
        return collapse_min(parsed, READING, measures)
    dealt = days_in_turn(parsed, F.substring("data_medicao", 1, 10).try_cast("date"), "_turn")
    return collapse_min(dealt, ["_turn", *READING], measures).drop("_turn")


def clean_rain_15min(feed: DataFrame, by_day: bool = False) -> DataFrame:
    """15-minute gauges: ids lose one trailing ``.0``; outputs time of day and date.

    Columns: primary_key, id_estacao, the five accumulations, horario,
    data_particao.
    """
    return finish_rain_15min(_collapse(feed, strip_id_suffix("id_estacao"), RAIN_15MIN_MEASURES, by_day))


def typed_rain_15min(feed: DataFrame) -> DataFrame:
    """Typed readings as delivered, repeats included, with their day."""
    typed = _parsed(feed, strip_id_suffix("id_estacao"), RAIN_15MIN_MEASURES)
    return typed.withColumn("data_particao", parse_local_datetime("data_medicao").cast("date"))


def finish_rain_15min(reduced: DataFrame, *more: str) -> DataFrame:
    """Output columns of the 15-minute table from one reduced row per station and raw time."""
    reading = parse_local_datetime("data_medicao")
    return reduced.select(
        concat_key("id_estacao", "data_medicao").alias("primary_key"),
        "id_estacao",
        *RAIN_15MIN_MEASURES,
        F.date_format(reading, "HH:mm:ss").alias("horario"),
        reading.cast("date").alias("data_particao"),
        *more,
    )


def _with_reading_time(reduced: DataFrame, measures: list[str]) -> DataFrame:
    reading = parse_local_datetime("data_medicao")
    return reduced.select(
        "id_estacao",
        reading.alias("data_medicao"),
        *measures,
        reading.cast("date").alias("data_particao"),
        concat_key("id_estacao", "data_medicao").alias("primary_key"),
    )


def clean_rain_5min(feed: DataFrame, by_day: bool = False) -> DataFrame:
    """5-minute feed, 13 accumulations; ids lose one trailing ``.0``."""
    return _with_reading_time(_collapse(feed, strip_id_suffix("id_estacao"), RAIN_5MIN_MEASURES, by_day), RAIN_5MIN_MEASURES)


def clean_rain_network2(feed: DataFrame, by_day: bool = False) -> DataFrame:
    """Second network's 10-minute feed, 9 accumulations; ids kept as delivered."""
    return _with_reading_time(_collapse(feed, F.col("id_estacao"), RAIN_NETWORK2_MEASURES, by_day), RAIN_NETWORK2_MEASURES)


def clean_rain_state(feed: DataFrame, by_day: bool = False) -> DataFrame:
    """State network feed, six accumulations up to 30 days; raw ids."""
    return _with_reading_time(_collapse(feed, F.col("id_estacao"), RAIN_STATE_MEASURES, by_day), RAIN_STATE_MEASURES)


def clean_rain_siren(feed: DataFrame, by_day: bool = False) -> DataFrame:
    """Siren network feed: the 15-minute gauge transform on its own layout."""
    return clean_rain_15min(feed, by_day)


# ---------------------------------------------------------------- queries


def rain_15min(spark: SparkSession, root: str) -> DataFrame:
    """First load of the 15-minute gauge table from the whole feed."""
    use_utc(spark)
    return clean_rain_15min(read_feed(spark, root, "rain_gauge_feed"))


def rain_5min(spark: SparkSession, root: str) -> DataFrame:
    """First load of the 5-minute rain table from the whole feed."""
    use_utc(spark)
    return clean_rain_5min(read_feed(spark, root, "rain_fast_feed"))


def rain_network2(spark: SparkSession, root: str) -> DataFrame:
    """First load of the second network's rain table."""
    use_utc(spark)
    return clean_rain_network2(read_feed(spark, root, "rain_network2_feed"))


def rain_since_cursor(spark: SparkSession, root: str, cursor: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Rows one incremental run builds from deliveries on or after ``cursor``."""
    use_utc(spark)
    feed = since_cursor_ymd(read_feed(spark, root, "rain_gauge_feed"), cursor)
    return clean_rain_15min(feed)


def rain_since_cursor_componentwise(
    spark: SparkSession, root: str, cursor: dt.date = dt.date(2024, 3, 31)
) -> DataFrame:
    """The same run with year, month and day each compared on its own."""
    use_utc(spark)
    feed = since_cursor_ymd(read_feed(spark, root, "rain_gauge_feed"), cursor, componentwise=True)
    return clean_rain_15min(feed)


def rain_5min_since_cursor_componentwise(
    spark: SparkSession, root: str, cursor: dt.date = dt.date(2024, 3, 31)
) -> DataFrame:
    """5-minute run with year, month and date partitions compared as text."""
    use_utc(spark)
    feed = since_cursor_date(read_feed(spark, root, "rain_fast_feed"), cursor, componentwise=True)
    return clean_rain_5min(feed)


def rain_5min_since_cursor(spark: SparkSession, root: str, cursor: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """5-minute run: delivery dates on or after ``cursor``, compared as dates."""
    use_utc(spark)
    return clean_rain_5min(since_cursor_date(read_feed(spark, root, "rain_fast_feed"), cursor))


def rain_network2_since_cursor(spark: SparkSession, root: str, cursor: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Second network run: delivery dates on or after ``cursor``, compared as dates."""
    use_utc(spark)
    return clean_rain_network2(since_cursor_date(read_feed(spark, root, "rain_network2_feed"), cursor))


def rain_network2_since_cursor_componentwise(
    spark: SparkSession, root: str, cursor: dt.date = dt.date(2024, 3, 31)
) -> DataFrame:
    """Second network run with year, month and date partitions compared as text."""
    use_utc(spark)
    feed = since_cursor_date(read_feed(spark, root, "rain_network2_feed"), cursor, componentwise=True)
    return clean_rain_network2(feed)


# DuckDB reference SQL over the raw feeds, used by the tests.
_DEC = (
    "CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN (CAST({c} AS DOUBLE) + 0.0) "
    "WHEN lower({c}) = 'nan' THEN 'NaN'::DOUBLE END"
)
_READING = (
    "CASE WHEN regexp_full_match(data_medicao, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(data_medicao, '%Y-%m-%d %H:%M:%S') END"
)


def _sql_masked(c: str) -> str:
    d = _DEC.format(c=c)
    return f"CASE WHEN ({d}) < 0 THEN NULL ELSE ({d}) END AS {c}"


def _sql_min(c: str) -> str:
    return f"CASE WHEN bool_or(isnan({c})) THEN 'NaN'::DOUBLE ELSE min({c}) END AS {c}"


def reduced_rain_sql(
    feed: str,
    measures: list[str],
    strip_ids: bool,
    columns: str,
    where: str = "",
    latest: str | None = None,
) -> str:
    """Reference SQL of a rain job over ``feed``.

    ``columns`` is the final select list over the reduced rows (``ts`` is the
    parsed reading time); ``latest`` keeps, per group, only the rows with its
    greatest value before reducing.
    """
    station = "regexp_replace(id_estacao, '\\.0$', '')" if strip_ids else "id_estacao"
    rank = f", {latest} AS _latest" if latest else ""
    keep = "WHERE _latest = _top" if latest else ""
    return f"""
WITH parsed AS (
  SELECT {station} AS id_estacao, data_medicao{rank}, {", ".join(_sql_masked(m) for m in measures)}
  FROM {feed} {where}
), kept AS (
  SELECT *{", max(_latest) OVER (PARTITION BY id_estacao, data_medicao) AS _top" if latest else ""} FROM parsed
), reduced AS (
  SELECT id_estacao, data_medicao, {", ".join(_sql_min(m) for m in measures)}
  FROM kept {keep} GROUP BY id_estacao, data_medicao
), timed AS (
  SELECT *, {_READING} AS ts FROM reduced
)
SELECT {columns} FROM timed
"""


_COLUMNS_15MIN = (
    f"id_estacao || '_' || data_medicao AS primary_key, id_estacao, {', '.join(RAIN_15MIN_MEASURES)}, "
    "strftime(ts, '%H:%M:%S') AS horario, CAST(ts AS DATE) AS data_particao"
)


def timed_rain_columns(measures: list[str]) -> str:
    return (
        f"id_estacao, ts AS data_medicao, {', '.join(measures)}, CAST(ts AS DATE) AS data_particao, "
        "id_estacao || '_' || data_medicao AS primary_key"
    )


def _rain_15min_sql(where: str = "", latest: str | None = None, keyed: bool = False) -> str:
    sql = reduced_rain_sql("rain_gauge_feed", RAIN_15MIN_MEASURES, True, _COLUMNS_15MIN, where, latest)
    return f"SELECT * FROM ({sql}) WHERE primary_key IS NOT NULL" if keyed else sql


def _rain_5min_sql(where: str = "") -> str:
    return reduced_rain_sql("rain_fast_feed", RAIN_5MIN_MEASURES, True, timed_rain_columns(RAIN_5MIN_MEASURES), where)


CLEANED_RAIN_15MIN_SQL = _rain_15min_sql()
CLEANED_RAIN_5MIN_SQL = _rain_5min_sql()
CLEANED_RAIN_NETWORK2_SQL = reduced_rain_sql(
    "rain_network2_feed", RAIN_NETWORK2_MEASURES, False, timed_rain_columns(RAIN_NETWORK2_MEASURES)
)
RAIN_SINCE_CURSOR_SQL = _rain_15min_sql("WHERE make_date(ano, mes, dia) >= DATE '2024-03-31'")
RAIN_SINCE_CURSOR_COMPONENTWISE_SQL = _rain_15min_sql("WHERE ano >= 2024 AND mes >= 3 AND dia >= 31")
RAIN_5MIN_SINCE_CURSOR_COMPONENTWISE_SQL = _rain_5min_sql(
    "WHERE ano_particao >= '2024' AND mes_particao >= '3' AND data_particao >= '2024-03-31'"
)
# Daily replay: each key ends with the transform of its rows of its latest delivery day.
RAIN_DAILY_REPLAY_SQL = _rain_15min_sql(latest="make_date(ano, mes, dia)", keyed=True)
# Rerun after a stop at cursor 2024-03-31: keys delivered again from the cursor on take
# only those rows; the others keep the first load's rows.
RAIN_RERUN_AFTER_STOP_SQL = _rain_15min_sql(
    latest="CAST(make_date(ano, mes, dia) >= DATE '2024-03-31' AS INTEGER)", keyed=True
)
RAIN_MONTHLY_LAYOUT_SQL = f"""
SELECT CAST(date_trunc('month', data_particao) AS DATE) AS month, count(*) AS rows
FROM ({CLEANED_RAIN_15MIN_SQL}) GROUP BY 1
"""
RAIN_NETWORK2_SINCE_CURSOR_COMPONENTWISE_SQL = reduced_rain_sql(
    "rain_network2_feed",
    RAIN_NETWORK2_MEASURES,
    False,
    timed_rain_columns(RAIN_NETWORK2_MEASURES),
    "WHERE ano_particao >= '2024' AND mes_particao >= '3' AND data_particao >= '2024-03-31'",
)
RAIN_5MIN_SINCE_CURSOR_SQL = _rain_5min_sql("WHERE TRY_CAST(data_particao AS DATE) >= DATE '2024-03-31'")
RAIN_NETWORK2_SINCE_CURSOR_SQL = reduced_rain_sql(
    "rain_network2_feed",
    RAIN_NETWORK2_MEASURES,
    False,
    timed_rain_columns(RAIN_NETWORK2_MEASURES),
    "WHERE TRY_CAST(data_particao AS DATE) >= DATE '2024-03-31'",
)
