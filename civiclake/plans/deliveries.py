"""What each feed delivered per day, read from its delivery folders."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.columns import DECIMAL_PATTERN, NAN_PATTERN, calendar_date, parse_date, parse_local_datetime
from civiclake.session import use_utc
from civiclake.sources.scan import feed_path, partitioned_scan
from civiclake.sources.schemas import LAYOUTS, SCHEMAS

# The folder layout of each feed of station readings.
READING_FEEDS = {
    "rain_gauge_feed": "year_month_day_int",
    "rain_fast_feed": "year_month_date_text",
    "rain_network2_feed": "year_month_date_text",
    "rain_partner_feed": "year_month_date_text",
    "street_weather_feed": "year_month_date_text",
    "weather_station_feed": "year_month_day_text",
    "river_level_feed": "year_month_date_text",
}
NOT_MEASURES = {"rede", "latitude", "longitude", "id_estacao", "data_medicao", "data", "horario"}


def store_deliveries(feed: DataFrame, folder: str, name: str) -> None:
    """Stores a feed in one folder per delivery day, in its layout."""
    parts = [field.name for field in LAYOUTS[READING_FEEDS[name]]]
    feed.hint("rebalance", *parts).write.partitionBy(*parts).parquet(feed_path(folder, name))


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and delivery day: rows, repeats, late readings, unreadable times, and measures that typing would lose.

    Equal rows are counted once and weighed by their number, so repeats cost one
    aggregation with a partial step.
    """
    use_utc(spark)
    reports = []
    for name, layout in READING_FEEDS.items():
        feed = partitioned_scan(spark, feed_path(folder, name), SCHEMAS[name], layout)
        parts = [field.name for field in LAYOUTS[layout]]
        delivered = parse_date("data_particao") if "data_particao" in parts else calendar_date(*parts)
        time = F.col("data_medicao") if "data_medicao" in feed.columns else F.concat("data", F.lit(" "), "horario")
        measures = [c for c in feed.columns if c not in NOT_MEASURES and c not in parts]
        lost = [F.coalesce((~F.col(c).rlike(DECIMAL_PATTERN) & ~F.col(c).rlike(NAN_PATTERN)).cast("int"), F.lit(0)) for c in measures]
        rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("n")).select(
            "n",
            delivered.alias("entrega"),
            parse_local_datetime(time).alias("read_at"),
            functools.reduce(lambda a, b: a + b, lost).alias("lost"),
        )
        late = F.greatest(F.datediff("entrega", F.col("read_at").cast("date")), F.lit(0))
        reports.append(
            rows.groupBy(F.lit(name).alias("feed"), "entrega").agg(
                F.sum("n").alias("linhas"),
                F.sum(F.col("n") - 1).alias("repetidas"),
                F.sum(F.when(F.col("read_at").isNull(), F.col("n")).otherwise(0)).alias("ilegiveis"),
                F.sum(F.when(late > 0, F.col("n")).otherwise(0)).alias("atrasadas"),
                F.coalesce(F.max(late), F.lit(0)).cast("long").alias("atraso_max"),
                F.sum(F.col("n") * F.col("lost")).alias("perdidos"),
            )
        )
    return functools.reduce(DataFrame.unionByName, reports)


# DuckDB reference SQL over the raw feeds, used by the tests.
def _report_sql(name: str, layout: str) -> str:
    parts = [field.name for field in LAYOUTS[layout]]
    columns = [field.name for field in SCHEMAS[name].fields]
    text = "data_particao" if "data_particao" in parts else " || '-' || ".join(f"lpad(CAST({c} AS VARCHAR), {size}, '0')" for c, size in zip(parts, (4, 2, 2)))
    time = "data_medicao" if "data_medicao" in columns else "data || ' ' || horario"
    measures = [c for c in columns if c not in NOT_MEASURES and c not in parts]
    lost = " + ".join(f"coalesce(CAST(NOT regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?|(?i:nan)') AS INTEGER), 0)" for c in measures)
    return f"""
SELECT '{name}' AS feed, entrega, count(*) AS linhas, count(*) - count(DISTINCT whole) AS repetidas, count(*) - count(t) AS ilegiveis,
  count(*) FILTER (CAST(t AS DATE) < entrega) AS atrasadas, greatest(coalesce(max(entrega - CAST(t AS DATE)), 0), 0) AS atraso_max, sum(lost) AS perdidos
FROM (SELECT TRY_CAST({text} AS DATE) AS entrega, {lost} AS lost, {{{", ".join(f"'{c}': {c}" for c in columns)}}} AS whole,
  CASE WHEN regexp_full_match({time}, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') THEN TRY_CAST({time} AS TIMESTAMP) END AS t FROM {name}) GROUP BY entrega"""


DELIVERY_REPORT_SQL = " UNION ALL ".join(_report_sql(name, layout) for name, layout in READING_FEEDS.items())
