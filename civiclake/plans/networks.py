"""Rain of the four gauge networks together: totals, rain events, and whether accumulations add up."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.plans import rain
from civiclake.plans.reports import reading_time
from civiclake.session import use_utc
from civiclake.sources.scan import read_feed
from civiclake.sources.schemas import RAIN_15MIN_MEASURES, RAIN_STATE_MEASURES

# Longest dry spell, in hours, inside one rain event.
DRY_HOURS = 6
# Delivered accumulations that the 15-minute values can confirm.
ACCUMULATIONS = {1: "acumulado_chuva_1_h", 4: "acumulado_chuva_4_h", 24: "acumulado_chuva_24_h", 96: "acumulado_chuva_96_h"}
# Difference in mm that rounding may explain.
TOLERANCE_MM = 0.05
# Days of one station that a task sums at a time; must be at least the longest accumulation.
SPAN_DAYS = 32


def network_rain(spark: SparkSession, root: str) -> DataFrame:
    """``rede, id_estacao, at, data_particao, chuva``: cleaned readings of all networks, with the rain since the last one."""
    use_utc(spark)
    partner = read_feed(spark, root, "rain_partner_feed")
    tables = {
        "rain_15min": (rain.rain_15min(spark, root), "acumulado_chuva_15_min"),
        "rain_network2": (rain.rain_network2(spark, root), "acumulado_chuva_10_min"),
        "rain_siren_network": (rain.clean_rain_siren(partner.where("rede = 'sirene'")), "acumulado_chuva_15_min"),
        "rain_state_network": (rain.clean_rain_state(partner.where("rede = 'estado'")), "acumulado_chuva_15_min"),
    }
    parts = [
        table.select(F.lit(name).alias("rede"), "id_estacao", reading_time(table).alias("at"), "data_particao", F.col(measure).alias("chuva"))
        for name, (table, measure) in tables.items()
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def rain_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rain by station and month, with subtotals by network and month, by network, and overall.

    Readings are summed once, per station and month; all levels come from those sums.
    """
    readings = network_rain(spark, root).where(F.col("data_particao").isNotNull() & F.col("chuva").isNotNull() & ~F.isnan("chuva"))
    monthly = readings.groupBy("rede", "id_estacao", F.trunc("data_particao", "month").alias("mes")).agg(
        F.sum("chuva").alias("chuva"), F.count(F.lit(1)).alias("n")
    )
    station = F.struct(F.col("rede"), F.col("id_estacao")).alias("station")
    levels = monthly.select("*", station).rollup("rede", "mes", "id_estacao").agg(
        F.grouping_id().alias("level"),
        F.sum("chuva").alias("chuva_mm"),
        F.sum("n").alias("leituras"),
        F.count_distinct("station").alias("estacoes"),
    )
    names = F.create_map(*[F.lit(x) for pair in ((0, "estacao"), (1, "mes"), (3, "rede"), (7, "total")) for x in pair])
    # Without any reading there is nothing to total.
    return levels.where(F.col("leituras") > 0).select(
        names[F.col("level").cast("int")].alias("nivel"), "rede", "id_estacao", "mes", "chuva_mm", "leituras", "estacoes"
    )


def rain_events(spark: SparkSession, root: str) -> DataFrame:
    """Each gauge's rain in separate events: wet readings at most six hours apart belong together.

    Readings are joined to spells within a day first. A day has at most four
    spells, so what is left to join across days is small for any station.
    """
    wet = network_rain(spark, root).where((F.col("chuva") > 0) & ~F.isnan("chuva") & F.col("at").isNotNull() & F.col("id_estacao").isNotNull())
    station = ["rede", "id_estacao"]

    def joined(spells: DataFrame, *within: str) -> DataFrame:
        order = Window.partitionBy(*within).orderBy("inicio")
        apart = F.timestamp_diff("SECOND", F.lag("fim").over(order), F.col("inicio")) > DRY_HOURS * 3600
        numbered = spells.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("spell", F.sum("starts").over(order))
        return numbered.groupBy(*within, "spell").agg(
            F.min("inicio").alias("inicio"),
            F.max("fim").alias("fim"),
            F.sum("leituras").alias("leituras"),
            F.sum("total_mm").alias("total_mm"),
            F.max("pico_mm").alias("pico_mm"),
        )

    readings = wet.select(
        *station,
        F.col("at").cast("date").alias("day"),
        F.col("at").alias("inicio"),
        F.col("at").alias("fim"),
        F.lit(1).alias("leituras"),
        F.col("chuva").alias("total_mm"),
        F.col("chuva").alias("pico_mm"),
    )
    return joined(joined(readings, *station, "day"), *station).drop("spell")


def rain_accumulation_check(spark: SparkSession, root: str) -> DataFrame:
    """Gauge readings whose delivered accumulation contradicts the station's own 15-minute values.

    Missing values could only add rain, so a sum above the delivered value is a
    contradiction, and one below it only if no value is missing. Stations are
    summed in spans of days; readings near the end of a span also go to the next.
    """
    table = rain.rain_15min(spark, root)
    at = reading_time(table)
    on_quarter = (F.minute("at") % 15 == 0) & (F.second("at") == 0)
    readings = table.select("id_estacao", at.alias("at"), *RAIN_15MIN_MEASURES).where(F.col("id_estacao").isNotNull() & F.col("at").isNotNull() & on_quarter)
    own = F.floor(F.datediff(F.col("at").cast("date"), F.lit("1970-01-01").cast("date")) / SPAN_DAYS)
    carried = F.floor((F.datediff(F.col("at").cast("date"), F.lit("1970-01-01").cast("date")) + max(ACCUMULATIONS) // 24) / SPAN_DAYS)
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("at")).alias("seconds")
    rained = F.when(~F.isnan("acumulado_chuva_15_min"), F.col("acumulado_chuva_15_min")).alias("rained")
    spans = readings.select("*", seconds, rained, own.alias("own"), F.explode(F.array_distinct(F.array(own, carried))).alias("span"))
    # Sums from the span's beginning grow row by row; a window's own sum is the difference of two.
    order = Window.partitionBy("id_estacao", "span").orderBy("seconds")
    so_far, sums = order.rangeBetween(Window.unboundedPreceding, 0), []
    for hours, measure in ACCUMULATIONS.items():
        before = order.rangeBetween(Window.unboundedPreceding, -hours * 3600)
        total = F.sum("rained").over(so_far) - F.coalesce(F.sum("rained").over(before), F.lit(0.0))
        sums.append(
            F.struct(
                F.lit(hours).alias("horas"),
                F.col(measure).alias("entregue_mm"),
                F.round(total, 9).alias("soma_mm"),
                (F.count("rained").over(so_far) - F.count("rained").over(before)).alias("leituras"),
            )
        )
    checked = spans.select("id_estacao", F.col("at").alias("data_medicao"), "own", "span", F.array(*sums).alias("sums")).where("own = span")
    excess = F.round(F.col("soma_mm") - F.col("entregue_mm"), 6)
    missing = F.col("leituras") < 4 * F.col("horas")
    return (
        checked.select("id_estacao", "data_medicao", F.inline("sums"))
        .where((F.col("leituras") > 0) & ~F.isnan("entregue_mm") & ((excess > TOLERANCE_MM) | (~missing & (excess < -TOLERANCE_MM))))
        .select("id_estacao", "data_medicao", "horas", "entregue_mm", "soma_mm", "leituras")
    )


# DuckDB reference SQL over the raw feeds, used by the tests.
_SIREN_SQL = rain.CLEANED_RAIN_15MIN_SQL.replace("FROM rain_gauge_feed", "FROM (FROM rain_partner_feed WHERE rede = 'sirene')")
STATE_RAIN_SQL = rain.reduced_rain_sql(
    "(FROM rain_partner_feed WHERE rede = 'estado')", RAIN_STATE_MEASURES, False, rain.timed_rain_columns(RAIN_STATE_MEASURES)
)
_AT = "data_particao + CAST(horario AS TIME)"
NETWORK_RAIN_SQL = f"""
SELECT 'rain_15min' AS rede, id_estacao, {_AT} AS t, data_particao, acumulado_chuva_15_min AS chuva FROM ({rain.CLEANED_RAIN_15MIN_SQL})
UNION ALL SELECT 'rain_network2', id_estacao, data_medicao, data_particao, acumulado_chuva_10_min FROM ({rain.CLEANED_RAIN_NETWORK2_SQL})
UNION ALL SELECT 'rain_siren_network', id_estacao, {_AT}, data_particao, acumulado_chuva_15_min FROM ({_SIREN_SQL})
UNION ALL SELECT 'rain_state_network', id_estacao, data_medicao, data_particao, acumulado_chuva_15_min FROM ({STATE_RAIN_SQL})
"""

RAIN_TOTALS_SQL = f"""
SELECT CASE grouping(rede, mes, id_estacao) WHEN 0 THEN 'estacao' WHEN 1 THEN 'mes' WHEN 3 THEN 'rede' ELSE 'total' END AS nivel,
  rede, id_estacao, mes, sum(chuva) AS chuva_mm, count(*) AS leituras, count(DISTINCT rede || '/' || coalesce('=' || id_estacao, '')) AS estacoes
FROM (SELECT *, CAST(date_trunc('month', data_particao) AS DATE) AS mes FROM ({NETWORK_RAIN_SQL}) WHERE data_particao IS NOT NULL AND NOT isnan(chuva))
GROUP BY ROLLUP (rede, mes, id_estacao)
"""

RAIN_EVENTS_SQL = f"""
WITH wet AS (SELECT * FROM ({NETWORK_RAIN_SQL}) WHERE chuva > 0 AND NOT isnan(chuva) AND t IS NOT NULL AND id_estacao IS NOT NULL),
gaps AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY rede, id_estacao ORDER BY t) > INTERVAL {DRY_HOURS} HOUR, true) AS starts FROM wet),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY rede, id_estacao ORDER BY t) AS event FROM gaps)
SELECT rede, id_estacao, min(t) AS inicio, max(t) AS fim, count(*) AS leituras, sum(chuva) AS total_mm, max(chuva) AS pico_mm
FROM numbered GROUP BY rede, id_estacao, event
"""

RAIN_ACCUMULATION_CHECK_SQL = f"""
WITH r AS (
  SELECT *, {_AT} AS t, CASE WHEN NOT isnan(acumulado_chuva_15_min) THEN acumulado_chuva_15_min END AS rained FROM ({rain.CLEANED_RAIN_15MIN_SQL})
  WHERE id_estacao IS NOT NULL AND horario IS NOT NULL AND epoch(CAST(horario AS TIME)) % 900 = 0),
sums AS (""" + " UNION ALL ".join(
    f"""SELECT id_estacao, t AS data_medicao, {hours} AS horas, {measure} AS entregue_mm, sum(rained) OVER w AS soma_mm, count(rained) OVER w AS leituras
  FROM r WINDOW w AS (PARTITION BY id_estacao ORDER BY t RANGE BETWEEN INTERVAL {hours * 3600 - 1} SECOND PRECEDING AND CURRENT ROW)"""
    for hours, measure in ACCUMULATIONS.items()
) + f""")
SELECT * FROM sums WHERE NOT isnan(entregue_mm)
  AND (round(soma_mm - entregue_mm, 6) > {TOLERANCE_MM} OR (leituras = 4 * horas AND round(soma_mm - entregue_mm, 6) < -{TOLERANCE_MM}))
"""
