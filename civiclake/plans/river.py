"""River gauge job: water height per station and reading time.

One projection and a whole-row ``distinct``: ``1.5`` and ``1.50`` merge,
while a different height for the same station and time stays as a second
row with the same key. Negative heights and the ``-99`` sentinel are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.columns import concat_key, parse_decimal, parse_local_datetime
from civiclake.operators.dedupe import distinct_rows
from civiclake.operators.incremental import since_cursor_date
from civiclake.operators.ordering import days_together
from civiclake.session import use_utc
from civiclake.sources.scan import read_feed


def clean_river_level(feed: DataFrame, by_day: bool = False) -> DataFrame:
    """Typed, de-duplicated river readings keyed by raw id and raw time."""
    reading = parse_local_datetime("data_medicao")
    typed = feed.select(
        concat_key("id_estacao", "data_medicao").alias("primary_key"),
        "id_estacao",
        reading.alias("data_medicao"),
        parse_decimal("altura_agua").alias("altura_agua"),
        reading.cast("date").alias("data_particao"),
    )
    return distinct_rows(days_together(typed, by_day))


def river_level(spark: SparkSession, root: str) -> DataFrame:
    """First load of the river level table."""
    use_utc(spark)
    return clean_river_level(read_feed(spark, root, "river_level_feed"))


def river_since_cursor(spark: SparkSession, root: str, cursor: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """One incremental run: deliveries on or after the cursor date."""
    use_utc(spark)
    return clean_river_level(since_cursor_date(read_feed(spark, root, "river_level_feed"), cursor))


def river_since_cursor_componentwise(
    spark: SparkSession, root: str, cursor: dt.date = dt.date(2024, 3, 31)
) -> DataFrame:
    """One incremental run with year, month and date partitions each compared as text.

    The legacy load rule: month text is unpadded, so
    '10' to '12' sort before '3' and October to December are skipped.
    """
    use_utc(spark)
    feed = since_cursor_date(read_feed(spark, root, "river_level_feed"), cursor, componentwise=True)
    return clean_river_level(feed)


CLEANED_RIVER_LEVEL_SQL = """
SELECT DISTINCT
  id_estacao || '_' || data_medicao AS primary_key,
  id_estacao,
  CASE WHEN regexp_full_match(data_medicao, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(data_medicao, '%Y-%m-%d %H:%M:%S') END AS data_medicao,
  CASE WHEN regexp_full_match(altura_agua, '-?[0-9]+(\\.[0-9]+)?') THEN (CAST(altura_agua AS DOUBLE) + 0.0)
       WHEN lower(altura_agua) = 'nan' THEN 'NaN'::DOUBLE END AS altura_agua,
  CAST(CASE WHEN regexp_full_match(data_medicao, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(data_medicao, '%Y-%m-%d %H:%M:%S') END AS DATE) AS data_particao
FROM river_level_feed
"""

RIVER_SINCE_CURSOR_SQL = CLEANED_RIVER_LEVEL_SQL.replace(
    "FROM river_level_feed", "FROM river_level_feed WHERE TRY_CAST(data_particao AS DATE) >= DATE '2024-03-31'"
)
RIVER_SINCE_CURSOR_COMPONENTWISE_SQL = CLEANED_RIVER_LEVEL_SQL.replace(
    "FROM river_level_feed",
    "FROM river_level_feed WHERE ano_particao >= '2024' AND mes_particao >= '3' AND data_particao >= '2024-03-31'",
)
