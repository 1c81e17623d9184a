"""Load filters for incremental runs and the load cursor.

An incremental run reads only the delivery partitions at or after the saved
cursor. The filters below are written on the partition columns, so when the
staging feed is stored partitioned (``ano=/mes=/dia=`` folders) Catalyst turns
them into ``PartitionFilters`` and opens no file of the older folders; on a single
file they become pushed Parquet filters that skip row groups.

Two comparison rules are offered. The default compares calendar positions
chronologically, so a cursor of 2024-03-31 admits 2024-04-01. With
``componentwise=True`` each part is compared on its own (year >= y AND
month >= m AND day >= d), which is how the legacy loads filtered the feeds and
which skips, for example, every day of April after a 31 March cursor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import calendar_date


def since_cursor_ymd(
    df: DataFrame,
    cursor: dt.date,
    parts: tuple[str, str, str] = ("ano", "mes", "dia"),
    componentwise: bool = False,
    text_parts: bool = False,
) -> DataFrame:
    """Keeps deliveries whose year, month and day are on or after ``cursor``.

    ``text_parts`` marks partitions stored as unpadded text; under
    ``componentwise`` they are then compared as text, as delivered.
    """
    y, m, d = parts
    if componentwise:
        if text_parts:
            return df.where(
                (F.col(y) >= F.lit(str(cursor.year)))
                & (F.col(m) >= F.lit(str(cursor.month)))
                & (F.col(d) >= F.lit(str(cursor.day)))
            )
        return df.where((F.col(y) >= cursor.year) & (F.col(m) >= cursor.month) & (F.col(d) >= cursor.day))
    on_or_after = calendar_date(y, m, d) >= F.lit(cursor)
    if dict(df.dtypes).get(y) in ("int", "bigint", "smallint"):
        # Implied by the date test, and simple enough for the Parquet reader to
        # skip row groups and files of earlier years.
        on_or_after = (F.col(y) >= cursor.year) & on_or_after
    return df.where(on_or_after)


def since_cursor_date(
    df: DataFrame,
    cursor: dt.date,
    parts: tuple[str, str, str] = ("ano_particao", "mes_particao", "data_particao"),
    componentwise: bool = False,
) -> DataFrame:
    """Keeps deliveries whose delivery date is on or after ``cursor``.

    Works for text partitions (``'2024'``, ``'3'``, ``'2024-03-31'``) and for
    typed ones. Under ``componentwise`` text partitions compare as text, so
    month ``'10'`` is not ``>= '3'``.
    """
    y, m, d = parts
    if componentwise:
        dtype = dict(df.dtypes)[d]
        if dtype == "string":
            return df.where(
                (F.col(y) >= F.lit(str(cursor.year)))
                & (F.col(m) >= F.lit(str(cursor.month)))
                & (F.col(d) >= F.lit(cursor.isoformat()))
            )
        return df.where((F.col(y) >= cursor.year) & (F.col(m) >= cursor.month) & (F.col(d) >= F.lit(cursor)))
    dtype = dict(df.dtypes)[d]
    day = F.col(d).try_cast("date") if dtype == "string" else F.col(d)
    return df.where(day >= F.lit(cursor))


def since_cursor_hour(
    df: DataFrame,
    cursor: dt.datetime,
    parts: tuple[str, str, str, str] = ("ano_particao", "mes_particao", "data_particao", "hora"),
    componentwise: bool = False,
) -> DataFrame:
    """Keeps scans at or after the cursor hour (date partition plus hour)."""
    y, m, d, h = parts
    day = cursor.date()
    if componentwise:
        return df.where(
            (F.col(y) >= day.year) & (F.col(m) >= day.month) & (F.col(d) >= F.lit(day)) & (F.col(h) >= cursor.hour)
        )
    return df.where((F.col(d) > F.lit(day)) | ((F.col(d) == F.lit(day)) & (F.col(h) >= cursor.hour)))


def backfill_from(
    df: DataFrame,
    run_date: dt.date,
    parts: tuple[str, str, str] = ("ano", "mes", "dia"),
    text_parts: bool = True,
    componentwise: bool = False,
) -> DataFrame:
    """Keeps deliveries on or after a run date the caller gives, with no upper bound.

    The cursor rule of ``since_cursor_ymd`` with a date from the caller in
    place of a saved cursor: nothing is read from or saved to a cursor table.
    """
    return since_cursor_ymd(df, run_date, parts, componentwise=componentwise, text_parts=text_parts)


def after_event_time(df: DataFrame, reading_time: Column, cursor: dt.date, inclusive: bool = False) -> DataFrame:
    """Keeps readings after midnight of the cursor date (strictly by default).

    Rows whose reading time does not parse are dropped.
    """
    midnight = F.lit(dt.datetime.combine(cursor, dt.time())).cast("timestamp_ntz")
    return df.where(reading_time >= midnight if inclusive else reading_time > midnight)


def lookback_window(df: DataFrame, day: Column, today: dt.date, days: int = 30) -> DataFrame:
    """Keeps rows dated from ``today - days`` to ``today``, both included."""
    return df.where(day.between(F.lit(today - dt.timedelta(days=days)), F.lit(today)))


def capped_high_water(df: DataFrame, time: Column, now: dt.datetime) -> DataFrame:
    """One row: the greatest time in ``df`` and that time capped at ``now``.

    An empty input gives NULL for both; NULL is never replaced by ``now``.
    """
    cap = F.lit(now).cast("timestamp_ntz")
    high = F.max(time)
    return df.agg(high.alias("high_water"), F.when(high > cap, cap).otherwise(high).alias("cursor"))
