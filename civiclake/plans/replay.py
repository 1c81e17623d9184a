"""Replays and restarts of the scheduled jobs.

``replay_daily`` runs a job once per day over a span of days, each run seeing
only the deliveries made by that day, exactly as a daily scheduler would.
The ``rain_*`` queries below exercise the 15-minute rain job's storage
contract: a month-partitioned table read back intact, a restart after a
stop between data write and cursor save, and the table a daily replay ends
with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.columns import calendar_date, parse_not_negative, strip_id_suffix
from civiclake.operators.dedupe import collapse_min_of_latest
from civiclake.plans import rain
from civiclake.plans.jobs import JOBS, CuratedJob, RunResult, read_table, run_job, table_path
from civiclake.session import scratch_path, use_utc
from civiclake.sources.scan import read_feed
from civiclake.sources.schemas import RAIN_15MIN_MEASURES
from civiclake.sources.store import MONTH, monthly_write, read_monthly, save_cursor


def replay_daily(
    spark: SparkSession,
    job: CuratedJob,
    feed: DataFrame,
    delivered: Column,
    warehouse: str,
    first_day: dt.date,
    last_day: dt.date,
    run_time: dt.time = dt.time(12),
) -> list[RunResult]:
    """Runs ``job`` once per day from ``first_day`` to ``last_day``.

    Run D sees the rows of ``feed`` whose ``delivered`` date is on or before
    D, and runs at D ``run_time``. Each run is a full Spark job; this is the
    day-by-day schedule itself, for checking and for rebuilding a table the
    way production built it.
    """
    results = []
    day = first_day
    while day <= last_day:
        visible = feed.where(delivered <= F.lit(day))
        results.append(run_job(spark, job, "", warehouse, dt.datetime.combine(day, run_time), feed=visible))
        day += dt.timedelta(days=1)
    return results


def gauge_delivery_date() -> Column:
    """Delivery day of a 15-minute gauge row (its ``ano``, ``mes``, ``dia``)."""
    return calendar_date("ano", "mes", "dia")


def rain_daily_replay(spark: SparkSession, root: str) -> DataFrame:
    """Table the daily 15-minute rain job ends with after replaying all deliveries.

    Run D loads the deliveries of D-1 and D (its cursor is the previous run's
    day) and replaces each key it holds. The last run to touch a key is the
    day after its latest delivery, which sees only that day's rows of the
    key, so the final row of a key is the transform of its rows delivered on
    its latest delivery date. Computed in one pass as one aggregation with a
    map-side partial step (``collapse_min_of_latest``), so a reading repeated
    in a large share of the feed is combined inside each input task.
    ``replay_daily`` runs the schedule day by day and tests check that both
    agree.
    """
    use_utc(spark)
    # A NULL id or time gives a NULL key, which the upserting job never keeps.
    feed = read_feed(spark, root, "rain_gauge_feed").where(F.col("data_medicao").isNotNull() & F.col("id_estacao").isNotNull())
    parsed = feed.select(
        strip_id_suffix("id_estacao").alias("id_estacao"),
        "data_medicao",
        gauge_delivery_date().alias("_delivered"),
        *[parse_not_negative(m).alias(m) for m in RAIN_15MIN_MEASURES],
    )
    reduced = collapse_min_of_latest(parsed, ["id_estacao", "data_medicao"], "_delivered", RAIN_15MIN_MEASURES)
    return rain.finish_rain_15min(reduced)


def rain_rerun_after_stop(spark: SparkSession, root: str, cursor: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """The 15-minute rain table after a stopped run is rerun from its cursor.

    Stores the transform of the deliveries before ``cursor`` with that
    cursor saved, runs the incremental job but stops it after the data write
    (no cursor saved), runs it again, and returns the stored rows with a
    key. Writes under the session's shared folder.
    """
    use_utc(spark)
    job = JOBS["rain_15min"]
    warehouse = scratch_path(spark, "rerun")
    feed = read_feed(spark, root, job.feed)
    start = dt.datetime.combine(cursor, dt.time())
    run_job(spark, job, root, warehouse, start, full=True, save=False, feed=feed.where(gauge_delivery_date() < F.lit(cursor)))
    save_cursor(spark, table_path(warehouse, job), start)
    now = start + dt.timedelta(hours=12)
    run_job(spark, job, root, warehouse, now, save=False)
    run_job(spark, job, root, warehouse, now)
    return read_table(spark, warehouse, "rain_15min").where(F.col("primary_key").isNotNull())


def rain_monthly_layout(spark: SparkSession, root: str) -> DataFrame:
    """Stores the full 15-minute rain table by month and reports each stored month.

    Columns: month (first day of the month; NULL for rows without a date)
    and rows (stored rows in it). Reads the table back from its month
    folders, so the month comes from the storage layout itself.
    """
    use_utc(spark)
    path = scratch_path(spark, "layout")
    monthly_write(rain.clean_rain_15min(read_feed(spark, root, "rain_gauge_feed"), by_day=True), path, arranged=True)
    stored = read_monthly(spark, path, keep_month=True)
    return stored.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows"))
