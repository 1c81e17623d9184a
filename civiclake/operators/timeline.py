"""Operations along time that never gather a key's whole history in one task.

Each works in two steps: inside single days, where a group is small, and then
over one summary row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_at(events: DataFrame, readings: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """Adds to every event the latest reading of its ``key`` at or before ``at``, however old.

    Both sides have ``key`` and the time ``at``. New columns are ``reading_at``
    and ``values``, NULL without such a reading or with a NULL key or time. Of
    readings at the same time the greatest values win.
    """
    day = F.col(at).cast("date").alias("_day")
    reading = F.struct(F.col(at).alias("reading_at"), *values).alias("_reading")
    # The day is tested too, so that both uses of the readings are the same and Spark computes them once.
    known = readings.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, at, day, reading).where(F.col("_day").isNotNull())
    asked = events.select(key, at).where(F.col(key).isNotNull() & F.col(at).isNotNull()).distinct().select(key, at, day)
    # Within the day: readings come before what asks at the same time.
    both = known.withColumn("_asks", F.lit(False)).unionByName(asked.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_day").orderBy(at, "_asks", "_reading").rowsBetween(Window.unboundedPreceding, 0)
    today = both.withColumn("_today", F.last("_reading", ignorenulls=True).over(so_far)).where("_asks")
    # Before the day: the last reading of the latest day that has one.
    days = known.groupBy(key, "_day").agg(F.max("_reading").alias("_reading"))
    days = days.unionByName(asked.select(key, "_day").distinct(), allowMissingColumns=True)
    days = days.groupBy(key, "_day").agg(F.max("_reading").alias("_reading"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select(key, "_day", F.last("_reading", ignorenulls=True).over(before).alias("_earlier"))
    found = today.join(earlier, [key, "_day"]).select(key, at, F.coalesce("_today", "_earlier").alias("_found"))
    return events.join(found, [key, at], "left").select(*events.columns, "_found.*")


def running_total(changes: DataFrame, at: str, change: str, total: str) -> DataFrame:
    """Adds the sum of ``change`` over all rows up to and including each time; ``at`` must be distinct.

    Each day passes one sum on to the next, so only days are ordered as a whole.
    """
    dated = changes.withColumn("_day", F.col(at).cast("date"))
    days = dated.groupBy("_day").agg(F.sum(change).alias("_sum"))
    before = F.sum("_sum").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    carried = days.select("_day", F.coalesce(before, F.lit(0)).alias("_carried"))
    within = F.sum(change).over(Window.partitionBy("_day").orderBy(at))
    return dated.withColumn(total, within).join(carried, "_day").withColumn(total, F.col(total) + F.col("_carried")).drop("_day", "_carried")
