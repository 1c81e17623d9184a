"""Structured Streaming versions of the curated jobs.

Each stream reads newly arrived staging files with an explicit schema and
applies every micro-batch to the month-partitioned table through
``foreachBatch``. The stored table itself is the state: a batch reads back
only the days it touches, merges, and rewrites them, so state size never
limits the stream, no lateness limit is needed, and nothing is dropped as
late. Every merge is idempotent (a minimum, a distinct union, a newest
version, or an upsert by key), so a micro-batch that is retried after a
failure, or replayed after a restart from the checkpoint, leaves the same
table. Progress is checkpointed in the folder the caller names, which
should be on the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.columns import parse_date
from civiclake.operators.clean import project_except
from civiclake.operators.dedupe import collapse_min, distinct_rows, latest_per_key
from civiclake.operators.ordering import in_ranges
from civiclake.plans import activities, incidents, rain, satellite, weather
from civiclake.sources.schemas import RAIN_15MIN_MEASURES, SCHEMAS
from civiclake.sources.store import read_monthly, rewrite_days, upsert_monthly, with_month


def read_new_files(spark: SparkSession, source: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``source`` with the declared schema of ``feed``.

    ``files_per_batch`` bounds the files one micro-batch takes (by default,
    all files that have arrived), which bounds the days a batch rewrites.
    """
    reader = spark.readStream.schema(SCHEMAS[feed])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_stream(stream: DataFrame, checkpoint: str, apply: Callable[[DataFrame], None]) -> None:
    """Processes everything available now, batch by batch, then returns."""
    query = (
        stream.writeStream.foreachBatch(lambda batch, _id: apply(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_upsert(stream: DataFrame, clean: Callable[[DataFrame], DataFrame], path: str, key: str, checkpoint: str) -> None:
    """Cleans each batch and upserts it by ``key``; a key repeated in a batch is stored once."""

    def apply(batch: DataFrame) -> None:
        upsert_monthly(clean(batch).dropDuplicates([key]), path, key)

    run_stream(stream, checkpoint, apply)


def stream_collapse_min(
    stream: DataFrame,
    typed: Callable[[DataFrame], DataFrame],
    keys: list[str],
    measures: list[str],
    time: str,
    finish: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
) -> None:
    """Keeps per-key minimums current: each batch's typed rows merge with the stored ones.

    ``time`` is the key by which rows are arranged; ``finish`` gives the stored columns of
    the reduced rows. The batch is reduced only once, together with the stored rows.
    """

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        return with_month(finish(collapse_min(in_ranges(old.unionByName(new), time), keys, measures)))

    def apply(batch: DataFrame) -> None:
        rewrite_days(typed(batch), path, merge, arranged=True)

    run_stream(stream, checkpoint, apply)


def stream_distinct(stream: DataFrame, typed: Callable[[DataFrame], DataFrame], time: str, path: str, checkpoint: str) -> None:
    """Keeps a row only if no equal row was stored by this or an earlier batch; rows are arranged by ``time``."""

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        return distinct_rows(in_ranges(old.unionByName(new), time))

    def apply(batch: DataFrame) -> None:
        rewrite_days(typed(batch), path, merge, arranged=True)

    run_stream(stream, checkpoint, apply)


def stream_latest(
    stream: DataFrame, columns: list[str], key: str, order_by: str, path: str, checkpoint: str
) -> None:
    """Keeps each key's newest raw row by ``order_by``, whatever order versions arrive in.

    The stored rows keep ``order_by`` so an older arrival never replaces a
    newer stored version; a key whose newest version changed day moves.
    """

    def apply(batch: DataFrame) -> None:
        newest = latest_per_key(batch.select(*columns), key, order_by).withColumn(
            "_day", parse_date("data_particao")
        )

        def merge(old: DataFrame, new: DataFrame) -> DataFrame:
            return latest_per_key(old.unionByName(new), key, order_by).select(*old.columns)

        rewrite_days(newest, path, merge, date_col="_day", key=key, key_fixes_day=False)

    run_stream(stream, checkpoint, apply)


# ---------------------------------------------------------------- jobs


def rain_stream_min(
    spark: SparkSession, source: str, path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streams the 15-minute gauge feed into its table; returns the stored rows."""
    stream = read_new_files(spark, source, "rain_gauge_feed", files_per_batch)
    stream_collapse_min(
        stream,
        rain.typed_rain_15min,
        rain.READING,
        RAIN_15MIN_MEASURES,
        "data_medicao",
        # The raw reading time tells rows apart that have no station id.
        lambda reduced: rain.finish_rain_15min(reduced, "data_medicao"),
        path,
        checkpoint,
    )
    return project_except(read_monthly(spark, path), "data_medicao")


def weather_stream_distinct(
    spark: SparkSession, source: str, path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streams the street weather feed, dropping rows already stored."""
    stream = read_new_files(spark, source, "street_weather_feed", files_per_batch)
    stream_distinct(stream, weather.type_weather_street, "data_medicao", path, checkpoint)
    return read_monthly(spark, path)


def satellite_stream_upsert(
    spark: SparkSession, source: str, path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streams grid files and upserts each scan by its cell key."""
    stream = read_new_files(spark, source, "satellite_grid_feed", files_per_batch)
    stream_upsert(stream, satellite.clean_satellite_grid, path, "primary_key", checkpoint)
    return read_monthly(spark, path)


def incidents_stream_latest(
    spark: SparkSession, source: str, path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streams incident versions; the table holds each incident's newest version."""
    stream = read_new_files(spark, source, "incident_feed", files_per_batch)
    stream_latest(stream, incidents.INCIDENT_COLUMNS, "id_evento", "created_at", path, checkpoint)
    return incidents.type_incident(read_monthly(spark, path))


def activities_stream_latest(
    spark: SparkSession, source: str, path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streams agency activities; the table holds each incident's newest activity."""
    stream = read_new_files(spark, source, "agency_activity_feed", files_per_batch)
    stream_latest(stream, activities.ACTIVITY_COLUMNS, "id_evento", "created_at", path, checkpoint)
    return activities.type_activity(read_monthly(spark, path), unaccent=True)


