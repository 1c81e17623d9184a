"""The curated jobs as data: what each reads, how it cleans, how it is stored.

``JOBS`` lists every curated table. ``run_job`` performs one scheduled run of
a job:

* incremental time-series jobs read their load cursor, keep only the
  delivery partitions at or after it (``civiclake.operators.incremental``),
  clean them, upsert by key into the month-partitioned table, and save the
  run's time as the new cursor only after the data write succeeded;
* incident and activity jobs re-read the last 30 days of partitions relative
  to the run date and upsert, moving rows whose month changed;
* registry jobs rebuild their table whole.

A first run (no table yet) or a forced one loads all history. Everything is
parameterised by the run time, never read from the clock, so runs can be
replayed.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.columns import parse_local_datetime
from civiclake.operators.incremental import after_event_time, since_cursor_date, since_cursor_hour, since_cursor_ymd
from civiclake.operators.ordering import sort_numeric_lenient, sort_numeric_strict, sort_text
from civiclake.plans import activities, incidents, rain, registries, river, satellite, weather
from civiclake.sources.scan import read_feed
from civiclake.sources.store import (
    finish_swap,
    full_refresh,
    is_stored,
    monthly_write,
    read_cursor,
    read_monthly,
    save_cursor,
    upsert_monthly,
)

LoadFilter = Callable[[DataFrame, dt.datetime, bool], DataFrame]


def _ymd_int(feed: DataFrame, cursor: dt.datetime, componentwise: bool) -> DataFrame:
    return since_cursor_ymd(feed, cursor.date(), componentwise=componentwise)


def _ymd_text(feed: DataFrame, cursor: dt.datetime, componentwise: bool) -> DataFrame:
    return since_cursor_ymd(feed, cursor.date(), componentwise=componentwise, text_parts=True)


def _delivery_date(feed: DataFrame, cursor: dt.datetime, componentwise: bool) -> DataFrame:
    return since_cursor_date(feed, cursor.date(), componentwise=componentwise)


def _street_after(feed: DataFrame, cursor: dt.datetime, componentwise: bool) -> DataFrame:
    feed = since_cursor_date(feed, cursor.date(), componentwise=componentwise)
    return after_event_time(feed, parse_local_datetime("data_medicao"), cursor.date())


def _synoptic_after(feed: DataFrame, cursor: dt.datetime, componentwise: bool) -> DataFrame:
    feed = since_cursor_ymd(feed, cursor.date(), componentwise=componentwise, text_parts=True)
    return after_event_time(feed, weather.synoptic_reading_time(feed), cursor.date())


def _scan_hour(feed: DataFrame, cursor: dt.datetime, componentwise: bool) -> DataFrame:
    return since_cursor_hour(feed, cursor, componentwise=componentwise)


def _last_30_days(feed: DataFrame, now: dt.datetime, componentwise: bool) -> DataFrame:
    return incidents.last_30_days(feed, now.date())


def _activities_30_days(feed: DataFrame, now: dt.datetime, componentwise: bool) -> DataFrame:
    return activities.activities_window(feed, now.date())


@dataclass(frozen=True)
class CuratedJob:
    """One curated table and the job that keeps it current."""

    name: str
    dataset: str
    table: str
    feed: str
    transform: Callable[[DataFrame], DataFrame]
    key: str | None = None
    load_filter: LoadFilter | None = None
    key_fixes_day: bool = True
    saves_cursor: bool = True
    lookback: bool = False
    # A table of versions: a run replaces only those inside the days it read again.
    keeps_older: bool = False
    # Loads from a given date instead of from a saved cursor.
    backfill: bool = False
    sort: Callable[[DataFrame], DataFrame] | None = None
    # The transform can bring the rows of a day together, so that a first load writes them where they lie.
    by_day: bool = False

    def load(self, feed: DataFrame) -> DataFrame:
        """All of the table, arranged for storing by day if the transform can do so."""
        return self.transform(feed, by_day=True) if self.by_day else self.transform(feed)

    @property
    def incremental(self) -> bool:
        return self.key is not None


def _ts(name, dataset, table, feed, transform, load_filter) -> CuratedJob:
    return CuratedJob(name, dataset, table, feed, transform, key="primary_key", load_filter=load_filter, by_day=True)


def _lookback(name, table, feed, transform, key, load_filter, keeps_older=False) -> CuratedJob:
    return CuratedJob(
        name,
        "adm_cor_comando",
        table,
        feed,
        transform,
        key=key,
        load_filter=load_filter,
        key_fixes_day=False,
        saves_cursor=False,
        lookback=True,
        keeps_older=keeps_older,
    )


def _by_number(column: str, strict: bool = True) -> Callable[[DataFrame], DataFrame]:
    return lambda table: (sort_numeric_strict if strict else sort_numeric_lenient)(table, column)


def _by_text(column: str) -> Callable[[DataFrame], DataFrame]:
    return lambda table: sort_text(table, column)


def _registry(name, dataset, table, feed, transform, sort) -> CuratedJob:
    return CuratedJob(name, dataset, table, feed, transform, saves_cursor=False, sort=sort)


# Dataset and table names under which each curated table is published.
JOBS: dict[str, CuratedJob] = {
    j.name: j
    for j in [
        _ts(
            "rain_15min",
            "clima_pluviometro",
            "taxa_precipitacao_alertario",
            "rain_gauge_feed",
            rain.clean_rain_15min,
            _ymd_int,
        ),
        _ts(
            "rain_5min",
            "clima_pluviometro",
            "taxa_precipitacao_alertario_5min",
            "rain_fast_feed",
            rain.clean_rain_5min,
            _delivery_date,
        ),
        _ts(
            "rain_network2",
            "clima_pluviometro",
            "taxa_precipitacao_cemaden",
            "rain_network2_feed",
            rain.clean_rain_network2,
            _delivery_date,
        ),
        _ts(
            "rain_state_network",
            "clima_pluviometro",
            "taxa_precipitacao_inea",
            "rain_state_feed",
            rain.clean_rain_state,
            _delivery_date,
        ),
        _ts(
            "rain_siren_network",
            "clima_pluviometro",
            "taxa_precipitacao_websirene",
            "rain_siren_feed",
            rain.clean_rain_siren,
            _delivery_date,
        ),
        _ts(
            "weather_street",
            "clima_estacao_meteorologica",
            "meteorologia_alertario",
            "street_weather_feed",
            weather.clean_weather_street,
            _street_after,
        ),
        _ts(
            "weather_synoptic",
            "clima_estacao_meteorologica",
            "meteorologia_inmet",
            "weather_station_feed",
            weather.clean_weather_synoptic,
            _synoptic_after,
        ),
        CuratedJob(
            "weather_synoptic_backfill",
            "meio_ambiente_clima",
            "meteorologia_inmet_temp",
            "weather_station_feed",
            weather.clean_weather_synoptic,
            key="primary_key",
            load_filter=_ymd_text,
            saves_cursor=False,
            backfill=True,
            by_day=True,
        ),
        _ts(
            "weather_airfield",
            "clima_estacao_meteorologica",
            "meteorologia_redemet",
            "airfield_weather_feed",
            weather.clean_weather_airfield,
            _delivery_date,
        ),
        _ts(
            "river_level",
            "clima_fluviometro",
            "lamina_agua_inea",
            "river_level_feed",
            river.clean_river_level,
            _delivery_date,
        ),
        _ts(
            "satellite_rain_rate",
            "clima_satelite",
            "taxa_precipitacao_goes_16",
            "satellite_grid_feed",
            satellite.clean_satellite_grid,
            _scan_hour,
        ),
        _ts(
            "satellite_water",
            "clima_satelite",
            "quantidade_agua_precipitavel_goes_16",
            "satellite_water_feed",
            lambda f, by_day=False: satellite.clean_satellite_grid(f, "tpw", by_day),
            _scan_hour,
        ),
        _ts(
            "satellite_infrared",
            "clima_satelite",
            "infravermelho_longo_banda_13_goes_16",
            "satellite_infrared_feed",
            lambda f, by_day=False: satellite.clean_satellite_grid(f, "cmi", by_day),
            _scan_hour,
        ),
        _ts(
            "satellite_rain_rate_hourly",
            "meio_ambiente_clima",
            "taxa_precipitacao_satelite",
            "satellite_grid_feed",
            satellite.clean_satellite_grid_hourly,
            _scan_hour,
        ),
        _ts(
            "satellite_water_hourly",
            "meio_ambiente_clima",
            "quantidade_agua_precipitavel_satelite",
            "satellite_water_feed",
            lambda f, by_day=False: satellite.clean_satellite_grid_hourly(f, "tpw", by_day),
            _scan_hour,
        ),
        _lookback(
            "incidents_current",
            "ocorrencias",
            "incident_feed",
            incidents.clean_incidents_current,
            "id_evento",
            _last_30_days,
        ),
        _lookback(
            "incidents_versions",
            "ocorrencias_nova_api",
            "incident_feed",
            incidents.clean_incidents_versions,
            "id_evento",
            _last_30_days,
            keeps_older=True,
        ),
        _lookback(
            "activities_current",
            "ocorrencias_orgaos_responsaveis",
            "agency_activity_feed",
            activities.clean_activities_current,
            "primary_key",
            _activities_30_days,
        ),
        _lookback(
            "activities_verbatim",
            "ocorrencias_orgaos_responsaveis_nova_api",
            "agency_activity_feed",
            activities.clean_activities_verbatim,
            "primary_key",
            _activities_30_days,
        ),
        _registry(
            "stations_city_gauges",
            "clima_pluviometro",
            "estacoes_alertario",
            "rain_station_registry",
            registries.clean_city_gauges,
            _by_number("id_estacao"),
        ),
        _registry(
            "stations_street_weather",
            "clima_estacao_meteorologica",
            "estacoes_alertario_met",
            "rain_station_registry",
            registries.clean_street_weather_stations,
            _by_number("id_estacao"),
        ),
        _registry(
            "stations_network2",
            "clima_pluviometro",
            "estacoes_cemaden",
            "network2_station_registry",
            registries.clean_station_positions,
            _by_number("id_estacao", strict=False),
        ),
        _registry(
            "stations_siren",
            "clima_pluviometro",
            "estacoes_websirene",
            "siren_station_registry",
            registries.clean_station_positions,
            _by_number("id_estacao", strict=False),
        ),
        _registry(
            "stations_state_rain",
            "clima_pluviometro",
            "estacoes_inea",
            "state_rain_station_registry",
            registries.clean_state_rain_stations,
            _by_number("id_estacao"),
        ),
        _registry(
            "stations_state_river",
            "clima_fluviometro",
            "estacoes_inea_flu",
            "state_river_station_registry",
            registries.clean_state_river_stations,
            _by_number("id_estacao"),
        ),
        _registry(
            "stations_synoptic",
            "clima_estacao_meteorologica",
            "estacoes_inmet",
            "synoptic_station_registry",
            registries.clean_synoptic_stations,
            _by_text("id_estacao"),
        ),
        _registry(
            "stations_airfield",
            "clima_estacao_meteorologica",
            "estacoes_redemet",
            "airfield_station_registry",
            registries.clean_airfield_stations,
            _by_text("id_estacao"),
        ),
        _registry(
            "wind_bands",
            "clima_estacao_meteorologica",
            "intensidade_vento",
            "wind_band_table",
            registries.clean_wind_bands,
            None,
        ),
        _registry("cameras", "fiscalizacao_rua", "enderecos_cameras", "camera_registry", registries.clean_cameras, None),
        _registry(
            "procedures",
            "adm_cor_comando",
            "procedimento_operacional_padrao",
            "procedure_catalog",
            registries.clean_procedures,
            _by_number("id_pop"),
        ),
        _registry(
            "procedures_unaccented",
            "adm_cor_comando",
            "procedimento_operacional_padrao_nova_api",
            "procedure_catalog",
            registries.clean_procedures_unaccented,
            _by_number("id_pop"),
        ),
        _registry(
            "procedure_agencies",
            "adm_cor_comando",
            "procedimento_operacional_padrao_orgaos_responsaveis",
            "procedure_agency",
            registries.clean_procedure_agencies,
            None,
        ),
    ]
}

@dataclass(frozen=True)
class RunResult:
    """What one run did: the mode, the cursor it read (if any), and why it failed (if it did)."""

    job: str
    mode: str
    cursor: dt.datetime | None
    error: str | None = None


def table_path(warehouse: str, job: CuratedJob) -> str:
    """Folder of a job's curated table inside ``warehouse``."""
    return f"{warehouse.rstrip('/')}/{job.dataset}/{job.table}"


def run_job(
    spark: SparkSession,
    job: CuratedJob,
    feed_root: str,
    warehouse: str,
    now: dt.datetime,
    full: bool = False,
    componentwise: bool = False,
    overlap: dt.timedelta = dt.timedelta(0),
    save: bool = True,
    feed: DataFrame | None = None,
    backfill_from: dt.date | None = None,
) -> RunResult:
    """One scheduled run of ``job`` at wall-clock time ``now``.

    ``overlap`` re-reads that much before the cursor to pick up late
    deliveries; ``componentwise`` applies the part-by-part partition comparison of
    the legacy loads. ``save=False`` stops after the data write, before the cursor
    is saved (a rerun then repeats the same load). ``feed`` replaces the
    staging table (for example, the feed as it stood on a past day). A backfill
    job loads deliveries from ``backfill_from`` on, or all if it is ``None``.
    """
    path = table_path(warehouse, job)
    if feed is None:
        feed = read_feed(spark, feed_root, job.feed)
    finish_swap(spark, path)
    if not job.incremental:
        table = job.transform(feed)
        full_refresh(job.sort(table) if job.sort else table, path)
        return RunResult(job.name, "rebuild", None)
    exists = is_stored(spark, path)
    if job.backfill:
        if backfill_from is not None:
            feed = job.load_filter(feed, dt.datetime.combine(backfill_from, dt.time()), componentwise)
        if exists and not full:
            upsert_monthly(job.transform(feed), path, job.key)
        else:
            monthly_write(job.load(feed), path, arranged=job.by_day)
        return RunResult(job.name, "backfill", None)
    if job.lookback:
        if full or not exists:
            monthly_write(job.transform(feed), path, moving_key=job.key)
            return RunResult(job.name, "full", None)
        upsert_monthly(
            job.transform(job.load_filter(feed, now, componentwise)),
            path,
            job.key,
            key_fixes_day=job.key_fixes_day,
            since=now.date() - dt.timedelta(days=incidents.LOOKBACK_DAYS) if job.keeps_older else None,
        )
        return RunResult(job.name, "lookback", now)
    cursor = None if full or not exists else read_cursor(spark, path)
    if cursor is None:
        monthly_write(job.load(feed), path, arranged=job.by_day)
        mode = "full"
    else:
        cursor = min(cursor, now) - overlap
        batch = job.transform(job.load_filter(feed, cursor, componentwise))
        upsert_monthly(batch, path, job.key, key_fixes_day=job.key_fixes_day)
        mode = "incremental"
    if save and job.saves_cursor:
        save_cursor(spark, path, now)
    return RunResult(job.name, mode, cursor)


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A curated table as stored, without its storage helper column."""
    job = JOBS[name]
    path = table_path(warehouse, job)
    if job.incremental:
        df = read_monthly(spark, path)
        if df is None:
            raise FileNotFoundError(path)
        return df
    return spark.read.parquet(path)


def refresh_all(
    spark: SparkSession,
    feed_root: str,
    warehouse: str,
    now: dt.datetime,
    feeds: Mapping[str, DataFrame] | None = None,
    parallelism: int = 2,
    backfill_from: dt.date | None = None,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Runs every curated job (or those in ``names``) once for ``now``; returns one row per job.

    ``feeds`` supplies staging tables by name in place of reading them from
    ``feed_root``. The jobs are independent, so ``parallelism`` of them are
    submitted at a time from separate threads and Spark runs their stages
    side by side; a job that fails leaves its table as it was and does not stop
    the others. Columns: job, dataset, table_name, status (``stored`` or
    ``failed``), mode, cursor, rows (rows stored after the run, counted by Spark
    from the written table; NULL for a failed job) and error.
    """
    feeds = feeds or {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:

        def run(job: CuratedJob) -> RunResult:
            try:
                return run_job(spark, job, feed_root, warehouse, now, feed=feeds.get(job.feed), backfill_from=backfill_from)
            except Exception as error:  # reported in the job's row
                return RunResult(job.name, "failed", None, f"{type(error).__name__}: {error}"[:1000])

        results = list(pool.map(run, [job for job in JOBS.values() if names is None or job.name in names]))
    parts = []
    for r in results:
        job = JOBS[r.job]
        stored = read_table(spark, warehouse, r.job) if r.error is None else spark.range(1)
        rows = F.count(F.lit(1)) if r.error is None else F.lit(None).cast("long")
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("n"), rows.alias("rows")).select(
                F.lit(job.name).alias("job"),
                F.lit(job.dataset).alias("dataset"),
                F.lit(job.table).alias("table_name"),
                F.lit("stored" if r.error is None else "failed").alias("status"),
                F.lit(r.mode).alias("mode"),
                F.lit(r.cursor).cast("timestamp_ntz").alias("cursor"),
                "rows",
                F.lit(r.error).cast("string").alias("error"),
            )
        )
    return functools.reduce(DataFrame.unionByName, parts)
