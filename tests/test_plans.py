"""Physical plans: one shuffle per reduction, pruned partitions and columns, no Python rows."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from civiclake.plans import activities, incidents, rain, registries, replay, river, satellite, satellite_gauges, weather
from civiclake.plans.jobs import JOBS
from civiclake.sources.scan import read_feed
from civiclake.sources.schemas import SCHEMAS
from tests.conftest import rows
from tests.feeds import incident_rows, rain_gauge_rows


def plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def scans(df) -> list[str]:
    return [line for line in plan(df).splitlines() if "FileScan" in line]


PYTHON_NODES = ("EvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")

ALL_QUERIES = [
    rain.rain_15min, rain.rain_5min, rain.rain_network2, replay.rain_daily_replay, weather.weather_street,
    weather.weather_synoptic, river.river_level, satellite.satellite_rain_rate, satellite.satellite_rain_rate_hourly,
    incidents.incidents_current, incidents.incidents_versions, incidents.incidents_daily_replay,
    incidents.incidents_local_start, activities.activities_current, activities.activities_daily_replay,
    registries.stations_city_gauges, registries.procedures_unaccented,
]


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, data_dir, query):
    text = plan(query(spark, f"{data_dir}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_rain_reduction_is_one_shuffle_with_a_partial_step(spark, data_dir):
    text = plan(rain.rain_15min(spark, f"{data_dir}/sf0.001"))
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_min" in text


@pytest.mark.parametrize("name", ["rain_15min", "rain_state_network", "weather_street", "weather_synoptic", "river_level", "satellite_rain_rate"])
def test_a_first_load_is_arranged_by_day_in_the_shuffle_that_reduces_it(spark, data_dir, name):
    job = JOBS[name]
    feed = rain_state_feed(spark) if job.feed == "rain_state_feed" else read_feed(spark, f"{data_dir}/sf0.001", job.feed)
    assert plan(job.load(feed)).count("Exchange") == 1
    assert rows(job.load(feed)) == rows(job.transform(feed))


def test_a_first_load_of_rain_deals_days_evenly_to_tasks(spark):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    day = F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).cast("string")
    names = [f.name for f in SCHEMAS["rain_gauge_feed"].fields]
    values = {"id_estacao": F.lit("7"), "data_medicao": F.concat(day, F.lit(" 10:00:00"))}
    feed = spark.range(3 * tasks).select(*[values.get(n, F.lit("1")).cast(SCHEMAS["rain_gauge_feed"][n].dataType).alias(n) for n in names])
    loaded = JOBS["rain_15min"].load(feed).groupBy(F.spark_partition_id()).count().collect()
    assert [r[1] for r in loaded] == [3] * tasks


def rain_state_feed(spark):
    """Made-up readings with a repeat, a NaN and times that cannot be read."""
    names = [f.name for f in SCHEMAS["rain_state_feed"].fields]
    times = ["2024-01-31 10:00:00", "2024-01-31 10:00:00", "2024-02-01 00:00:00", "soon", None]
    values = {"id_estacao": "7", "ano_particao": "2024", "mes_particao": "1", "data_particao": "2024-01-31"}
    data = [tuple(t if n == "data_medicao" else values.get(n, "nan" if i == 1 else str(i)) for n in names) for i, t in enumerate(times)]
    return spark.createDataFrame(data, SCHEMAS["rain_state_feed"])


def test_rain_replay_is_one_shuffle(spark, data_dir):
    text = plan(replay.rain_daily_replay(spark, f"{data_dir}/sf0.001"))
    assert text.count("Exchange hashpartitioning") == 1
    assert "Window" not in text


def test_satellite_grid_is_a_pure_projection(spark, data_dir):
    assert "Exchange" not in plan(satellite.satellite_rain_rate(spark, f"{data_dir}/sf0.001"))


def test_cursor_reads_only_partition_columns(spark, data_dir):
    [scan] = scans(satellite.satellite_cursor(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<data_particao:date,hora:int>" in scan


def test_cursor_filter_prunes_delivery_partitions(spark, work_dir):
    from civiclake.sources.schemas import SCHEMAS

    root = f"{work_dir}/feeds"
    feed = spark.createDataFrame(rain_gauge_rows(seed=31), SCHEMAS["rain_gauge_feed"])
    feed.write.partitionBy("ano", "mes", "dia").parquet(f"{root}/rain_gauge_feed.parquet")
    df = rain.rain_since_cursor(spark, root, dt.date(2024, 1, 31))
    [scan] = scans(df)
    partition_filters = scan.split("PartitionFilters: [")[1].split("], ")[0]
    assert "ano#" in partition_filters and "dia#" in partition_filters
    expected = rain.clean_rain_15min(read_feed(spark, root, "rain_gauge_feed").where("make_date(ano, mes, dia) >= date'2024-01-31'"))
    assert sorted(map(str, df.collect())) == sorted(map(str, expected.collect()))


def test_lookback_window_prunes_date_partitions(spark, work_dir):
    from civiclake.sources.schemas import SCHEMAS

    root = f"{work_dir}/feeds"
    feed = spark.createDataFrame(incident_rows(seed=32), SCHEMAS["incident_feed"])
    feed.write.partitionBy("data_particao").parquet(f"{root}/incident_feed.parquet")
    [scan] = scans(incidents.incidents_last_30_days(spark, root, dt.date(2024, 2, 1)))
    assert "data_particao" in scan.split("PartitionFilters: [")[1].split("]")[0]


def test_partitioned_scan_types_partitions_as_declared(spark, work_dir):
    from civiclake.sources.scan import partitioned_scan
    from civiclake.sources.schemas import SCHEMAS

    path = f"{work_dir}/river_level_feed.parquet"
    rows = [("1", "2024-03-01 00:00:00", "1.5", "2024", "03", "2024-03-01")]
    spark.createDataFrame(rows, SCHEMAS["river_level_feed"]).write.partitionBy(
        "ano_particao", "mes_particao", "data_particao"
    ).parquet(path)
    df = partitioned_scan(spark, path, SCHEMAS["river_level_feed"], "year_month_date_text")
    assert df.first().mes_particao == "03"
    with pytest.raises(ValueError, match="partition column"):
        partitioned_scan(spark, path, SCHEMAS["river_level_feed"], "year_month_day_int")


def test_cursor_year_reaches_the_parquet_reader(spark, data_dir):
    [scan] = scans(rain.rain_since_cursor(spark, f"{data_dir}/sf0.001", dt.date(2024, 3, 31)))
    assert "GreaterThanOrEqual(ano,2024)" in scan.split("PushedFilters: [")[1]


def test_satellite_rows_are_never_sent_whole_to_every_task(spark, data_dir):
    text = plan(satellite_gauges.satellite_gauge_comparison(spark, f"{data_dir}/sf0.001")).splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    found = 0
    for at, line in enumerate(text):
        if "FileScan" in line and "rrqpe" in line:
            above, level = [], depth(line)
            for other in reversed(text[:at]):
                if depth(other) < level:
                    above, level = [*above, other], depth(other)
            assert "BroadcastExchange" not in next(other for other in above if "Exchange" in other)
            found += 1
    assert found
