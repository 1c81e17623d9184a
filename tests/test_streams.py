"""Streams over files arriving in several batches end with the batch job's rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from civiclake.operators import dedupe
from civiclake.plans import incidents, rain, satellite, weather
from civiclake.sources.schemas import SCHEMAS
from civiclake.plans import reports
from civiclake.streaming import board, recent
from civiclake.streaming import jobs as streams
from tests.conftest import rows
from tests.feeds import incident_rows, rain_gauge_rows


def _stage(spark, data, schema, folder, parts):
    """Appends ``data`` to ``folder`` as ``parts`` files, in list order."""
    step = -(-len(data) // parts)
    for i in range(0, len(data), step):
        spark.createDataFrame(data[i : i + step], schema).coalesce(1).write.mode("append").parquet(folder)


def test_rain_stream_keeps_minimums_across_batches_and_restarts(spark, work_dir):
    data = rain_gauge_rows(seed=21)
    data.sort(key=lambda r: (r[7], r[8], r[9]))
    src, table, ckpt = f"{work_dir}/src", f"{work_dir}/table", f"{work_dir}/ckpt"
    half = len(data) // 2
    _stage(spark, data[:half], SCHEMAS["rain_gauge_feed"], src, 3)
    streams.rain_stream_min(spark, src, table, ckpt, files_per_batch=1)
    _stage(spark, data[half:], SCHEMAS["rain_gauge_feed"], src, 3)  # arrives after a restart
    got = streams.rain_stream_min(spark, src, table, ckpt, files_per_batch=1)
    batch = rain.clean_rain_15min(spark.createDataFrame(data, SCHEMAS["rain_gauge_feed"]))
    assert rows(got) == rows(batch)


def test_a_batch_of_readings_is_reduced_once(spark, work_dir, monkeypatch):
    reduced = []
    collapse = dedupe.collapse_min
    count = lambda *args: reduced.append(1) or collapse(*args)
    monkeypatch.setattr(streams, "collapse_min", count)
    monkeypatch.setattr(rain, "collapse_min", count)
    _stage(spark, rain_gauge_rows(seed=3), SCHEMAS["rain_gauge_feed"], f"{work_dir}/src", 1)
    streams.rain_stream_min(spark, f"{work_dir}/src", f"{work_dir}/table", f"{work_dir}/ckpt").count()
    assert len(reduced) == 1


def test_rain_stream_tells_readings_without_a_station_apart(spark, work_dir):
    times = ["not a time", "no time either", "2024-01-05 10:00:00", "2024-01-05 10:15:00"]
    data = [(None, t, "1", "1", "1", "1", "1", 2024, 1, 5) for t in times for _ in range(2)]
    _stage(spark, data, SCHEMAS["rain_gauge_feed"], f"{work_dir}/src", 3)
    got = streams.rain_stream_min(spark, f"{work_dir}/src", f"{work_dir}/table", f"{work_dir}/ckpt", files_per_batch=1)
    assert rows(got) == rows(rain.clean_rain_15min(spark.createDataFrame(data, SCHEMAS["rain_gauge_feed"])))
    assert got.count() == 4


def test_weather_stream_distinct(spark, work_dir):
    raw = [
        ("1.0", "2024-01-05 10:00:00", "25.1", "1012", "20", "78.5", "271.5", "2", "26", "2024", "1", "2024-01-05"),
        ("1", "2024-01-05 10:00:00", "25.10", "1012", "20", "78.5", "271.5", "2", "26", "2024", "1", "2024-01-05"),
        ("1", "2024-01-05T10:15:00", "x", None, "-9999", "NaN", "", "2", "26", "2024", "1", "2024-01-05"),
        ("2", "2024-01-31 23:45:00", "22", "1010", "19", "80", "90", "1", "22", "2024", "2", "2024-02-01"),
    ]
    data = raw + raw  # every delivery repeated in a later batch
    src = f"{work_dir}/src"
    _stage(spark, data, SCHEMAS["street_weather_feed"], src, 4)
    got = streams.weather_stream_distinct(spark, src, f"{work_dir}/table", f"{work_dir}/ckpt", files_per_batch=1)
    batch = weather.clean_weather_street(spark.createDataFrame(data, SCHEMAS["street_weather_feed"]))
    assert got.count() == 4
    assert rows(got.select(*batch.columns)) == rows(batch)


def test_incident_stream_rejects_older_arrivals(spark, work_dir):
    data = incident_rows(seed=22)
    data.sort(key=lambda r: r[13], reverse=True)  # newest versions arrive first
    src = f"{work_dir}/src"
    _stage(spark, data, SCHEMAS["incident_feed"], src, 4)
    got = streams.incidents_stream_latest(spark, src, f"{work_dir}/table", f"{work_dir}/ckpt", files_per_batch=1)
    batch = incidents.clean_incidents_current(spark.createDataFrame(data, SCHEMAS["incident_feed"]))
    assert rows(got) == rows(batch)


def test_satellite_stream_upserts_scans_delivered_twice(spark, work_dir):
    day = dt.date(2024, 1, 31)
    scan = [("03:00:00", "-22.96", "-43.2", v, 2024, 1, day, 3) for v in ("0", "1.5")]
    scan += [("03:00:00", "-25", "-43.2", "nan", 2024, 1, day, 3)]
    src = f"{work_dir}/src"
    _stage(spark, scan + scan, SCHEMAS["satellite_grid_feed"], src, 2)
    got = streams.satellite_stream_upsert(spark, src, f"{work_dir}/table", f"{work_dir}/ckpt", files_per_batch=1)
    batch = satellite.clean_satellite_grid(spark.createDataFrame(scan, SCHEMAS["satellite_grid_feed"]))
    assert got.count() == batch.select("primary_key").distinct().count() == 2
    assert got.where(F.col("primary_key").endswith("-22.96_-43.2")).first().rrqpe in (0.0, 1.5)


def test_recent_rows_are_remembered_across_a_restart(spark, work_dir):
    """Repeats in later batches are dropped; rows without a time have a path of their own."""
    day = lambda d: f"2024-01-{d:02d}"
    row = lambda station, d, time="10:00:00": (station, f"{day(d)} {time}", "25.1", "1012", "20", "78", "271", "2", "26", "2024", "1", day(d))
    first = [row("1", 5), row("1", 6), ("2", None, "1", "1", "1", "1", "1", "1", "1", "2024", "1", day(6))]
    later = [*first, row("1", 7), row("1.0", 6), row("3", 2), ("2", None, "2", "1", "1", "1", "1", "1", "1", "2024", "1", day(7))]
    places = [f"{work_dir}/{name}" for name in ("src", "table", "ckpt")]
    _stage(spark, first, SCHEMAS["street_weather_feed"], places[0], 2)
    assert recent.weather_stream_recent(spark, *places, files_per_batch=1).count() == 3
    _stage(spark, later, SCHEMAS["street_weather_feed"], places[0], 3)
    got = recent.weather_stream_recent(spark, *places, files_per_batch=1)
    batch = weather.clean_weather_street(spark.createDataFrame(first + later, SCHEMAS["street_weather_feed"]))
    # A key keeps the id's text, so '1' and '1.0' at one time are two rows.
    assert rows(got.select(*batch.columns)) == rows(batch)


def test_recent_rows_take_one_batch_per_delivery(spark, work_dir):
    """No empty batch follows to forget old rows, and the session's own setting stays."""
    before = spark.conf.get(recent.EMPTY_BATCHES_CONF)
    places = [f"{work_dir}/{name}" for name in ("src", "table", "ckpt")]
    for month in ("01", "03"):
        row = ("1", f"2024-{month}-05 10:00:00", "25.1", "1012", "20", "78", "271", "2", "26", "2024", month, f"2024-{month}-05")
        _stage(spark, [row, row], SCHEMAS["street_weather_feed"], places[0], 1)
        assert recent.weather_stream_recent(spark, *places).count() == int(month) // 2 + 1
    assert sorted(f for f in os.listdir(f"{places[2]}/timed/commits") if f.isdigit()) == ["0", "1"]
    assert spark.conf.get(recent.EMPTY_BATCHES_CONF) == before


def test_a_late_reading_splits_a_silence_on_the_board(spark, work_dir, monkeypatch):
    monkeypatch.setattr(board, "BOARD_TABLES", {"rain_15min": board.BOARD_TABLES["rain_15min"]})
    reading = lambda station, time, *delivered: (station, time, "0", "0", "0", "0", "0", *delivered)
    source = {"rain_gauge_feed": f"{work_dir}/src"}

    def arrive(*data):
        _stage(spark, list(data), SCHEMAS["rain_gauge_feed"], source["rain_gauge_feed"], 1)
        found = board.station_board_stream(spark, source, f"{work_dir}/table", f"{work_dir}/ckpt")
        return {r.id_estacao: (r.ultima_leitura.isoformat(" "), r.silenciosa, r.silencios) for r in found.collect()}

    start, end = reading("1", "2024-01-31 20:00:00", 2024, 1, 31), reading("1", "2024-02-01 09:00:00", 2024, 2, 1)
    assert arrive(start, end, reading("2", "2024-02-01 02:59:59", 2024, 2, 1)) == {
        "1": ("2024-02-01 09:00:00", False, 1), "2": ("2024-02-01 02:59:59", True, 0)
    }
    # Thirteen hours of silence become two of six and a half, then end altogether.
    assert arrive(end, reading("1.0", "2024-02-01 02:30:00", 2024, 3, 9))["1"] == ("2024-02-01 09:00:00", False, 2)
    assert arrive(reading("1", "2024-01-31 23:00:00", 2024, 3, 9), reading("1", "2024-02-01 05:00:00", 2024, 3, 9))["1"][2] == 0


def test_the_board_agrees_with_the_outage_report(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    times = [
        table.select(F.lit(name).alias("tabela"), "id_estacao", reports.reading_time(table).alias("at")).dropna().distinct()
        for name, table in reports.reading_tables(spark, root).items()
    ]
    found = board.station_board(times[0].unionByName(times[5]))
    outages = {}
    for r in reports.station_outages(spark, root).where("tabela IN ('rain_15min', 'river_level')").collect():
        closed, open_ = outages.get((r.tabela, r.id_estacao), (0, False))
        outages[r.tabela, r.id_estacao] = (closed + (r.fim is not None), open_ or r.fim is None)
    assert {(r.tabela, r.id_estacao): (r.silencios, r.silenciosa) for r in found.collect() if r.silencios or r.silenciosa} == outages
