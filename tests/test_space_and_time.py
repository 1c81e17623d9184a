"""Nearest places, readings as of a time, running totals and sketches against brute force."""

import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from civiclake.operators.space import nearest_places, within_km
from civiclake.operators.timeline import latest_at, running_total
from civiclake.plans import networks, overview, situation
from tests.reference import duckdb_rows


def apart(a, b):
    (p, q), (r, s) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


@pytest.fixture(scope="module")
def globe(spark):
    """Dense and lonely places, copies of one position, both sides of the date line, and a pole."""
    rng = random.Random(4)
    city = [(rng.uniform(-23, -22.9), rng.uniform(-43.3, -43.2)) for _ in range(80)]
    places = [*city, *[city[0]] * 3, (10.0, 179.99), (10.0, -179.99), (89.9, 5.0), (-45.5, 170.25)]
    points = [*[(rng.uniform(-23.05, -22.85), rng.uniform(-43.35, -43.15)) for _ in range(30)], city[0], (10.01, 179.999), (89.9, -175.0), (1.0, 1.0)]
    named = [(*place, f"p{at:02d}") for at, place in enumerate(places)]
    return (
        points, named,
        spark.createDataFrame(points + points[:3], "latitude double, longitude double"),
        spark.createDataFrame(named, "place_latitude double, place_longitude double, name string"),
    )


@pytest.mark.parametrize("count", [1, 3, 200])
def test_nearest_places(globe, count):
    points, named, point_table, place_table = globe
    found = {}
    for r in nearest_places(point_table, place_table, count, ["name"]).orderBy("ordem").collect():
        found.setdefault((r.latitude, r.longitude), []).append(r.name)
    for point in points:
        ranked = sorted(named, key=lambda place: (round(apart(point, place[:2]), 9), place[2]))
        assert found[point] == [place[2] for place in ranked[:count]]


def test_places_within_a_distance(globe):
    points, named, point_table, place_table = globe
    found = {(r.latitude, r.longitude, r.name) for r in within_km(point_table, place_table, 4.0).collect()}
    assert found == {(*point, name) for point in points for *place, name in named if apart(point, place) <= 4.0}


def test_nearest_places_compares_only_neighbours(globe, spark):
    *_, point_table, place_table = globe
    plan = nearest_places(point_table, place_table, 1, ["name"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and "Join Cross" not in plan and "CartesianProduct" not in plan


def test_only_the_nearest_places_of_a_point_are_moved(globe):
    *_, point_table, place_table = globe
    plan = nearest_places(point_table, place_table, 3, ["name"])._jdf.queryExecution().executedPlan().toString()
    assert re.search("WindowGroupLimit .*distancia_km.* Partial", plan) and "collect_set" not in plan


def test_readings_are_computed_once(spark):
    start = dt.datetime(2024, 1, 30, 12)
    raw = spark.createDataFrame([("a", start, 1), ("a", start, 2)], "key string, at timestamp_ntz, value int")
    events = spark.createDataFrame([(1, "a", start)], "n int, key string, at timestamp_ntz")
    readings = raw.groupBy("key", "at").agg(F.max("value").alias("value"))
    found = latest_at(events, readings, "key", "at", ["value"])
    assert [tuple(r) for r in found.collect()] == [(1, "a", start, start, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # The filters below both uses are the same, which is what lets Spark reuse the first one's shuffle.
    filters = [re.sub(r"#\d+L?", "", line).strip(" :+-") for above, line in zip(plan, plan[1:]) if "Aggregate [key" in above and "max(value" in above]
    assert len(filters) == 2 and len(set(filters)) == 1


def test_latest_reading_as_of_a_time(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 30, 12)
    moment = lambda: start + dt.timedelta(hours=rng.randint(0, 150) // 2 * 2)
    readings = [(rng.choice("ab"), moment(), rng.choice([None, 1, 2, 3])) for _ in range(40)] + [("a", None, 9), (None, start, 9)]
    events = [(at, rng.choice("abc"), moment() - dt.timedelta(hours=rng.choice([0, 1, 30]))) for at in range(60)] + [(90, None, start), (91, "a", None)]
    found = latest_at(
        spark.createDataFrame(events, "n int, key string, at timestamp_ntz"),
        spark.createDataFrame(readings, "key string, at timestamp_ntz, value int"), "key", "at", ["value"],
    )
    expected = {}
    for n, key, at in events:
        seen = [(t, value is not None, value or 0, value) for k, t, value in readings if k and t and at and k == key and t <= at]
        expected[n] = (max(seen)[0], max(seen)[3]) if seen else (None, None)
    assert {r.n: (r.reading_at, r.value) for r in found.collect()} == expected


def test_running_total_over_days(spark):
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * h), h % 5 - 1) for h in range(40)]
    found = running_total(spark.createDataFrame(rows, "at timestamp_ntz, change int"), "at", "change", "total").orderBy("at").collect()
    assert [r.total for r in found] == [sum(change for _, change in rows[: at + 1]) for at in range(40)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stations_seen_are_estimated_well(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    _, exact = duckdb_rows(overview.STATIONS_SEEN_SQL, root)
    exact = {row[:3]: tuple(map(int, row[3:])) for row in exact}
    found = {(r.tabela, r.periodo, r.inicio.isoformat()): tuple(r[3:]) for r in overview.stations_seen(spark, root).collect()}
    assert set(found) == set(exact)
    for key, (count, *estimates) in found.items():
        assert count == exact[key][0]
        for estimate, truth in zip(estimates, exact[key][1:]):
            assert abs(estimate - truth) <= max(1, 0.05 * truth)


def test_rain_levels_add_up(spark, data_dir):
    levels = {}
    for r in networks.rain_totals(spark, f"{data_dir}/odd").collect():
        total = levels.setdefault(r.nivel, [0.0, 0])
        total[0] += r.chuva_mm
        total[1] += r.leituras
    assert set(levels) == {"estacao", "mes", "rede", "total"}
    for mm, count in levels.values():
        assert count == levels["total"][1] and mm == pytest.approx(levels["total"][0])


def test_no_incident_is_dropped(spark, data_dir):
    root = f"{data_dir}/odd"
    known = spark.read.parquet(f"{root}/incident_feed.parquet").select("id_evento").distinct().count()
    for query in (situation.incident_rain, situation.incident_cameras):
        assert query(spark, root).select(F.col("id_evento")).distinct().count() == known
