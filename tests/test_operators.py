"""Reductions, load filters, orderings and checks on small rows with odd values."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from civiclake.functions.columns import mask_negative
from civiclake.operators import clean, dedupe, incremental, ordering, quality
from tests.conftest import rows

NAN = float("nan")


def test_collapse_min_rules(spark):
    df = spark.createDataFrame(
        [
            ("1", "t", 2.0, None),
            ("1", "t", 1.0, None),
            ("1", "t", None, 5.0),
            ("2", "t", NAN, 3.0),
            ("2", "t", 0.5, 1.0),
            ("3", None, None, None),
        ],
        "id string, t string, a double, b double",
    )
    out = {(r.id, r.t): (r.a, r.b) for r in dedupe.collapse_min(df, ["id", "t"], ["a", "b"]).collect()}
    assert out[("1", "t")] == (1.0, 5.0)
    assert math.isnan(out[("2", "t")][0]) and out[("2", "t")][1] == 1.0
    assert out[("3", None)] == (None, None)


def test_collapse_min_of_latest_matches_brute_force(spark):
    rng = random.Random(7)
    data = []
    for _ in range(400):
        v = rng.choice([None, NAN, 0.0, 1.5, 2.0, 3.25, rng.random()])
        data.append((rng.choice("ab"), rng.choice(["t1", "t2"]), dt.date(2024, 1, rng.randint(1, 3)), v))
    df = spark.createDataFrame(data, "id string, t string, d date, m double")
    got = {(r.id, r.t): (r.d, r.m) for r in dedupe.collapse_min_of_latest(df, ["id", "t"], "d", ["m"]).collect()}
    for key in {(i, t) for i, t, _, _ in data}:
        group = [(d, m) for i, t, d, m in data if (i, t) == key]
        top = max(d for d, _ in group)
        values = [m for d, m in group if d == top and m is not None]
        expected = None if not values else (NAN if any(math.isnan(v) for v in values) else min(values))
        d, m = got[key]
        assert d == top
        assert (m is None and expected is None) or (math.isnan(m) and math.isnan(expected)) or m == expected


def test_latest_per_key_compares_text_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [
            ("e1", "2024-01-02 10:00:00.000001", "a"),
            ("e1", "2024-01-02T09:00:00", "b"),  # 'T' sorts after ' ' as text, so this one wins
            ("e2", "2024-01-01 00:00:00", "x"),
            ("e2", "2024-01-01 00:00:00", "y"),
            ("e2", "2024-01-01 00:00:00", "y"),
            ("e3", "2024-01-01 00:00:00", None),
        ],
        "k string, c string, v string",
    )
    once = rows(dedupe.latest_per_key(df, "k", "c"))
    assert once == [("e1", "2024-01-02T09:00:00", "b"), ("e2", "2024-01-01 00:00:00", "y"), ("e3", "2024-01-01 00:00:00", None)]
    assert rows(dedupe.latest_per_key(df.repartition(5), "k", "c")) == once


def test_distinct_rows_merges_equal_typed_values(spark):
    df = spark.createDataFrame([("1.5",), ("1.50",), ("2",)], "x string")
    from civiclake.functions.columns import parse_decimal

    assert dedupe.distinct_rows(df.select(parse_decimal("x").alias("x"))).count() == 2


def test_mask_negatives_keeps_zero_nan_and_rows(spark):
    df = spark.createDataFrame([(-0.2,), (0.0,), (NAN,), (None,), (3.0,)], "m double")
    out = [r.m for r in df.select(mask_negative("m").alias("m")).collect()]
    assert out[0] is None and out[1] == 0.0 and math.isnan(out[2]) and out[3] is None and out[4] == 3.0


def test_filter_ids_exact_text(spark):
    df = spark.createDataFrame([("1",), ("1.0",), (" 1",), ("11",)], "id string")
    assert rows(clean.filter_ids(df, "id", ["1", "11"])) == [("1",), ("11",)]


def _days(df):
    return sorted(r[0] for r in df.collect())


def test_since_cursor_ymd_chronological_and_componentwise(spark):
    days = [dt.date(2024, 3, 30), dt.date(2024, 3, 31), dt.date(2024, 4, 1), dt.date(2024, 5, 31), dt.date(2025, 1, 31)]
    df = spark.createDataFrame([(d, d.year, d.month, d.day) for d in days], "d date, ano int, mes int, dia int")
    c = dt.date(2024, 3, 31)
    assert _days(incremental.since_cursor_ymd(df, c).select("d")) == days[1:]
    assert _days(incremental.since_cursor_ymd(df, c, componentwise=True).select("d")) == [days[1], days[3]]


def test_since_cursor_date_text_partitions(spark):
    parts = [("2024", "3", "2024-03-31"), ("2024", "4", "2024-04-01"), ("2024", "10", "2024-10-05"), ("2024", "3", "2024-03-30")]
    df = spark.createDataFrame(parts, "ano_particao string, mes_particao string, data_particao string")
    c = dt.date(2024, 3, 31)
    assert _days(incremental.since_cursor_date(df, c).select("data_particao")) == ["2024-03-31", "2024-04-01", "2024-10-05"]
    # Month text '10' sorts before '3', so the legacy part-by-part rule skips October.
    assert _days(incremental.since_cursor_date(df, c, componentwise=True).select("data_particao")) == [
        "2024-03-31",
        "2024-04-01",
    ]


def test_since_cursor_hour(spark):
    scans = [(dt.date(2024, 3, 31), 22), (dt.date(2024, 3, 31), 23), (dt.date(2024, 4, 1), 0), (dt.date(2024, 4, 1), 23)]
    df = spark.createDataFrame(
        [(d.year, d.month, d, h) for d, h in scans], "ano_particao int, mes_particao int, data_particao date, hora int"
    )
    cur = dt.datetime(2024, 3, 31, 23)
    got = sorted((r.data_particao, r.hora) for r in incremental.since_cursor_hour(df, cur).collect())
    assert got == scans[1:]
    got = sorted((r.data_particao, r.hora) for r in incremental.since_cursor_hour(df, cur, componentwise=True).collect())
    assert got == [scans[1], scans[3]]


def test_after_event_time_strict_and_inclusive(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 31, 0, 0),), (dt.datetime(2024, 3, 31, 0, 15),), (None,)], "t timestamp_ntz"
    )
    c = dt.date(2024, 3, 31)
    assert incremental.after_event_time(df, F.col("t"), c).count() == 1
    assert incremental.after_event_time(df, F.col("t"), c, inclusive=True).count() == 2


def test_lookback_window_bounds(spark):
    days = [dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 31), dt.date(2024, 4, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert _days(incremental.lookback_window(df, F.col("d"), dt.date(2024, 3, 31))) == days[1:3]


def test_capped_high_water(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 20, 3),), (dt.datetime(2024, 6, 1),)], "t timestamp_ntz")
    now = dt.datetime(2024, 6, 15, 12)
    r = incremental.capped_high_water(df, F.col("t"), now).first()
    assert r.high_water == dt.datetime(2024, 6, 20, 3) and r.cursor == now
    r = incremental.capped_high_water(df.where("false"), F.col("t"), now).first()
    assert r.high_water is None and r.cursor is None


def test_orderings(spark):
    df = spark.createDataFrame([("10",), ("9",), ("x",), (None,)], "id string")
    assert [r.id for r in ordering.sort_numeric_lenient(df, "id").collect()][2:] == ["9", "10"]
    assert [r.id for r in ordering.sort_text(df.where("id is not null"), "id").collect()] == ["10", "9", "x"]
    with pytest.raises(Exception, match="not integer text"):
        ordering.sort_numeric_strict(df, "id").collect()
    ok = df.where("id is null or id <> 'x'")
    assert [r.id for r in ordering.sort_numeric_strict(ok, "id").collect()] == [None, "9", "10"]


def test_quality_checks_count_failures(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", None), (None, "3"), (None, "3")], "k string, j string")
    assert rows(quality.check_unique(df, "k")) == [("a", 2)]
    assert quality.check_not_null(df, "j").count() == 1
    checks = [
        quality.Check("t", "k", "unique"),
        quality.Check("t", "k", "not_null"),
        quality.Check("t", "j", "unique", "warn"),
    ]
    report = {(r.check_name, r.severity): r.failures for r in quality.run_checks({"t": df}, checks).collect()}
    assert report == {("k_unique", "error"): 1, ("k_not_null", "error"): 2, ("j_unique", "warn"): 1}


def test_latest_per_key_rank_column(spark):
    df = spark.createDataFrame([("e1", "1", "a"), ("e1", "2", "b"), ("e2", "1", "c")], "k string, c string, v string")
    out = dedupe.latest_per_key(df, "k", "c", rank_col="rank")
    assert out.columns == ["k", "c", "v", "rank"]
    assert rows(out) == [("e1", "2", "b", 1), ("e2", "1", "c", 1)]
