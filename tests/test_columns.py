"""Column expressions: parsing, rounding, keys and accents on odd text."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from civiclake.functions import columns as C


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).first()[0]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2.4", 2.4), ("2.40", 2.4), ("0", 0.0), ("-0.2", -0.2), ("-9999", -9999.0), ("007", 7.0),
        ("ND", None), ("", None), ("1,5", None), ("1.5d", None), (" 1", None), ("1e5", None),
        ("2024", 2024.0), (".5", None), ("5.", None), (None, None), ("1.5\n", None),
    ],
)
def test_parse_decimal(spark, text, expected):
    assert one(spark, C.parse_decimal, text) == expected


def test_parse_decimal_nan_and_signed_zero(spark):
    for text in ("NaN", "nan", "NAN"):
        assert math.isnan(one(spark, C.parse_decimal, text))
    assert one(spark, lambda c: C.parse_decimal(c, allow_nan=False), "nan") is None
    zero = one(spark, C.parse_decimal, "-0")
    assert zero == 0.0 and math.copysign(1.0, zero) == 1.0


@pytest.mark.parametrize(
    "text, expected", [("2.5", 3), ("-2.5", -3), ("2.49", 2), ("271.5", 272), ("78", 78), ("NaN", None), ("x", None)]
)
def test_parse_rounded_halves_away_from_zero(spark, text, expected):
    assert one(spark, C.parse_rounded, text) == expected


@pytest.mark.parametrize(
    "text, expected", [("12.0", "12"), ("12.00", "12.00"), ("12", "12"), ("12 ", "12 "), ("1.0.0", "1.0"), (None, None)]
)
def test_strip_id_suffix(spark, text, expected):
    assert one(spark, C.strip_id_suffix, text) == expected


def test_strip_id_suffix_ignores_final_newline(spark):
    assert one(spark, C.strip_id_suffix, "12.0\n") == "12.0\n"


@pytest.mark.parametrize(
    "text, expected", [("5.0", "5"), ("005", "5"), ("5", "5"), ("2.5", "3"), ("sem pop", None), (None, None), ("NaN", None)]
)
def test_canonical_numeric_id(spark, text, expected):
    assert one(spark, C.canonical_numeric_id, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-05 10:15:00", dt.datetime(2024, 1, 5, 10, 15)),
        ("2024-01-05T10:15:00", None),
        ("2024-02-30 10:00:00", None),
        ("2024-01-05 24:00:00", None),
        ("2024", None),
        ("10:00:00", None),
        ("2024-01-05 10:00:00 junk", None),
        ("2024-01-05", None),
        (None, None),
    ],
)
def test_parse_local_datetime(spark, text, expected):
    assert one(spark, C.parse_local_datetime, text) == expected


def test_parse_local_datetime_keeps_wall_clock_in_a_gap(spark):
    # 2018-11-04 00:30 did not exist in Sao Paulo (clocks jumped forward); wall clock is kept as written.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert one(spark, C.parse_local_datetime, "2018-11-04 00:30:00") == dt.datetime(2018, 11, 4, 0, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_parse_datetime_or_date(spark):
    assert one(spark, C.parse_local_datetime_or_date, "2016-01-01") == dt.datetime(2016, 1, 1)
    assert one(spark, C.parse_local_datetime_or_date, "N/A") is None


@pytest.mark.parametrize(
    "text, expected",
    [("2024-01-05", dt.date(2024, 1, 5)), ("2024-02-30", None), ("2024-1-5", None), ("2024-01-05 00:00:00", None)],
)
def test_parse_date(spark, text, expected):
    assert one(spark, C.parse_date, text) == expected


@pytest.mark.parametrize("text, expected", [("12:00:00", "12:00:00"), ("1200", None), ("12:00", None), ("24:00:00", None)])
def test_parse_time_of_day(spark, text, expected):
    assert one(spark, C.parse_time_of_day, text) == expected


def test_hour_to_time(spark):
    assert one(spark, C.hour_to_time, 3, "int") == "03:00:00"
    assert one(spark, C.hour_to_time, 23, "int") == "23:00:00"
    assert one(spark, C.hour_to_time, 24, "int") is None


def test_parse_instant_zones(spark):
    utc = one(spark, C.parse_instant, "2024-01-05 10:00:00")
    offset = one(spark, C.parse_instant, "2024-01-05T07:00:00-03:00")
    assert utc is not None and utc == offset
    for other in ("", "yesterday", "2024-01-05T10:00:00", "2024-01-05 10:00:00.5", "2024-01-05T10:00:00Z", "2024-02-30 10:00:00"):
        assert one(spark, C.parse_instant, other) is None, other


def test_wall_clock_sao_paulo(spark):
    df = spark.createDataFrame([("2024-01-05 01:30:00",)], "x string")
    r = df.select(C.wall_clock(C.parse_instant("x"), "America/Sao_Paulo").alias("t")).first()[0]
    assert r == dt.datetime(2024, 1, 4, 22, 30)


def test_concat_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("1", "a"), ("2", None)], "i string, t string")
    assert [r[0] for r in df.select(C.concat_key("i", "t")).collect()] == ["1_a", None]


def test_strip_accents(spark):
    decomposed = "Remoção"  # made up for the test: text in decomposed form
    cases = {
        "Remoção": "Remocao",
        decomposed: "Remocao",
        "Concluído ": "Concluido ",
        "Bolsão d'água": "Bolsao d'agua",
        "Óleo": "Oleo",
        "1º ø ß": "1º ø ß",
        "ÀÉÎÕÜ ç": "AEIOU c",
    }
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    once = df.select("x", C.strip_accents("x").alias("y"))
    twice = once.select("x", "y", C.strip_accents("y").alias("z"))
    for x, y, z in twice.collect():
        assert y == cases[x]
        assert z == y


def test_calendar_date_never_fails(spark):
    df = spark.createDataFrame([(2024, 3, 31), (2024, 2, 30), (None, 1, 1)], "y int, m int, d int")
    assert [r[0] for r in df.select(C.calendar_date("y", "m", "d")).collect()] == [dt.date(2024, 3, 31), None, None]
    text = spark.createDataFrame([("2024", "3", "31"), ("2024", "x", "1")], "y string, m string, d string")
    assert [r[0] for r in text.select(C.calendar_date("y", "m", "d")).collect()] == [dt.date(2024, 3, 31), None]


def test_accents_are_removed_from_every_script(spark):
    df = spark.createDataFrame([("\u304c",), ("\u1e69",), ("Remo\u00e7\u00e3o",), ("\U0001109a",)], "t string")
    assert [r[0] for r in df.select(C.strip_accents("t")).collect()] == ["\u304b", "s", "Remocao", "\U00011099"]


def test_measures_that_are_not_negative(spark):
    texts = ["2.40", "-0", "-0.0", "-0.1", "-9999", "NaN", "1,5", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    both = df.select(C.parse_not_negative("t"), C.mask_negative(C.parse_decimal("t"))).collect()
    assert [str(a) for a, _ in both] == [str(b) for _, b in both] == ["2.4", "0.0", "0.0", "None", "None", "nan", "None", "None", "None"]
