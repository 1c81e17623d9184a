"""Table-level cleaning operators: calendar parts and conformance to a schema."""

import datetime as dt

import pytest

from civiclake.operators import clean
from civiclake.operators.incremental import backfill_from
from tests.conftest import rows

def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 4, 5),), (None,)], "t timestamp_ntz")
    assert rows(clean.calendar_parts(df, "t").drop("t")) == [(2024, 3, 1, 4, dt.date(2024, 3, 1)), (None,) * 5]
    assert rows(clean.calendar_parts(df, "t", as_text=True, prefix="p_").select("p_mes", "p_hora")) == [("3", "4"), (None, None)]


def test_conform_lenient_and_strict(spark):
    schema = {"id": "string", "lat": "double", "n": "bigint", "day": "date", "at": "timestamp_ntz"}
    renames = {"day": "d", "at": "d2", "n": "x"}
    df = spark.createDataFrame(
        [("1", "-22.9", "2.5", "2024-01-05", "2024-01-05"), ("2", "N/A", "x", "2024-02-30", "N/A")],
        "id string, lat string, x string, d string, d2 string",
    )
    assert rows(clean.conform_lenient(df, schema, renames)) == [
        ("1", -22.9, 3, dt.date(2024, 1, 5), dt.datetime(2024, 1, 5)),
        ("2", None, None, None, None),
    ]
    assert clean.conform_strict(df.where("id = '1'"), schema, renames).count() == 1
    with pytest.raises(Exception, match="cannot convert"):
        clean.conform_strict(df, schema, renames).collect()


def test_backfill_from_has_no_upper_bound(spark):
    df = spark.createDataFrame([("2024", "5", "31"), ("2024", "6", "1"), ("2025", "1", "2")], "ano string, mes string, dia string")
    assert rows(backfill_from(df, dt.date(2024, 6, 1))) == [("2024", "6", "1"), ("2025", "1", "2")]
