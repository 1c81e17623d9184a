"""Month-partitioned storage, keyed upserts, cursors and job runs."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from civiclake.functions.columns import calendar_date
from civiclake.plans import jobs, rain, registries
from civiclake.plans.jobs import JOBS, read_table, run_job, table_path
from civiclake.sources import store
from civiclake.sources.scan import read_feed
from civiclake.sources.store import (
    full_refresh,
    keyed_upsert,
    monthly_write,
    read_cursor,
    read_monthly,
    upsert_monthly,
)
from tests.conftest import rows
from tests.feeds import incident_rows, rain_gauge_rows, write_feed

SCHEMA = "k string, v string, data_particao date"


def test_keyed_upsert_replaces_whole_rows_and_reinserts_null_keys(spark):
    old = spark.createDataFrame([("a", "1", None), ("b", "1", None), (None, "n", None)], SCHEMA)
    new = spark.createDataFrame([("a", "2", None), ("c", "2", None), (None, "n", None)], SCHEMA)
    assert rows(keyed_upsert(old, new, "k")) == [
        ("a", "2", None), ("b", "1", None), ("c", "2", None), (None, "n", None), (None, "n", None)
    ]


def test_monthly_table_keeps_days_and_null_dates(spark, work_dir):
    """Stored by month, each month split into days; the row's own date is kept."""
    data = [("a", "1", dt.date(2024, 1, 31)), ("b", "1", dt.date(2024, 2, 1)), ("c", "1", None)]
    monthly_write(spark.createDataFrame(data, SCHEMA), work_dir)
    stored = read_monthly(spark, work_dir, keep_month=True)
    assert rows(stored.select("k", "data_particao", "month", "day")) == [
        ("a", dt.date(2024, 1, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
        ("b", dt.date(2024, 2, 1), dt.date(2024, 2, 1), dt.date(2024, 2, 1)),
        ("c", None, None, None),
    ]
    assert read_monthly(spark, work_dir).columns == ["k", "v", "data_particao"]


def test_upsert_moves_a_key_to_its_new_month(spark, work_dir):
    monthly_write(spark.createDataFrame([("a", "1", dt.date(2024, 1, 31)), ("b", "1", dt.date(2024, 1, 5))], SCHEMA), work_dir)
    moved = spark.createDataFrame([("a", "2", dt.date(2024, 2, 2))], SCHEMA)
    upsert_monthly(moved, work_dir, "k", key_fixes_day=False)
    assert rows(read_monthly(spark, work_dir)) == [("a", "2", dt.date(2024, 2, 2)), ("b", "1", dt.date(2024, 1, 5))]
    # The only row of January moves too: the month ends up empty, not stale.
    upsert_monthly(spark.createDataFrame([("b", "3", dt.date(2024, 3, 1))], SCHEMA), work_dir, "k", key_fixes_day=False)
    assert rows(read_monthly(spark, work_dir)) == [("a", "2", dt.date(2024, 2, 2)), ("b", "3", dt.date(2024, 3, 1))]


def test_upsert_of_an_empty_batch_changes_nothing(spark, work_dir):
    monthly_write(spark.createDataFrame([("a", "1", dt.date(2024, 1, 31))], SCHEMA), work_dir)
    upsert_monthly(spark.createDataFrame([], SCHEMA), work_dir, "k")
    assert rows(read_monthly(spark, work_dir)) == [("a", "1", dt.date(2024, 1, 31))]


def test_strict_rebuild_fails_without_writing(spark, work_dir):
    good = spark.createDataFrame([("1", "a")], "id_pop string, pop_titulo string")
    full_refresh(registries.clean_procedures(good), work_dir)
    bad = spark.createDataFrame([("1", "a"), ("x", "b")], "id_pop string, pop_titulo string")
    with pytest.raises(Exception, match="not integer text"):
        full_refresh(registries.clean_procedures(bad), work_dir)
    assert rows(spark.read.parquet(work_dir)) == [("1", "a")]


def test_incremental_runs_match_one_full_load(spark, work_dir):
    """Deliveries arriving day by day, loaded incrementally, equal one load of all of them.

    Keys here are unique per delivery day and nothing arrives late, the case
    where an incremental upsert must agree with a full load.
    """
    data = [r for r in rain_gauge_rows(seed=5) if r[1] is not None]
    by_key = {}
    for r in data:
        by_key.setdefault((r[0].removesuffix(".0"), r[1]), r)
    data = [r for r in by_key.values() if r[1][:10] == f"{r[7]:04d}-{r[8]:02d}-{r[9]:02d}"]
    root = f"{work_dir}/feeds"
    write_feed(spark, root, "rain_gauge_feed", data)
    feed = read_feed(spark, root, "rain_gauge_feed")
    job = JOBS["rain_15min"]
    days = sorted({dt.date(r[7], r[8], r[9]) for r in data})
    for d in days:
        visible = feed.where(calendar_date("ano", "mes", "dia") <= F.lit(d))
        run_job(spark, job, root, f"{work_dir}/wh", dt.datetime.combine(d, dt.time(23, 59)), feed=visible)
    assert read_cursor(spark, table_path(f"{work_dir}/wh", job)) == dt.datetime.combine(days[-1], dt.time(23, 59))
    assert rows(read_table(spark, f"{work_dir}/wh", "rain_15min")) == rows(rain.clean_rain_15min(feed))


def test_stopped_run_is_rerun_to_the_same_table(spark, work_dir):
    root = f"{work_dir}/feeds"
    write_feed(spark, root, "rain_gauge_feed", rain_gauge_rows(seed=6))
    job = JOBS["rain_15min"]
    first = dt.datetime(2024, 1, 31, 12)
    feed = read_feed(spark, root, "rain_gauge_feed")
    early = feed.where(calendar_date("ano", "mes", "dia") < F.lit(first.date()))
    for wh in ("clean", "stopped"):
        run_job(spark, job, root, f"{work_dir}/{wh}", first, feed=early)
    later = first + dt.timedelta(days=3)
    run_job(spark, job, root, f"{work_dir}/clean", later)
    run_job(spark, job, root, f"{work_dir}/stopped", later, save=False)
    assert read_cursor(spark, table_path(f"{work_dir}/stopped", job)) == first
    run_job(spark, job, root, f"{work_dir}/stopped", later)
    assert rows(read_table(spark, f"{work_dir}/stopped", "rain_15min")) == rows(read_table(spark, f"{work_dir}/clean", "rain_15min"))


def test_upsert_is_idempotent_for_unique_keys(spark, work_dir):
    base = [("a", "1", dt.date(2024, 1, 31)), ("b", "1", dt.date(2024, 2, 1))]
    batch = spark.createDataFrame([("a", "2", dt.date(2024, 1, 31)), ("c", "2", dt.date(2024, 2, 3))], SCHEMA)
    monthly_write(spark.createDataFrame(base, SCHEMA), work_dir)
    upsert_monthly(batch, work_dir, "k")
    once = rows(read_monthly(spark, work_dir))
    upsert_monthly(batch, work_dir, "k")
    assert rows(read_monthly(spark, work_dir)) == once


def test_upsert_can_refuse_a_repeated_key_that_matches_a_stored_row(spark, work_dir):
    monthly_write(spark.createDataFrame([("a", "1", dt.date(2024, 1, 31))], SCHEMA), work_dir)
    clash = spark.createDataFrame([("a", "2", dt.date(2024, 1, 31)), ("a", "3", dt.date(2024, 1, 31))], SCHEMA)
    with pytest.raises(ValueError, match="more than once"):
        upsert_monthly(clash, work_dir, "k", repeated="fail")
    assert rows(read_monthly(spark, work_dir)) == [("a", "1", dt.date(2024, 1, 31))]
    fresh = spark.createDataFrame([("b", "2", dt.date(2024, 1, 31)), ("b", "3", dt.date(2024, 1, 31))], SCHEMA)
    upsert_monthly(fresh, work_dir, "k", repeated="fail")
    assert [r.k for r in read_monthly(spark, work_dir).collect()].count("b") == 2
    upsert_monthly(clash, work_dir, "k")
    assert sorted(r.v for r in read_monthly(spark, work_dir).where("k = 'a'").collect()) == ["2", "3"]


def test_versions_older_than_the_window_stay(spark, work_dir):
    monthly_write(spark.createDataFrame([("a", "1", dt.date(2024, 1, 5)), ("a", "2", dt.date(2024, 3, 1))], SCHEMA), work_dir)
    batch = spark.createDataFrame([("a", "3", dt.date(2024, 3, 2))], SCHEMA)
    upsert_monthly(batch, work_dir, "k", key_fixes_day=False, since=dt.date(2024, 2, 1))
    assert rows(read_monthly(spark, work_dir)) == [("a", "1", dt.date(2024, 1, 5)), ("a", "3", dt.date(2024, 3, 2))]


def test_next_run_finishes_a_broken_swap(spark, work_dir, monkeypatch):
    monthly_write(spark.createDataFrame([("a", "1", dt.date(2024, 1, 31)), ("b", "1", dt.date(2024, 1, 31))], SCHEMA), work_dir)

    def stop_halfway(spark, staged, target, columns, emptied, by_day):
        # As if the machine stopped after the old day was removed and before the new one was in place.
        shutil.rmtree(f"{target}/month=2024-01-01/day=2024-01-31")
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(store, "_write_swap", stop_halfway)
        with pytest.raises(OSError, match="stopped"):
            upsert_monthly(spark.createDataFrame([("a", "2", dt.date(2024, 1, 31))], SCHEMA), work_dir, "k")
    upsert_monthly(spark.createDataFrame([("c", "3", dt.date(2024, 2, 1))], SCHEMA), work_dir, "k")
    day = dt.date(2024, 1, 31)
    assert rows(read_monthly(spark, work_dir)) == [("a", "2", day), ("b", "1", day), ("c", "3", dt.date(2024, 2, 1))]


def test_broken_rebuild_is_finished_too(spark, work_dir, monkeypatch):
    path = f"{work_dir}/registry"
    full_refresh(spark.createDataFrame([("1",)], "id string"), path)
    with monkeypatch.context() as broken:
        broken.setattr(store, "_write_swap", lambda *swap: shutil.rmtree(path) or 1 / 0)
        with pytest.raises(ZeroDivisionError):
            full_refresh(spark.createDataFrame([("2",)], "id string"), path)
    assert store.finish_swap(spark, path)
    assert rows(spark.read.parquet(path)) == [("2",)]
    assert not store.finish_swap(spark, path)


def test_upsert_lists_only_the_days_it_touches(spark, work_dir):
    days = [dt.date(2024, 1, d) for d in range(1, 9)]
    monthly_write(spark.createDataFrame([("a", "1", day) for day in days], SCHEMA), work_dir)
    old = store.read_days(spark, work_dir, days[2:4], store.with_month(spark.createDataFrame([], SCHEMA)).schema)
    assert {path.split("day=")[1][:10] for path in old.inputFiles()} == {"2024-01-03", "2024-01-04"}


def test_one_broken_registry_does_not_stop_the_others(spark, work_dir, monkeypatch):
    names = ["procedures", "procedure_agencies", "rain_15min"]
    monkeypatch.setattr(jobs, "JOBS", {name: JOBS[name] for name in names})
    write_feed(spark, f"{work_dir}/feeds", "rain_gauge_feed", rain_gauge_rows(seed=8))
    feeds = {
        "procedure_catalog": spark.createDataFrame([(" 7 ", "padded")], "id_pop string, pop_titulo string"),
        "procedure_agency": spark.createDataFrame([("1", "o", "s", "a")], "id_pop string, orgao string, sigla string, acao string"),
    }
    report = jobs.refresh_all(spark, f"{work_dir}/feeds", f"{work_dir}/wh", dt.datetime(2024, 3, 1), feeds).collect()
    assert {r.job: r.status for r in report} == {"procedures": "failed", "procedure_agencies": "stored", "rain_15min": "stored"}
    assert [("integer text" in r.error, r.rows) for r in report if r.status == "failed"] == [(True, None)]


@pytest.mark.parametrize("days_in_place", [0, 1])
def test_interrupted_first_load_is_repeated_in_full(spark, work_dir, monkeypatch, days_in_place):
    """Stopped before or in the middle of its commit, a first load leaves a table that counts as absent."""
    root, job = f"{work_dir}/feeds", JOBS["incidents_current"]
    write_feed(spark, root, "incident_feed", incident_rows())
    now = dt.datetime(2024, 9, 1, 12)

    def stop_halfway(rows, target):
        if days_in_place:
            rows.where("day = '2024-01-29'").write.partitionBy("month", "day").parquet(target)
        else:
            spark.createDataFrame([], SCHEMA).write.partitionBy("data_particao").parquet(f"{target}/_temporary/0")
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(store, "_write_by_day", stop_halfway)
        with pytest.raises(OSError, match="stopped"):
            run_job(spark, job, root, f"{work_dir}/wh", now)
    assert read_monthly(spark, table_path(f"{work_dir}/wh", job)) is None
    assert run_job(spark, job, root, f"{work_dir}/wh", now).mode == "full"
    assert sorted(r.id_evento for r in read_table(spark, f"{work_dir}/wh", job.name).collect()) == [str(100 + e) for e in range(12)]
    assert run_job(spark, job, root, f"{work_dir}/wh", now).mode == "lookback"


def test_upsert_reads_only_the_days_that_hold_its_keys(spark, work_dir, monkeypatch):
    day = lambda d: dt.date(2024, 1, d)
    monthly_write(spark.createDataFrame([(f"k{d}", "1", day(d)) for d in range(1, 21)], SCHEMA), work_dir, moving_key="k")
    read = []
    whole = store.read_days
    monkeypatch.setattr(store, "read_days", lambda spark, path, days, schema: read.append(set(days)) or whole(spark, path, days, schema))
    monkeypatch.setattr(store, "read_monthly", None)  # the table itself is never searched
    upsert_monthly(spark.createDataFrame([("k3", "2", day(25)), ("new", "2", day(25))], SCHEMA), work_dir, "k", key_fixes_day=False)
    upsert_monthly(spark.createDataFrame([("k3", "3", day(26)), (None, "3", day(26))], SCHEMA), work_dir, "k", key_fixes_day=False)
    assert read == [{day(3), day(25)}, {day(25), day(26)}]
    monkeypatch.undo()
    stored = {(r.k, r.v, r.data_particao.day) for r in read_monthly(spark, work_dir).collect()}
    assert stored == {(f"k{d}", "1", d) for d in range(1, 21) if d != 3} | {("new", "2", 25), ("k3", "3", 26), (None, "3", 26)}


def test_a_note_cut_short_stops_nothing(spark, work_dir):
    monthly_write(spark.createDataFrame([("a", "1", dt.date(2024, 1, 31))], SCHEMA), work_dir)
    note, files = store._storage(spark, f"{work_dir}.swap")
    out = files.create(note, True)
    out.write(bytearray(b'[["/staged'))
    out.close()
    upsert_monthly(spark.createDataFrame([("a", "2", dt.date(2024, 1, 31))], SCHEMA), work_dir, "k")
    assert rows(read_monthly(spark, work_dir)) == [("a", "2", dt.date(2024, 1, 31))]


def test_an_upsert_arranges_rows_by_day_once(spark, work_dir, monkeypatch):
    arranged = []
    by_day = store._clustered
    monkeypatch.setattr(store, "_clustered", lambda rows: arranged.append(1) or by_day(rows))
    path = f"{work_dir}/table"
    batch = lambda *rows: spark.createDataFrame(rows, "primary_key string, value int, data_particao date")
    day = dt.date(2024, 1, 31)
    store.upsert_monthly(batch(("a", 1, day), ("b", 1, None)), path, "primary_key")
    store.upsert_monthly(batch(("a", 2, day)), path, "primary_key")
    assert sorted(tuple(r) for r in store.read_monthly(spark, path).collect()) == [("a", 2, day), ("b", 1, None)]
    assert len(arranged) == 2
