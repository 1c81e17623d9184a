"""One-pass replays equal the day-by-day schedule they stand for."""

import datetime as dt

from pyspark.sql import functions as F

from civiclake.plans import activities, incidents
from civiclake.plans.jobs import JOBS, read_table
from civiclake.plans.replay import gauge_delivery_date, rain_daily_replay, replay_daily
from civiclake.sources.scan import read_feed
from tests.conftest import rows
from tests.feeds import activity_rows, incident_rows, rain_gauge_rows, write_feed


def _span(feed, day):
    lo, hi = feed.agg(F.min(day), F.max(day)).first()
    return lo, hi


def test_rain_daily_replay(spark, work_dir):
    root = f"{work_dir}/feeds"
    write_feed(spark, root, "rain_gauge_feed", rain_gauge_rows(seed=11, days=4))
    feed = read_feed(spark, root, "rain_gauge_feed")
    first, last = _span(feed, gauge_delivery_date())
    replay_daily(spark, JOBS["rain_15min"], feed, gauge_delivery_date(), f"{work_dir}/wh", first, last + dt.timedelta(days=1))
    scheduled = read_table(spark, f"{work_dir}/wh", "rain_15min").where("primary_key is not null")
    assert rows(rain_daily_replay(spark, root)) == rows(scheduled)


def test_incidents_daily_replay(spark, work_dir):
    root = f"{work_dir}/feeds"
    write_feed(spark, root, "incident_feed", incident_rows(seed=12))
    feed = read_feed(spark, root, "incident_feed")
    day = F.col("data_particao").try_cast("date")
    first, last = _span(feed, day)
    replay_daily(spark, JOBS["incidents_current"], feed, day, f"{work_dir}/wh", first, last + dt.timedelta(days=30))
    scheduled = read_table(spark, f"{work_dir}/wh", "incidents_current")
    one_pass = incidents.incidents_daily_replay(spark, root)
    assert scheduled.count() == one_pass.select("id_evento").distinct().count()
    assert rows(one_pass) == rows(scheduled)


def test_incident_versions_daily_replay(spark, work_dir):
    root = f"{work_dir}/feeds"
    write_feed(spark, root, "incident_feed", incident_rows(seed=14))
    feed = read_feed(spark, root, "incident_feed")
    day = F.col("data_particao").try_cast("date")
    first, last = _span(feed, day)
    replay_daily(spark, JOBS["incidents_versions"], feed, day, f"{work_dir}/wh", first, last + dt.timedelta(days=30))
    scheduled = read_table(spark, f"{work_dir}/wh", "incidents_versions")
    assert rows(incidents.incidents_versions_daily_replay(spark, root)) == rows(scheduled)


def test_activities_daily_replay(spark, work_dir):
    root = f"{work_dir}/feeds"
    write_feed(spark, root, "agency_activity_feed", activity_rows(seed=13))
    feed = read_feed(spark, root, "agency_activity_feed")
    day = F.col("data_particao").try_cast("date")
    first, last = _span(feed, day)
    replay_daily(spark, JOBS["activities_current"], feed, day, f"{work_dir}/wh", first, last + dt.timedelta(days=30))
    scheduled = read_table(spark, f"{work_dir}/wh", "activities_current")
    assert rows(activities.activities_daily_replay(spark, root)) == rows(scheduled)
