"""Agency activity jobs: each incident's newest agency activity.

Activities are versioned per incident, agency and description, but ranked
per incident: the newest ``created_at`` (as text) across all of an
incident's activities wins. Stored rows are keyed by incident, agency and
raw description, so across daily runs older winners stay while new ones
are added. The ranking is an aggregation, as for incidents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.columns import concat_key, parse_date, parse_instant, strip_accents
from civiclake.operators.dedupe import latest_per_key
from civiclake.session import use_utc
from civiclake.sources.scan import read_feed

ACTIVITY_COLUMNS = [
    "id_evento",
    "sigla",
    "data_chegada",
    "data_inicio",
    "data_fim",
    "descricao",
    "status",
    "created_at",
    "data_particao",
]


def newest_activity(feed: DataFrame, rank_col: str | None = None) -> DataFrame:
    """Raw rows: one per incident, the activity version with the greatest ``created_at``."""
    return latest_per_key(feed.select(*ACTIVITY_COLUMNS), "id_evento", "created_at", rank_col=rank_col)


def type_activity(
    rows: DataFrame, unaccent: bool, extra: tuple[str, ...] = (), keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed activity columns; ``unaccent`` strips accents from description and status.

    ``extra`` columns are carried first and ``keep`` columns last.
    """
    text = strip_accents if unaccent else F.col
    return rows.select(
        *extra,
        "id_evento",
        "sigla",
        parse_instant("data_chegada").alias("data_chegada"),
        parse_instant("data_inicio").alias("data_inicio"),
        parse_instant("data_fim").alias("data_fim"),
        text("descricao").alias("descricao"),
        text("status").alias("status"),
        parse_date("data_particao").alias("data_particao"),
        concat_key("id_evento", "sigla", "descricao").alias("primary_key"),
        *keep,
    )


def clean_activities_current(feed: DataFrame) -> DataFrame:
    """Newest activity per incident, description and status without accents."""
    return type_activity(newest_activity(feed), unaccent=True)


def clean_activities_verbatim(feed: DataFrame) -> DataFrame:
    """Newest activity per incident, text kept as delivered, plus its rank (1)."""
    return type_activity(newest_activity(feed, rank_col="last_update"), unaccent=False, keep=("last_update",))


def activities_window(feed: DataFrame, today: dt.date, days: int = 30) -> DataFrame:
    """Partitions whose date text lies from ``today - days`` to ``today`` (as text)."""
    start = (today - dt.timedelta(days=days)).isoformat()
    return feed.where(F.col("data_particao").between(F.lit(start), F.lit(today.isoformat())))


# ---------------------------------------------------------------- queries


def activities_current(spark: SparkSession, root: str) -> DataFrame:
    """First load of the unaccented activity table."""
    use_utc(spark)
    return clean_activities_current(read_feed(spark, root, "agency_activity_feed"))


def activities_verbatim(spark: SparkSession, root: str) -> DataFrame:
    """First load of the verbatim activity table."""
    use_utc(spark)
    return clean_activities_verbatim(read_feed(spark, root, "agency_activity_feed"))


def activities_last_30_days(spark: SparkSession, root: str, today: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """One daily run of the activity job for ``today``."""
    use_utc(spark)
    return clean_activities_current(activities_window(read_feed(spark, root, "agency_activity_feed"), today))


def activities_daily_replay(spark: SparkSession, root: str) -> DataFrame:
    """Table left by running the activity job daily over the whole history.

    Run T (from the first partition date to 30 days after the last) ranks
    the activities dated T-30..T per incident and upserts the winner by
    (incident, agency, description). A key keeps the row from the last run
    it won; a winner whose key is NULL never matches and is inserted once
    per run it wins. Computed in one pass: an aggregation keeps each incident's
    newest version per day, at most one row a day. Those rows are ranked, and
    each wins the runs whose window holds it but no higher one. No row is
    copied for the runs it takes part in.
    """
    use_utc(spark)
    feed = read_feed(spark, root, "agency_activity_feed").select(*ACTIVITY_COLUMNS)
    day = F.col("data_particao").try_cast("date")
    per_day = latest_per_key(feed.where(day.isNotNull()).withColumn("_day", day), ["id_evento", "_day"], "created_at")
    incident = Window.partitionBy("id_evento")
    rest = [c for c in ACTIVITY_COLUMNS if c not in ("id_evento", "created_at")]
    ranked = per_day.withColumn("_rank", F.row_number().over(incident.orderBy(F.struct("created_at", *rest))))
    ranked = ranked.withColumn("_all", F.collect_list(F.struct("_day", "_rank")).over(incident))
    won = F.expr(
        """filter(sequence(_day, date_add(_day, 30)),
             run -> NOT exists(_all, o -> o._rank > _rank AND o._day BETWEEN date_add(run, -30) AND run))"""
    )
    winners = ranked.withColumn("_won", won).where(F.size("_won") > 0)
    typed = type_activity(winners, unaccent=True, extra=("_won",))
    # A row with a key matters for its last run only, one without for all.
    runs = F.when(F.col("primary_key").isNull(), F.col("_won")).otherwise(F.array(F.array_max("_won")))
    typed = typed.withColumn("_run", F.explode(runs)).drop("_won")
    # A key keeps its latest winning run. A NULL key never matches, so each
    # (incident, run) that won with one stays as its own row: group those by
    # their run instead, all in the same aggregation.
    unmatched = F.when(F.col("primary_key").isNull(), F.struct("id_evento", "_run"))
    cols = [c for c in typed.columns if c not in ("primary_key", "_run")]
    keys = ["primary_key", "_unmatched"]
    latest = latest_per_key(typed.withColumn("_unmatched", unmatched), keys, "_run", [*keys, "_run", *cols])
    return latest.select(*cols, "primary_key")


# DuckDB reference SQL over the raw feed, used by the tests. Ties on
# created_at are broken on the remaining raw columns, newest first and NULL
# lowest: the same total order ``latest_per_key`` uses.
_INSTANT = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN TRY_CAST({c} || '+00:00' AS TIMESTAMPTZ) "
    "WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}') "
    "THEN TRY_CAST({c} AS TIMESTAMPTZ) END"
)
_TIEBREAK = ", ".join(f"{c} DESC NULLS LAST" for c in ACTIVITY_COLUMNS if c not in ("id_evento", "created_at"))


def _newest_activity_sql(unaccent: bool, where: str = "", rank: bool = False) -> str:
    text = "strip_accents({c}) AS {c}" if unaccent else "{c}"
    return f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_evento ORDER BY created_at DESC, {_TIEBREAK}) AS rn
  FROM agency_activity_feed {where}
)
SELECT id_evento, sigla, {_INSTANT.format(c="data_chegada")} AS data_chegada,
  {_INSTANT.format(c="data_inicio")} AS data_inicio, {_INSTANT.format(c="data_fim")} AS data_fim,
  {text.format(c="descricao")}, {text.format(c="status")}, TRY_CAST(data_particao AS DATE) AS data_particao,
  id_evento || '_' || sigla || '_' || descricao AS primary_key{", CAST(rn AS BIGINT) AS last_update" if rank else ""}
FROM ranked WHERE rn = 1
"""


ACTIVITIES_CURRENT_SQL = _newest_activity_sql(unaccent=True)
ACTIVITIES_VERBATIM_SQL = _newest_activity_sql(unaccent=False, rank=True)
ACTIVITIES_LAST_30_DAYS_SQL = _newest_activity_sql(
    unaccent=True, where="WHERE data_particao BETWEEN '2024-03-01' AND '2024-03-31'"
)
