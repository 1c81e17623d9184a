"""Month-partitioned curated tables on plain Parquet, with keyed upserts.

Layout of a curated table at ``path``::

    path/data/month=2024-03-01/day=2024-03-31/part-*.parquet   rows of that day
    path/data/month=__HIVE_DEFAULT_PARTITION__/day=__HIVE_...  rows whose date is NULL
    path/keys/bucket=17/part-*.parquet                         days that hold each key (see below)
    path/cursor/                                               one row: the load cursor

Tables are stored by month, with each month split into its days, and the
row's own ``data_particao`` is kept. An upsert rewrites only the days it
touches: the days of the incoming rows, plus (for tables whose key does not
fix the date, such as incidents that move to a newer day) the days that
currently hold those keys. A daily or hourly run therefore rewrites a day or
two, not a month.

New rows reach a table in a swap: they are staged in full under the shared
``spark.checkpoint.dir``, noted in ``path.swap``, and only then written over
the live files. A run that stops before the note leaves the table as it was;
one that stops in the middle of the swap leaves the staged rows and the note,
and the next run of the table finishes that swap first. The cursor is written
last; a run stopped before that is simply run again and gives the same table.
A table's first load is written in place under a note of its own: while that
note stands, the table counts as absent, and the next run loads it in full.

Tables whose key does not fix the date keep a list of the days that hold each
key, in buckets by a hash of the key. An upsert reads the buckets of its own
keys to learn which days to rewrite, never the table itself.

Writes rebalance rows by day: adaptive execution splits a large day across
tasks and packs small days together, so the file count stays near the day
count plus the splits of large days. Rows that a reduction has left
``arranged``, a day or a span of time to a task, are written where they lie, which
spares that shuffle.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType, TimestampNTZType

from civiclake.session import scratch_path

MONTH = "month"
DAY = "day"
PARTITIONS = [MONTH, DAY]
BUCKET = "bucket"
KEY_BUCKETS = 64
PACKING = "zstd"
# Rows of a station are alike, so a day's file is smaller if they lie together in it.
STATION = "id_estacao"
# Note of a first load that has not ended.
LOADING = "loading"


def _remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a staging folder this run created."""
    p, files = _storage(spark, path)
    files.delete(p, True)


def with_month(df: DataFrame, date_col: str = "data_particao") -> DataFrame:
    """Adds the storage helper columns: ``month`` (first day of the month of
    ``date_col``) and ``day`` (``date_col`` itself)."""
    return df.withColumn(MONTH, F.trunc(F.col(date_col), "month")).withColumn(DAY, F.col(date_col).cast("date"))


def _clustered(df: DataFrame) -> DataFrame:
    """Rows grouped by day for writing, in partitions of a reasonable size.

    A ``rebalance`` by day: adaptive execution splits a large day across
    tasks and packs small days together, without a sampling pass over the
    input (which a range partitioning would need).
    """
    return df.hint("rebalance", DAY)


def _packed(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").option("compression", PACKING)


def _storage(spark: SparkSession, path: str):
    """The path as Hadoop sees it, and the file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever storage the path names."""
    p, files = _storage(spark, path)
    return files.exists(p)


def _note_swap(spark: SparkSession, path: str, swap: list | str | None) -> None:
    """Notes the swap or first load that begins, or with ``None`` that none is open."""
    p, files = _storage(spark, f"{path.rstrip('/')}.swap")
    out = files.create(p, True)
    out.write(bytearray(json.dumps(swap).encode()))
    out.close()


def _open_swap(spark: SparkSession, path: str) -> list | str | None:
    """The note of what is open. A note cut short was never acted on, so it counts as none."""
    p, files = _storage(spark, f"{path.rstrip('/')}.swap")
    if not files.exists(p):
        return None
    source = files.open(p)
    text = bytes(source.readAllBytes()).decode()
    source.close()
    try:
        return json.loads(text)
    except ValueError:
        return None


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` has been loaded; one whose first load was cut short has not."""
    return path_exists(spark, f"{path}/data") and _open_swap(spark, path) != LOADING


def _write_swap(spark: SparkSession, staged: str, target: str, columns: str, emptied: list[str | None], by_day: str) -> None:
    """Writes staged rows over the live files; doing it again gives the same table."""
    schema = StructType.fromJson(json.loads(columns))
    rows = spark.read.schema(schema).option("basePath", staged).parquet(staged)
    if by_day == "none":
        _packed(rows).parquet(target)
        return
    if by_day == BUCKET:
        _packed(rows).option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(target)
        return
    writer = _packed(rows).option("partitionOverwriteMode", "dynamic" if by_day == "touched" else "static")
    writer.partitionBy(*PARTITIONS).parquet(target)
    empty = spark.createDataFrame([], StructType([f for f in schema.fields if f.name not in PARTITIONS]))
    for day in emptied:
        empty.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(_day_dir(target, day and dt.date.fromisoformat(day)))


def _swap(
    spark: SparkSession,
    path: str,
    staged: str,
    target: str,
    schema: StructType,
    by_day: str,
    emptied: Sequence[dt.date | None] = (),
    keys: tuple[str, StructType] | None = None,
) -> None:
    """Puts staged rows in place: ``by_day`` is ``touched`` days only, ``all`` days, or ``none`` for an undivided table.

    ``keys`` names staged buckets of the days per key, which are part of the same swap.
    """
    swap = [[staged, target, schema.json(), [day and day.isoformat() for day in emptied], by_day]]
    if keys is not None:
        swap.append([keys[0], f"{path}/keys", keys[1].json(), [], BUCKET])
    _note_swap(spark, path, swap)
    for part in swap:
        _write_swap(spark, *part)
    _note_swap(spark, path, None)


def finish_swap(spark: SparkSession, path: str) -> bool:
    """Completes a swap that an earlier run of this table left unfinished; true if there was one.

    The rows that run had staged stay where they are, as this run did not make them.
    """
    swap = _open_swap(spark, path)
    if swap is None or swap == LOADING:
        return False
    for part in swap:
        _write_swap(spark, *part)
    _note_swap(spark, path, None)
    return True


def full_refresh(df: DataFrame, path: str) -> None:
    """Replaces a whole undivided table with ``df``, in the order of its rows.

    The rows are staged first, so a job that fails (for example on a value a
    strict conversion rejects) writes nothing.
    """
    spark = df.sparkSession
    staging = scratch_path(spark, "refresh")
    _packed(df).parquet(staging)
    _swap(spark, path, staging, path, df.schema, "none")
    _remove_own(spark, staging)


def _write_by_day(rows: DataFrame, target: str) -> None:
    if STATION in rows.columns:
        rows = rows.sortWithinPartitions(*PARTITIONS, STATION)
    _packed(rows).option("partitionOverwriteMode", "static").partitionBy(*PARTITIONS).parquet(target)


def _bucketed(rows: DataFrame, key: str) -> DataFrame:
    """The days that hold each key, with the key's bucket; keys are sorted, so that a reader can skip to some of them."""
    bucket = F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int").alias(BUCKET)
    days = rows.where(F.col(key).isNotNull()).select(key, DAY, bucket).distinct()
    return days.repartition(BUCKET).sortWithinPartitions(BUCKET, key)


def _list_keys(spark: SparkSession, path: str, key: str) -> None:
    """Writes the days per key of the whole stored table."""
    days = _bucketed(spark.read.option("basePath", f"{path}/data").parquet(f"{path}/data"), key)
    _packed(days).option("partitionOverwriteMode", "static").partitionBy(BUCKET).parquet(f"{path}/keys")


def _first_load(rows: DataFrame, path: str, key: str | None, arranged: bool) -> None:
    """Writes a table that is not there yet, in place. Cut short, it counts as absent and is loaded again."""
    spark = rows.sparkSession
    _note_swap(spark, path, LOADING)
    _write_by_day(rows if arranged else _clustered(rows), f"{path}/data")
    if key is not None:
        _list_keys(spark, path, key)
    _note_swap(spark, path, None)


def monthly_write(
    df: DataFrame, path: str, date_col: str = "data_particao", moving_key: str | None = None, arranged: bool = False
) -> None:
    """Stores ``df`` partitioned by month and day of ``date_col``, replacing the table.

    ``moving_key`` names a key whose rows may move to another day in later upserts.
    ``arranged`` says that each task already holds few days.
    """
    spark = df.sparkSession
    dated = with_month(df, date_col)
    if not is_stored(spark, path):
        _first_load(dated, path, moving_key, arranged)
        return
    staging = scratch_path(spark, "replace")
    _write_by_day(dated if arranged else _clustered(dated), f"{staging}/rows")
    keys = None
    if moving_key is not None:
        # Days of the old rows that no bucket of the new ones replaces are spare work, not a fault.
        listed = _bucketed(spark.read.schema(dated.schema).option("basePath", f"{staging}/rows").parquet(f"{staging}/rows"), moving_key)
        _packed(listed).partitionBy(BUCKET).parquet(f"{staging}/keys")
        keys = (f"{staging}/keys", listed.schema)
    _swap(spark, path, f"{staging}/rows", f"{path}/data", dated.schema, "all", keys=keys)
    _remove_own(spark, staging)


def read_monthly(spark: SparkSession, path: str, keep_month: bool = False) -> DataFrame | None:
    """Reads a monthly table back; ``None`` when it was never loaded in full.

    ``keep_month`` keeps the ``month`` and ``day`` storage columns.
    """
    data = f"{path}/data"
    if not is_stored(spark, path):
        return None
    df = spark.read.option("basePath", data).parquet(data)
    return df if keep_month else df.drop(*PARTITIONS)


def read_days(spark: SparkSession, path: str, days: Sequence[dt.date | None], schema: StructType) -> DataFrame:
    """The stored rows of some days, with the storage columns; folders of other days are not even listed."""
    data = f"{path}/data"
    folders = [folder for folder in (_day_dir(data, day) for day in days) if path_exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", data).parquet(*folders)


def keyed_upsert(existing: DataFrame, batch: DataFrame, key: str, repeated: str = "replace") -> DataFrame:
    """Replaces matched rows whole and inserts the rest; never deletes.

    Rows with a NULL key never match, so they are inserted again on every
    run that carries them. A key repeated in the batch is inserted as every
    copy. When such a repeated key also matches a stored row, ``repeated``
    decides: ``"replace"`` swaps the stored row for all copies, ``"fail"``
    raises before anything is written, as a warehouse ``MERGE`` does.
    """
    keys = batch.select(key).where(F.col(key).isNotNull())
    if repeated == "fail":
        twice = keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
        clash = twice.join(existing.select(key), key, "left_semi")
        if not clash.isEmpty():
            example = clash.first()[0]
            raise ValueError(f"{key} {example!r} matches a stored row and occurs more than once in the batch")
    elif repeated != "replace":
        raise ValueError(f"repeated must be 'replace' or 'fail', not {repeated!r}")
    # A join on a column name moves that column first; keep the table's order.
    kept = existing.join(keys, key, "left_anti").select(*existing.columns)
    return kept.unionByName(batch)


def _day_dir(data: str, day: dt.date | None) -> str:
    if day is None:
        return f"{data}/{MONTH}=__HIVE_DEFAULT_PARTITION__/{DAY}=__HIVE_DEFAULT_PARTITION__"
    return f"{data}/{MONTH}={day.replace(day=1).isoformat()}/{DAY}={day.isoformat()}"


def _days_per_key(spark: SparkSession, path: str, batch: DataFrame, key: str) -> DataFrame:
    """The stored days per key, of the buckets that the batch's keys fall into."""
    folder = f"{path}/keys"
    if not path_exists(spark, folder):
        _list_keys(spark, path, key)
    # At most ``KEY_BUCKETS`` numbers.
    buckets = [r[0] for r in _bucketed(batch, key).select(BUCKET).distinct().collect()]
    schema = StructType([batch.schema[key], StructField(DAY, DateType()), StructField(BUCKET, IntegerType())])
    found = [place for place in (f"{folder}/{BUCKET}={bucket}" for bucket in buckets) if path_exists(spark, place)]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*found)


def rewrite_days(
    batch: DataFrame,
    path: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    date_col: str = "data_particao",
    key: str | None = None,
    key_fixes_day: bool = True,
    since: dt.date | None = None,
    arranged: bool = False,
) -> None:
    """Merges ``batch`` into the monthly table at ``path``, rewriting only affected days.

    ``merge(old, new)`` receives the stored rows of the affected days and the
    staged batch (both with the ``month`` and ``day`` columns) and returns
    the rows those days should hold. The affected days are the batch's days,
    plus, when ``key_fixes_day`` is false, the days currently holding the
    batch's ``key`` values, so a row whose date moved leaves no copy behind.
    With ``since``, days before it stay as they are even if they hold such keys.
    ``merge`` may return more columns than the batch has, if it can tell them from those;
    ``arranged`` says that each task of its result holds few days.
    """
    spark = batch.sparkSession
    finish_swap(spark, path)
    staging = scratch_path(spark, "merge")
    data = f"{path}/data"
    moving = None if key_fixes_day else key
    # Stage the batch once: every later step reads these files, not the feed. They are read
    # whole, so they are not divided by day, which would take a shuffle.
    dated = with_month(batch, date_col)
    _packed(dated).parquet(f"{staging}/batch")
    # An explicit schema lets an empty batch (no files written) read back as empty.
    staged = spark.read.schema(dated.schema).parquet(f"{staging}/batch")
    if not is_stored(spark, path):
        if not staged.isEmpty():
            _first_load(merge(staged.where(F.lit(False)), staged), path, moving, arranged)
        _remove_own(spark, staging)
        return
    # Days are a small, bounded set (one per calendar day), safe to collect.
    affected = {r[0] for r in staged.select(DAY).distinct().collect()}
    keys = None
    if moving is not None:
        batch_keys = staged.select(moving).where(F.col(moving).isNotNull()).distinct()
        listed = _days_per_key(spark, path, staged, moving)
        replaced = F.lit(True) if since is None else F.coalesce(F.col(DAY) >= F.lit(since), F.lit(False))
        holding = listed.where(replaced).join(batch_keys, moving, "left_semi")
        affected |= {r[0] for r in holding.select(DAY).distinct().collect()}
    if not affected:
        _remove_own(spark, staging)
        return
    affected_days = sorted(affected, key=lambda d: (d is None, d or dt.date.min))
    old = read_days(spark, path, affected_days, dated.schema)
    merged = merge(old, staged.select(*old.columns))
    _write_by_day(merged if arranged else _clustered(merged), f"{staging}/merged")
    result = spark.read.schema(merged.schema).option("basePath", f"{staging}/merged").parquet(f"{staging}/merged")
    written = {r[0] for r in result.select(DAY).distinct().collect()}
    if moving is not None:
        moved = result.join(batch_keys, moving, "left_semi").select(moving, DAY)
        others = listed.join(batch_keys, moving, "left_anti").unionByName(listed.where(~replaced))
        bucketed = _bucketed(others.select(moving, DAY).unionByName(moved), moving)
        _packed(bucketed).partitionBy(BUCKET).parquet(f"{staging}/keys")
        keys = (f"{staging}/keys", bucketed.schema)
    emptied = [day for day in affected_days if day not in written]
    _swap(spark, path, f"{staging}/merged", data, merged.schema, "touched", emptied, keys)
    _remove_own(spark, staging)


def upsert_monthly(
    batch: DataFrame,
    path: str,
    key: str,
    date_col: str = "data_particao",
    key_fixes_day: bool = True,
    repeated: str = "replace",
    since: dt.date | None = None,
) -> None:
    """Upserts ``batch`` into the monthly table at ``path`` by ``key``.

    ``key_fixes_day`` says that a key always lands on the same day (the
    key contains the reading date), so only the batch's days are read and
    rewritten. Otherwise the days holding the batch's keys are rewritten
    too, back to ``since``: a table of versions keeps those that are older than
    what the run read again. ``repeated`` is passed to ``keyed_upsert``.
    """
    rewrite_days(
        batch,
        path,
        lambda old, new: keyed_upsert(old, new, key, repeated),
        date_col=date_col,
        key=key,
        key_fixes_day=key_fixes_day,
        since=since,
    )


CURSOR_SCHEMA = StructType([StructField("cursor", TimestampNTZType())])


def read_cursor(spark: SparkSession, path: str) -> dt.datetime | None:
    """The saved load cursor of the table at ``path``, or ``None``."""
    if not path_exists(spark, f"{path}/cursor"):
        return None
    rows = spark.read.schema(CURSOR_SCHEMA).parquet(f"{path}/cursor").collect()
    return rows[0][0] if rows else None


def save_cursor(spark: SparkSession, path: str, value: dt.datetime) -> None:
    """Overwrites the one-row cursor table."""
    spark.createDataFrame([(value,)], CURSOR_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/cursor")
