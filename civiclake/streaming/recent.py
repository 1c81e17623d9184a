"""De-duplication of a stream with Spark's state store, for feeds whose deliveries are at most so late.

``streaming.jobs`` keeps no state but the stored table, and reads the days of a
batch back to find repeats. Where lateness has a limit, remembering recent rows is
cheaper: new rows are only appended, and no stored file is read or rewritten.
Rows without a reading time cannot grow old, so they are compared with the
stored ones instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.plans import weather
from civiclake.sources.store import path_exists, read_monthly
from civiclake.streaming.jobs import read_new_files, stream_distinct

# Deliveries come up to 15 days after the reading; repeats may come as much later again.
LATEST_DELIVERY = "31 days"
EMPTY_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"


def append_unseen(rows: DataFrame, at: str, delay: str, path: str, checkpoint: str) -> None:
    """Appends rows that equal none of the last ``delay`` of reading times; processes what has arrived, then returns.

    A row more than ``delay`` behind the newest reading of earlier batches is
    dropped, so ``delay`` must cover the latest delivery. Files are committed
    together with the stream's progress: a restart neither loses nor repeats rows.
    """
    timed = rows.where(F.col(at).isNotNull()).withColumn("_event", F.col(at).cast("timestamp"))
    unseen = timed.withWatermark("_event", delay).dropDuplicatesWithinWatermark(rows.columns).drop("_event")
    # Spark would follow each batch with an empty one, only to forget old rows; the next batch forgets them as well.
    spark = rows.sparkSession
    empty_batches = spark.conf.get(EMPTY_BATCHES_CONF)
    spark.conf.set(EMPTY_BATCHES_CONF, "false")
    try:
        query = unseen.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(EMPTY_BATCHES_CONF, empty_batches)
    query.awaitTermination()


def weather_stream_recent(
    spark: SparkSession, source: str, path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """The street weather table from its feed as a stream, each distinct row once; goes on after a restart."""
    typed = weather.type_weather_street(read_new_files(spark, source, "street_weather_feed", files_per_batch))
    append_unseen(typed, "data_medicao", LATEST_DELIVERY, f"{path}/timed", f"{checkpoint}/timed")
    stream_distinct(typed.where(F.col("data_medicao").isNull()), lambda batch: batch, "primary_key", f"{path}/untimed", f"{checkpoint}/untimed")
    stored = spark.read.schema(typed.schema).parquet(f"{path}/timed") if path_exists(spark, f"{path}/timed") else spark.createDataFrame([], typed.schema)
    untimed = read_monthly(spark, f"{path}/untimed")
    return stored if untimed is None else stored.unionByName(untimed)
