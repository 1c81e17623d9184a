"""Publishing every curated table into its dataset with descriptions."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.clean import project_except
from civiclake.plans.docs import TABLE_DOCS, column_doc
from civiclake.plans.jobs import JOBS, CuratedJob
from civiclake.sources.publish import documented_publish
from civiclake.sources.scan import read_feed
from civiclake.sources.store import DAY, MONTH, with_month


def publish_all(
    spark: SparkSession, feed_root: str, location: str, feeds: Mapping[str, DataFrame] | None = None, parallelism: int = 4
) -> DataFrame:
    """Builds every curated table from its feed and publishes it with descriptions.

    Time-series tables are stored by month. Returns the published catalog
    entries: dataset, table_name, table_comment, column_name, data_type,
    column_comment, and the stored row count of the table. ``parallelism`` tables are
    built at a time.
    """
    feeds = feeds or {}

    def publish(job: CuratedJob) -> tuple[list[tuple], DataFrame]:
        feed = feeds.get(job.feed)
        if feed is None:
            feed = read_feed(spark, feed_root, job.feed)
        table = job.transform(feed)
        if job.incremental:
            table = project_except(with_month(table), DAY)
        documented_publish(
            table, job.dataset, job.table, TABLE_DOCS[job.name], column_doc, location, MONTH if job.incremental else None
        )
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {job.dataset}.{job.table}").collect()
        table_comment = next((r.data_type for r in described if r.col_name == "Comment"), None)
        columns = spark.catalog.listColumns(f"{job.dataset}.{job.table}")
        count = spark.table(f"{job.dataset}.{job.table}").agg(F.count(F.lit(1)).alias("rows"))
        return (
            [(job.dataset, job.table, table_comment, col.name, col.dataType, col.description) for col in columns],
            count.select(F.lit(job.dataset).alias("dataset"), F.lit(job.table).alias("table_name"), "rows"),
        )

    # The tables are independent, so small ones fill the cores that a large one leaves idle.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        published = list(pool.map(publish, JOBS.values()))
    rows = [row for described, _ in published for row in described]
    counts = [count for _, count in published]
    catalog = spark.createDataFrame(
        rows, "dataset string, table_name string, table_comment string, column_name string, data_type string, column_comment string"
    )
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return catalog.join(total, ["dataset", "table_name"])
