"""Reading raw staging feeds.

A staging table named ``name`` lives at ``<root>/<name>.parquet``: either a
single Parquet file or a folder of files, optionally laid out in delivery
partitions (``ano=2024/mes=3/dia=31``). It is always read with the explicit
schema from ``civiclake.sources.schemas`` so that payload text is never
reinterpreted and partition columns get their declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civiclake.sources.schemas import LAYOUTS, SCHEMAS


# Feeds repeat so much that Parquet keeps a row in a few bytes. With Spark's usual 128 MB
# a task would hold well over ten million rows while it reduces them.
SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
SPLIT = "8m"
# The same holds for shuffled rows. Shuffles start with many partitions, of which adaptive execution
# joins the small ones, so that more rows make more tasks, not larger ones.
SHUFFLE_BOUNDS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}


def _bound_splits(spark: SparkSession) -> None:
    """Limits what one task reads, unless the session has limits of its own."""
    for name, bound in {SPLIT_CONF: SPLIT, **SHUFFLE_BOUNDS}.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, bound)


def feed_path(root: str, name: str) -> str:
    """Location of staging table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def staging_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads one raw table with an explicit schema, values uninterpreted.

    Partition folders below ``path`` are discovered and typed by ``schema``;
    filters on those columns prune folders before any file is opened.
    """
    _bound_splits(spark)
    return spark.read.schema(schema).parquet(path)


def partitioned_scan(spark: SparkSession, path: str, schema: StructType, layout: str) -> DataFrame:
    """Reads a feed stored in delivery-partition folders of a named layout.

    ``layout`` is a key of ``civiclake.sources.schemas.LAYOUTS``. The schema
    must carry the layout's columns with the layout's types, so partition
    discovery types them as declared (``01`` stays text where the layout is
    text) and filters on them prune folders before any file is opened.
    """
    fields = {f.name: f.dataType for f in schema.fields}
    for part in LAYOUTS[layout]:
        if fields.get(part.name) != part.dataType:
            raise ValueError(f"schema lacks partition column {part.name} {part.dataType.simpleString()}")
    return staging_scan(spark, path, schema)


def read_feed(spark: SparkSession, root: str, name: str, schema_name: str | None = None) -> DataFrame:
    """Reads staging table ``name`` under ``root`` with its declared schema."""
    return staging_scan(spark, feed_path(root, name), SCHEMAS[schema_name or name])
