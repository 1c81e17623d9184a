"""Publishing curated tables into catalog databases with descriptions.

A curated table is registered as ``<dataset>.<table>`` in the session
catalog, stored at a location the caller chooses, with a table comment and
a comment on every column, so that ``DESCRIBE TABLE`` shows the
documentation next to the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def documented_publish(
    df: DataFrame,
    dataset: str,
    name: str,
    description: str,
    column_doc: Callable[[str], str],
    location: str,
    partition_by: str | None = None,
) -> None:
    """Writes ``df`` as table ``dataset.name`` at ``location`` with its descriptions."""
    spark: SparkSession = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {dataset} LOCATION '{_quote(location)}/{dataset}.db'")
    documented = df
    for c in df.columns:
        documented = documented.withMetadata(c, {"comment": column_doc(c)})
    writer = documented.write.mode("overwrite").option("path", f"{location}/{dataset}.db/{name}")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(f"{dataset}.{name}")
    spark.sql(f"ALTER TABLE {dataset}.{name} SET TBLPROPERTIES ('comment' = '{_quote(description)}')")
