"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from civiclake.session import shared_root


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links in the shared checkpoint folder, with their number and a digest that tells whether they changed."""
    seen = Observation()
    marks = F.count(F.lit(1)).alias("links"), F.bit_xor(F.xxhash64("a", "b")).alias("digest")
    stored = links.observe(seen, *marks).checkpoint()
    return stored, (seen.get["links"], seen.get["digest"])


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that is linked to another; the component is its smallest node.

    ``links`` has the long columns ``a`` and ``b``, in any order and with any
    repeats. Each pass first hangs a node's larger neighbours on its smallest
    neighbour, then the node itself and its smaller ones. Chains so shrink to stars in few
    passes, also long ones. No task gathers a component: a pass only takes minimums
    and joins each link with one row per node.
    """
    shared_root(links.sparkSession)
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, now = _stored(ordered.distinct())
    before = None
    while now != before:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        smaller = hung.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        before = now
        stars, now = _stored(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(stars.select("b", "b").distinct().toDF("node", "component"))
