"""The corpus pipeline: raw documents to training shards, in five stages.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet before the next stage reads it. All but the last return
the columns of ``documents``; the last adds each document's shard and its
place in the training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclake.llm import decontamination, mixing, near_duplicates, quality, sharding
from civiclake.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that fail the current quality policy."""
    return quality.reject_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents contaminated with benchmark items."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes every document as often as its source's target asks, in training order."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the shard of every document, and its ``position``, which restores the training order."""
    return sharding.assign_shards(mixing.with_place(docs))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unseen),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is stored in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
