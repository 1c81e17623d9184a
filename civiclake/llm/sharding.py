"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a document's hash. A bucket
that exceeds the byte limit splits on its next bit, all others stay whole, so
a shard is the shortest hash prefix whose documents fit the limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.session import shared_root

SHARD_BYTES = 64 << 20
# A directory of up to this many cells (about 30 bytes each) is sent to every task; a larger one is joined by shuffle.
BROADCAST_CELLS = 1 << 18
# Cells are this many bits finer than the average shard at first, and again when one must still be split.
SPARE_BITS = 4


def _leading_bits(value: Column, bits: Column | int) -> Column:
    """The first bits of a 63-bit hash as a number; none give 0."""
    count = F.lit(63) - bits
    return F.call_function("shiftrightunsigned", value, count.cast("int"))


def _hash() -> Column:
    return F.call_function("shiftrightunsigned", F.xxhash64("doc_id", "text"), F.lit(1))


def shard_directory(docs: DataFrame, limit: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """The shard of every hash cell (``cell, shard, depth, shard_bytes``), and the cells' bits.

    Only hashes and sizes are gathered. Cells get finer until each fits the
    limit or holds a single hash, then every cell takes the shortest prefix
    whose bucket fits while its parent does not.
    """
    shared_root(docs.sparkSession)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sizes = docs.select(_hash().alias("hash"), size.alias("bytes")).groupBy("hash").agg(F.sum("bytes").alias("bytes")).checkpoint()
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits = min(63, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    lone = F.min("hash") == F.max("hash")
    while True:
        cells = sizes.groupBy(_leading_bits(F.col("hash"), F.lit(bits)).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        if bits == 63 or cells.filter((F.col("bytes") > limit) & (F.col("low") != F.col("high"))).isEmpty():
            break
        bits = min(63, bits + SPARE_BITS)
    cells = cells.checkpoint()
    levels = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "prefix", F.call_function("shiftrightunsigned", F.col("cell"), (F.lit(bits) - F.col("depth")).cast("int"))
    )
    buckets = levels.groupBy("depth", "prefix").agg(
        F.sum("bytes").alias("shard_bytes"), ((F.sum("bytes") <= limit) | (F.min("low") == F.max("high"))).alias("fits")
    )
    parents = buckets.filter("NOT fits").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
    shards = buckets.filter("fits").withColumn("parent", F.call_function("shiftrightunsigned", F.col("prefix"), F.lit(1)))
    top = shards.filter("depth = 0").select("depth", "prefix", "shard_bytes")
    split = shards.join(parents, ["depth", "parent"]).select("depth", "prefix", "shard_bytes")
    name = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    directory = levels.select("cell", "depth", "prefix").join(top.unionByName(split), ["depth", "prefix"])
    return directory.select("cell", name.alias("shard"), "depth", "shard_bytes"), bits


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Adds ``shard`` (its hash prefix in binary), ``depth`` and ``shard_bytes`` to every document.

    Every shard holds at most ``limit`` bytes of text, except one that consists
    of a single larger document. NULL texts count as empty. Rows equal in id
    and text share all bits and so stay together. Input columns of the three
    names are replaced; an empty table stays empty.
    """
    directory, bits = shard_directory(docs, limit)
    directory = directory.checkpoint()
    if directory.count() <= BROADCAST_CELLS:
        directory = F.broadcast(directory)
    new = {"shard", "depth", "shard_bytes"}
    kept = [F.col(f"row.`{name}`") for name in docs.columns if name.lower() not in new]
    keyed = docs.select(F.struct("*").alias("row"), _leading_bits(_hash(), F.lit(bits)).alias("cell"))
    return keyed.join(directory, "cell").select(*kept, *sorted(new))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with the bytes of the document and of its shard."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return assign_shards(docs).select("doc_id", size.alias("doc_bytes"), "shard", "depth", "shard_bytes")
