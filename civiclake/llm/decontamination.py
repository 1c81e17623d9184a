"""Benchmark decontamination by winnowing.

Of every few consecutive 5-word grams, the one with the smallest hash is kept
as a fingerprint. Equal passages choose equal fingerprints, so any 13 words a
document shares with a benchmark item hold at least one common fingerprint.
Where a document's fingerprint occurs in the benchmark, the 13-word windows
around it are extended from the gram and joined with the benchmark's windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.tables import kept, kept_for_join, may_contain, membership_filter
from civiclake.llm.text import ALPHANUMERIC, Texts, blocks, row_of, scramble, windows

WINDOW = 13
GRAM = 5
SPAN = WINDOW - GRAM + 1


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def fingerprints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are smallest in some window of ``SPAN`` grams."""
    grams = windows(words, GRAM)
    lowest = _sliding(grams, SPAN, np.minimum)
    if not len(lowest):
        return np.zeros(0, np.int64), grams[:0]
    edge = np.zeros(SPAN - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), SPAN, np.maximum) == grams)
    return chosen, grams[chosen]


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows, and where each row's words begin."""
    texts = texts.lower()
    starts, ends = texts.words(ALPHANUMERIC)
    return texts.hashes(starts, ends), np.searchsorted(starts, texts.bounds)


def _window_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` words from each start; the size is part of the hash."""
    span = words[starts[:, None] + np.arange(size)].T if len(starts) else np.zeros((size, 0), np.uint64)
    total = np.full(len(starts), scramble(np.array([size], np.uint64))[0])
    for column in span:
        total = scramble(total ^ column)
    return total


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, size, hash, marks`` of every window of every item.

    An item of 13 words or more has its 13-word windows, a shorter one a
    single window, and one without words none. ``marks`` are the hashes by
    which a document finds the window: its fingerprints, or a short item's own
    hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words, first = _words(Texts(batch.column("text")))
            items = batch.column("item_id")
            for i in range(len(items)):
                own = words[first[i] : first[i + 1]]
                if not len(own):
                    continue
                size = min(WINDOW, len(own))
                hashes = _window_hashes(own, np.arange(len(own) - size + 1), size)
                marks = [int(x) for x in (fingerprints(own)[1] if size == WINDOW else hashes).view(np.int64)]
                rows = [pa.array([items[i].as_py()] * len(hashes), items.type), pa.array([size] * len(hashes), pa.int32())]
                rows += [pa.array(hashes.view(np.int64)), pa.array([marks] + [[]] * (len(hashes) - 1), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(rows, names=["item_id", "size", "hash", "marks"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(run, f"item_id {kind}, size int, hash long, marks array<long>")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, the words that stand in an occurrence of a benchmark window.

    Returns ``doc_id, text_hash, n_words, n_hit, items, contaminated``, the
    last true if a twentieth of the words or more are hit. Only candidate
    windows leave a task, never texts. Rows equal in id and text are one
    document and give one row; a NULL text has no words. An item without an id
    counts for the hits but is not listed; an empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    items = kept(benchmark_windows(benchmark))
    shared = spark.sparkContext.broadcast(membership_filter(items.select(F.explode("marks").alias("mark")), F.col("mark")))
    short = [row["size"] for row in items.filter(F.col("size") < WINDOW).select("size").distinct().collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in blocks(batches, "text"):
            words, first = _words(Texts(batch.column("text")))
            at, hashes = fingerprints(words)
            at = at[may_contain(bits, hashes)]
            around = np.unique(at[:, None] - np.arange(SPAN))
            found = [(WINDOW, around[around >= 0])]
            for size in short:
                every = np.arange(max(0, len(words) - size + 1))
                found.append((size, every[may_contain(bits, _window_hashes(words, every, size))]))
            starts, sizes, keys = [], [], []
            for size, begin in found:
                begin = begin[begin + size <= len(words)]
                begin = begin[begin + size <= first[row_of(begin, first) + 1]]
                starts.append(begin)
                sizes.append(np.full(len(begin), size, np.int32))
                keys.append(_window_hashes(words, begin, size).view(np.int64))
            starts, sizes, keys = (np.concatenate(x) for x in (starts, sizes, keys))
            order = np.argsort(starts, kind="stable")
            starts, sizes, keys = starts[order], sizes[order], keys[order]
            rows = row_of(starts, first)
            ends = np.searchsorted(starts, first).astype(np.int32)
            values = pa.StructArray.from_arrays(
                [pa.array((starts - first[rows]).astype(np.int32)), pa.array(sizes), pa.array(keys)], ["start", "size", "hash"]
            )
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(ends), values)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "n_words", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, n_words long, places array<struct<start int, size int, hash long>>"
    scanned = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, schema)
    # A document without candidates keeps one row whose size 0 matches no window; its hash only spreads such rows.
    none = F.struct(F.lit(0).alias("start"), F.lit(0).alias("size"), F.xxhash64("doc_id", "text_hash").alias("hash"))
    place = F.explode(F.when(F.size("places") > 0, F.col("places")).otherwise(F.array(none))).alias("place")
    placed = scanned.select("doc_id", "text_hash", "n_words", place).select("doc_id", "text_hash", "n_words", "place.*")
    known = kept_for_join(items.select("size", "hash", "item_id", F.lit(True).alias("known")).distinct())
    span = F.when(F.col("known"), F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    hits = (
        placed.join(known, ["size", "hash"], "left")
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(F.sort_array(F.collect_set(span)).alias("spans"), F.collect_set("item_id").alias("items"))
    )
    covered = F.expr(
        """aggregate(spans, named_struct('hit', 0L, 'reach', 0),
             (a, s) -> named_struct('hit', a.hit + greatest(0, s.end - greatest(a.reach, s.start)), 'reach', greatest(a.reach, s.end)),
             a -> a.hit)"""
    )
    counted = hits.select("doc_id", "text_hash", "n_words", covered.alias("n_hit"), "items")
    return counted.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    bad = find_contamination(docs, benchmark).filter("contaminated").select(F.col("doc_id").alias("bad_id"), "text_hash")
    bad = kept_for_join(bad)
    same = F.expr("xxhash64(row.text) = text_hash AND row.doc_id <=> bad_id")
    return docs.select(F.struct("*").alias("row")).join(bad, same, "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), "contaminated"
    )
