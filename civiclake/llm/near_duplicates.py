"""Near duplicates by a chosen-path join on word shingles.

Two texts are near duplicates if the sets of their five-word shingles have a
Jaccard similarity of 0.8 or more. Each run of the join splits the sets again
and again on a shingle sampled from every set, in the same way for all, so
alike sets tend to choose the same one and stay together. Small buckets are
done after a few splits, only larger ones split further. Runs repeat until a
pair at the threshold has met with the target probability; all sets that met,
directly or through others, are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.tables import kept, kept_for_join, may_contain, membership_filter
from civiclake.llm.text import NOT_SPACE, Texts, blocks, scramble, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
# Splits before buckets are looked at, and at most; a pair survives each with its similarity as probability.
FEWEST_SPLITS, MOST_SPLITS = 3, 5
BUCKET_SETS = 64
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**MOST_SPLITS))
# Sets compared at once; larger groups are compared block by block, in tasks of their own.
BLOCK_SETS = 256

_CHOICES = scramble(np.arange(1, RUNS * MOST_SPLITS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every row, end to end, and where each row's begin.

    A text of fewer than five words is one shingle; one without words has none.
    """
    starts, ends = texts.words(NOT_SPACE)
    first = np.searchsorted(starts, texts.bounds)
    words = texts.hashes(starts, ends)
    counts = np.diff(first)
    at = np.arange(max(0, len(words) - SHINGLE_WORDS + 1))
    row = np.repeat(np.arange(len(counts)), counts)
    inside = at + SHINGLE_WORDS <= first[1:][row[at]]
    hashes, rows = windows(words, SHINGLE_WORDS)[inside], row[at[inside]]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = np.array([windows(words[first[i] : first[i + 1]], counts[i])[0] for i in short], np.uint64)
    hashes, rows = np.concatenate([hashes, whole]), np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(counts) + 1))


def _sum_per_set(values: np.ndarray, first: np.ndarray, reduce: np.ufunc) -> np.ndarray:
    """Reduces the values of every nonempty set."""
    return reduce.reduceat(values, first[:-1][np.diff(first) > 0]) if len(values) else values


def _signed(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, set_id, paths`` per document; the paths lead through the splits of every run.

    ``set_id`` is equal for equal shingle sets, and NULL where there is none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            hashes, first = shingle_sets(Texts(batch.column("text")))
            full = np.diff(first) > 0
            ids = scramble(_sum_per_set(scramble(hashes), first, np.add))
            paths = np.zeros((len(ids), RUNS, MOST_SPLITS - FEWEST_SPLITS + 1), np.uint64)
            for r in range(RUNS):
                path = np.full(len(ids), r, np.uint64)
                for split in range(MOST_SPLITS):
                    chosen = _sum_per_set(hashes * _CHOICES[r * MOST_SPLITS + split] >> np.uint64(24), first, np.minimum)
                    path = scramble(path ^ chosen) + np.uint64(split)
                    if split + 1 >= FEWEST_SPLITS:
                        paths[:, r, split + 1 - FEWEST_SPLITS] = path
            every = np.full(len(full), 0, np.int64)
            every[full] = ids.view(np.int64)
            width = RUNS * paths.shape[2]
            lists = pa.ListArray.from_arrays(
                pa.array((np.concatenate([[0], np.cumsum(full)]) * width).astype(np.int32)), pa.array(paths.reshape(-1).view(np.int64))
            )
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(every, mask=~full), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "set_id", "paths"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, set_id long, paths array<long>"
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, schema)


def _buckets(sets: DataFrame) -> DataFrame:
    """``bucket, set_id``: the bucket of every set in every run, split further only where it is large."""
    levels = MOST_SPLITS - FEWEST_SPLITS + 1
    runs = F.transform(F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda r: F.slice("paths", r * levels + 1, levels))
    rows = sets.select("set_id", F.explode(runs).alias("path")).withColumn("bucket", F.col("path")[0])
    for level in range(1, levels):
        large = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("sets")).filter(F.col("sets") > BUCKET_SETS)
        large = kept_for_join(large.select("bucket", F.lit(True).alias("large")))
        deeper = F.when(F.col("large"), F.col("path")[level]).otherwise(F.col("bucket"))
        rows = rows.join(large, "bucket", "left").select("set_id", "path", deeper.alias("bucket"))
    return rows.select("bucket", "set_id")


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on a single smaller one that itself hangs on none."""
    ends = edges.selectExpr("inline(array(named_struct('id', a, 'up', 1), named_struct('id', b, 'up', 0)))")
    return ends.groupBy("id").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).filter("ups > 1 OR (ups = 1 AND least = 0)").isEmpty()


def connected(edges: DataFrame) -> DataFrame:
    """``id, label`` of every node in ``a, b`` edges: the label is the smallest id it is connected with.

    Each pass links a node's larger neighbours, then its smaller ones, to the
    smallest of them, until every node hangs on its label. Paths shrink by half
    or more, so few passes are needed, and only edges are shuffled.
    """

    def to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        down = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        up = F.struct(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        both = edges.select(F.inline(F.array(down, up) if larger else F.array(down)))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        if larger:
            return both.join(lowest, "a").filter("b > a").select("b", "low").toDF("a", "b")
        return both.join(lowest, "a").select(F.inline(F.array(moved, F.struct("a", F.col("low").alias("b")))))

    current = kept(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(current):
        current = kept(to_smallest(to_smallest(current, True), False).filter("a <> b").distinct())
    return current.selectExpr("inline(array(named_struct('id', a, 'label', b), named_struct('id', b, 'label', b)))").distinct()


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[code] > 1
    place = np.cumsum(seen > 1) - 1
    owner, code = owner[shared], place[code[shared]]
    total = np.zeros((len(sets), len(sets)))
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    width = 4096
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        begin, end = np.searchsorted(code, [low, low + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[begin:end], code[begin:end] - low] = 1
        total += part @ part.T
    return total


def _compare(ids: np.ndarray, copies: np.ndarray, sides: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Documents linked to each set, and the smallest id it is linked with, within one block or between two."""
    size = np.array([len(s) for s in sets], float)
    common = _common(sets)
    alike = common >= SIMILARITY * (size[:, None] + size[None, :] - common) - 1e-9
    if sides.min() != sides.max():
        alike &= sides[:, None] != sides[None, :]
    np.fill_diagonal(alike, False)
    links, labels = alike @ copies, ids.copy()
    while True:
        near = np.where(alike, labels[None, :], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max)
        lower = np.minimum(labels, near)
        if (lower == labels).all():
            return links, labels
        labels = lower


def _compare_groups(grouped: DataFrame) -> DataFrame:
    """``set_id, links, label`` for every set and group; rows of one ``key`` are one group."""

    def flush(rows: list[dict]) -> list[tuple]:
        if len(rows) < 2:
            return []
        ids, copies, sides = (np.array([row[name] for row in rows], np.int64) for name in ("set_id", "copies", "side"))
        links, labels = _compare(ids, copies, sides, [row["shingles"] for row in rows])
        return [(int(i), int(n), int(label)) for i, n, label in zip(ids, links, labels, strict=True) if n]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, key, done = [], None, []
        for batch in batches:
            column = batch.column("shingles")
            values, first = column.values.to_numpy(), column.offsets.to_numpy()
            narrow = batch.select(["key", "set_id", "copies", "side"]).to_pylist()
            for i, row in enumerate(narrow):
                if row["key"] != key:
                    done += flush(group)
                    group, key = [], row["key"]
                group.append(row | {"shingles": values[first[i] : first[i + 1]].copy()})
        done += flush(group)
        columns = list(zip(*done, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["set_id", "links", "label"])

    return grouped.repartition("key").sortWithinPartitions("key").mapInArrow(run, "set_id long, links long, label long")


def _shingles_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``set_id, shingles`` for the sets of the member documents only; other texts are skipped unread."""
    shared = docs.sparkSession.sparkContext.broadcast(membership_filter(members, F.col("text_hash")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = may_contain(shared.value, batch.column("text_hash").to_numpy().view(np.uint64))
            for block in blocks([batch.filter(pa.array(asked))], "text"):
                hashes, first = shingle_sets(Texts(block.column("text")))
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([block.column("text_hash"), lists], names=["text_hash", "shingles"])

    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    return texts.mapInArrow(run, "text_hash long, shingles array<long>")


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, class_id, n_links`` for every document.

    ``class_id`` is the smallest id among all documents connected by links, or
    the document's own if it has none; ``n_links`` counts the other documents
    at or above the similarity, copies included. Equal shingle sets are
    compared once, whatever their number. Texts without words (NULL, empty)
    link with nothing. Repeated rows are copies of each other.
    """
    signed = kept(_signed(docs))
    sets = signed.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("text_hash").alias("text_hash"), F.first("paths").alias("paths")
    )
    sets = kept(sets)
    buckets = _buckets(sets)
    lowest = kept(buckets.groupBy("bucket").agg(F.min("set_id").alias("low"), F.count(F.lit(1)).alias("sets")).filter("sets > 1").select("bucket", "low"))
    met = buckets.join(lowest, "bucket").select(F.col("set_id").alias("a"), F.col("low").alias("b"))
    groups = connected(met)
    sizes = groups.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    members = kept(
        groups.join(sizes, "label").join(sets.select(F.col("set_id").alias("id"), "copies", "text_hash"), "id")
        .select("text_hash", F.col("id").alias("set_id"), "copies", "label", "blocks", F.pmod(F.hash("id"), "blocks").alias("block"))
    )
    shingles = _shingles_of(docs, members).join(members, "text_hash").dropDuplicates(["set_id"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = shingles.select("*", other).select(
        F.struct("label", F.least("block", "other"), F.greatest("block", "other")).alias("group"), "set_id", "copies", F.col("block").alias("side"), "shingles"
    )
    compared = kept(_compare_groups(dealt.withColumn("key", F.xxhash64("group")).drop("group")))
    classes = connected(compared.select(F.col("set_id").alias("a"), F.col("label").alias("b")))
    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked = kept_for_join(links.join(classes, F.col("set_id") == F.col("id")).select("set_id", "links", "label"))
    copies = kept_for_join(sets.filter("copies > 1").select("set_id", "copies"))
    placed = signed.select("doc_id", "text_hash", "set_id").join(linked, "set_id", "left").join(copies, "set_id", "left")
    placed = placed.withColumn("label", F.coalesce("label", F.when(F.col("copies") > 1, F.col("set_id"))))
    first = kept_for_join(placed.filter("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("first")))
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return placed.join(first, "label", "left").select("doc_id", "text_hash", F.coalesce("first", "doc_id").alias("class_id"), n_links.alias("n_links"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest id, with its own columns; documents without links stay.

    Of linked rows that repeat an id and text, one stays.
    """
    found = kept(find_near_duplicates(docs))
    others = kept_for_join(found.filter("n_links > 0 AND NOT doc_id <=> class_id").select(F.col("doc_id").alias("other_id"), "text_hash").distinct())
    same = F.expr("xxhash64(row.text) = text_hash AND row.doc_id <=> other_id")
    left = docs.select(F.struct("*").alias("row")).join(others, same, "left_anti").select("row.*")
    repeats = found.filter("n_links > 0").groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    return left if repeats.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_near_duplicates(docs).select("doc_id", "class_id", "n_links")
