"""Compression of embeddings to one byte per part, by codebooks learned from all vectors.

A vector is cut into parts, and each part is replaced by the index of its
nearest codebook entry. The nearest entry is found by slicing and
intersecting: each coordinate has its entries in sorted order, together with
the bit mask of every prefix of that order. The entries within a radius of a
coordinate are then the difference of two prefix masks, and the intersection
over all coordinates holds every entry that can be that near. The search ends
once the best distance is within the radius, so it is exact.

Learning reads the vectors once per round. Tasks return sums per entry, whose
number is fixed, and the codebooks (a few hundred kilobytes) go to every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclake.llm.tables import kept, kept_for_join
from civiclake.llm.vectors import as_integers, usable_vectors

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
BLOCK_ROWS = 1 << 14


class Codebook:
    """The entries of one part, with sorted coordinates and their prefix masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = [entries[order[:, axis], axis] for axis in range(width)]
        bits = np.zeros((count, -(-count // 64)), np.uint64)
        bits[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        none = np.zeros((1, bits.shape[1]), np.uint64)
        self.prefixes = [np.concatenate([none, np.bitwise_or.accumulate(bits[order[:, axis]])]) for axis in range(width)]
        # Half the spread of a coordinate: a first radius that already holds near entries.
        self.radius = max(1, int(entries.std(axis=0).mean()))

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries whose every coordinate is at most ``radius`` away from the point's."""
        masks = None
        for axis, (values, prefixes) in enumerate(zip(self.sorted, self.prefixes)):
            first = np.searchsorted(values, points[:, axis] - radius, side="left")
            last = np.searchsorted(values, points[:, axis] + radius, side="right")
            between = prefixes[last] ^ prefixes[first]
            masks = between if masks is None else masks & between
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of every point's nearest entry; of equally near ones the lowest index."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        index = np.zeros(len(points), np.int64)
        compared = np.zeros((len(points), self.prefixes[0].shape[1]), np.uint64)
        open_, radius = np.arange(len(points)), np.full(len(points), self.radius)
        while len(open_):
            masks = self.within(points[open_], radius)
            fresh = masks & ~compared[open_]
            compared[open_] = masks
            for entry in range(len(self.entries)):
                rows = open_[(fresh[:, entry // 64] >> np.uint64(entry % 64)) & np.uint64(1) == 1]
                if len(rows):
                    gap = points[rows] - self.entries[entry]
                    distance = np.einsum("ij,ij->i", gap, gap)
                    better = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
                    best[rows[better]], index[rows[better]] = distance[better], entry
            # An entry outside the radius is farther than the radius.
            found = best[open_] < np.iinfo(np.int64).max
            away = np.ceil(np.sqrt(np.where(found, best[open_], 0).astype(np.float64))).astype(np.int64) + 1
            more = ~found | (best[open_] > radius * radius)
            radius = np.where(found, away, 2 * radius)[more]
            open_ = open_[more]
        return index, best


def _cuts(size: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, equal if its length allows."""
    edges = [size * part // parts for part in range(parts + 1)]
    return [slice(begin, end) for begin, end in zip(edges, edges[1:])]


def _integer_blocks(batches: Iterator[pa.RecordBatch], vector: str, size: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(begin, BLOCK_ROWS)
            yield block, as_integers(block.column(vector), size, scale)


def _first_vectors(frame: DataFrame, vector: str, key: str, size: int, scale: int, count: int) -> np.ndarray:
    """The vectors of the ``count`` smallest keys; of rows that share a key, the smallest vector."""
    keys = [row[0] for row in frame.select(key).distinct().orderBy(key).limit(count).collect()]
    if not keys:
        return np.zeros((0, size), np.int64)
    rows = frame.where(F.col(key) <= keys[-1]).groupBy(key).agg(F.min(vector).alias("first")).orderBy(key).collect()
    return as_integers(pa.array([row["first"] for row in rows], pa.list_(pa.float64())), size, scale)


def _sums(frame: DataFrame, vector: str, size: int, scale: int, books: list[Codebook]) -> list:
    """Count and componentwise sum of the parts nearest to each entry, gathered in every task first."""
    cuts = _cuts(size, len(books))
    shape = (len(books), len(books[0].entries))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(shape, np.int64), np.zeros((*shape, size), np.int64)
        for _, values in _integer_blocks(batches, vector, size, scale):
            for part, (cut, book) in enumerate(zip(cuts, books)):
                index, _ = book.nearest(values[:, cut])
                counts[part] += np.bincount(index, minlength=shape[1])
                order = np.argsort(index, kind="stable")
                used, first = np.unique(index[order], return_index=True)
                totals[part, used, cut] += np.add.reduceat(values[order, cut], first, axis=0)
        part, entry = np.nonzero(counts)
        place = [(name, at) for name in range(len(cuts)) for at in range(cuts[name].start, cuts[name].stop)]
        for name, at in place:
            rows = entry[part == name]
            columns = [np.full(len(rows), at), rows, counts[name, rows], totals[name, rows, at]]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["place", "entry", "parts", "total"])

    rows = frame.select(vector).mapInArrow(gather, "place long, entry long, parts long, total long")
    return rows.groupBy("place", "entry").agg(F.sum("parts").alias("parts"), F.sum("total").alias("total")).collect()


def learn_codebooks(
    frame: DataFrame, size: int, vector: str, key: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> list[Codebook]:
    """One codebook per part, from the vectors of the smallest keys and ``rounds`` of refinement over all rows.

    ``frame`` holds usable vectors of ``size`` components and is read once per
    round. An entry becomes the mean of its parts, rounded down; one that no
    part is nearest to stays.
    """
    cuts = _cuts(size, parts)
    start = _first_vectors(frame, vector, key, size, scale, entries)
    books = [Codebook(start[:, cut]) for cut in cuts]
    for _ in range(rounds if len(start) else 0):
        means = np.concatenate([book.entries for book in books], axis=1)
        for row in _sums(frame, vector, size, scale, books):
            means[row["entry"], row["place"]] = row["total"] // row["parts"]
        books = [Codebook(means[:, cut]) for cut in cuts]
    return books


def codebooks_digest(books: list[Codebook]) -> str:
    """SHA-256 of every component in decimal, by part, entry and position, joined by commas."""
    numbers = [str(x) for book in books for x in book.entries.ravel().tolist()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def encode(frame: DataFrame, books: list[Codebook], size: int, vector: str, scale: int = SCALE) -> DataFrame:
    """Adds ``code`` (two hex digits per part) and ``error`` (squared distance to the coded vector) in place of the vector."""
    cuts = _cuts(size, len(books))
    others = [field for field in frame.schema.fields if field.name.lower() not in (vector.lower(), "code", "error")]
    names = [field.name for field in others]
    schema = T.StructType([*others, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, values in _integer_blocks(batches, vector, size, scale):
            found = [book.nearest(values[:, cut]) for cut, book in zip(cuts, books)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            width = 2 * len(books)
            code = [codes[begin : begin + width] for begin in range(0, len(codes), width)]
            columns = [*(block.column(name) for name in names), pa.array(code, pa.string()), pa.array(sum(distance for _, distance in found))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return frame.mapInArrow(run, schema)


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every usable row of ``embeddings``, the error of its label, and the codebooks' digest.

    Rows without a complete vector are left out (see ``usable_vectors``);
    repeated rows each keep a row. NULL labels form one group. An empty table
    gives an empty result.
    """
    table = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label")
    vectors, size = usable_vectors(table, "embedding", "vec_id")
    if not size:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    books = learn_codebooks(vectors, size, "embedding", "vec_id")
    coded = kept(encode(vectors, books, size, "embedding"))
    labels = kept_for_join(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
