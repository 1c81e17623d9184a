"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed character n-grams, weighted by how few
labelled texts hold them. Each language is split into clusters, because its
texts differ by subject and register, and a text gets the language of the
centroid with the highest cosine. A text farther from that centroid than nearly
all of the cluster's own texts is marked as out of range.

Document frequencies are counted over all labelled texts; clusters are fitted
on about ``SAMPLE_TEXTS`` texts of each language, chosen by a hash of their id.
Clusters with less than ``SMALLEST_SHARE`` of a language's sample are dropped: they
stand for mislabelled texts, or for a passage that texts of several languages share.
The model has a fixed size per language and goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclake.llm.text import Texts, blocks, row_of, scramble

BINS = 1 << 13
GRAMS = (1, 2, 3, 4)
CLUSTERS = 4
SAMPLE_TEXTS = 500
FITTING_ROUNDS = 12
SMALLEST_SHARE = 0.1
# Share of a cluster's own texts that lie beyond its range.
OUTSIDE = 0.01
# Rows whose dense vectors are held at once.
SLICE_ROWS = 256
UNKNOWN = "und"

LETTERS = "letters"


@dataclass(frozen=True)
class Languages:
    """Centroids with their language and range, and the weight of every n-gram bin."""

    names: list[str]
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray


def letters_only(text: str) -> Column:
    """Lower-cased words of letters, each between single spaces; empty if there is no letter."""
    spaced = F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), r"[^\p{L}]+", " ")
    return F.when(F.length(spaced) > 1, spaced).otherwise("")


def _counts(texts: Texts) -> Iterator[tuple[int, np.ndarray]]:
    """The number of n-grams per bin, for slices of rows, with each slice's first row."""
    padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
    loads = np.ndarray(len(texts.data) + 1, "<u8", padded, strides=(1,))
    for begin in range(0, len(texts), SLICE_ROWS):
        bounds = texts.bounds[begin : begin + SLICE_ROWS + 1]
        rows = len(bounds) - 1
        counts = np.zeros(rows * BINS, np.int64)
        # A very long text is counted in pieces, each a few megabytes of n-grams.
        for first in range(bounds[0], bounds[-1], 1 << 20):
            positions = np.arange(first, min(bounds[-1], first + (1 << 20)))
            row = row_of(positions, bounds)
            left = bounds[row + 1] - positions
            for size in GRAMS:
                whole = left >= size
                grams = loads[positions[whole]] & np.uint64((1 << 8 * size) - 1)
                bins = scramble(grams + np.uint64(size)) & np.uint64(BINS - 1)
                counts += np.bincount(row[whole] * BINS + bins.astype(np.int64), minlength=rows * BINS)
        yield begin, counts.reshape(rows, BINS)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit vectors of damped counts times weights; a text without weight stays 0."""
    values = np.log1p(counts, dtype=np.float32) * weights
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)


def _weights(labelled: DataFrame) -> np.ndarray:
    """Weight of every bin: high if few of the labelled texts hold it."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(BINS, np.int64), 0
        for block in blocks(batches, LETTERS):
            for _, counts in _counts(Texts(block.column(LETTERS))):
                total += (counts > 0).sum(axis=0)
            texts += block.num_rows
        bins = np.append(np.arange(BINS), -1)
        yield pa.RecordBatch.from_arrays([pa.array(bins), pa.array(np.append(total, texts))], names=["bin", "texts"])

    held = np.zeros(BINS + 1, np.int64)
    for row in labelled.select(LETTERS).mapInArrow(gather, "bin long, texts long").groupBy("bin").agg(F.sum("texts").alias("texts")).collect():
        held[row["bin"]] = row["texts"]
    return np.log((1 + held[-1]) / (1 + held[:-1])).astype(np.float32) + np.float32(0.05)


def _clusters(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and the cosine that nearly all members of each reach."""
    # Begin with texts spaced evenly along the direction in which the language varies most.
    apart = vectors - vectors.mean(axis=0)
    along = np.linalg.eigh(apart @ apart.T)[1][:, -1].argsort(kind="stable")
    centres = vectors[along[(np.arange(count) * 2 + 1) * len(vectors) // (2 * count)]]
    for _ in range(FITTING_ROUNDS):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.array([vectors[nearest == at].sum(axis=0) if (nearest == at).any() else centre for at, centre in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosines = vectors @ centres.T
    members = np.bincount(cosines.argmax(axis=1), minlength=count)
    large = np.flatnonzero(members >= min(members.max(), SMALLEST_SHARE * len(vectors)))
    nearest = large[cosines[:, large].argmax(axis=1)]
    least = [np.quantile(cosines[nearest == at, at], OUTSIDE) if (nearest == at).any() else 1.0 for at in large]
    return centres[large].astype(np.float32), np.array(least, np.float64)


def learn_languages(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Languages:
    """The model of all languages in ``documents``; rows without a language or a letter teach nothing."""
    labelled = documents.select(F.col(key).alias("key"), F.col(lang).alias("lang"), letters_only(text).alias(LETTERS))
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length(LETTERS) > 0))
    weights = _weights(labelled)
    texts = {row["lang"]: row["count"] for row in documents.groupBy(F.col(lang).alias("lang")).count().collect() if row["lang"] is not None}
    if not texts:
        return Languages([], np.zeros((0, BINS), np.float32), np.zeros(0, np.float32), weights)
    share = F.element_at(F.create_map(*[F.lit(x) for name, count in texts.items() for x in (name, min(1.0, SAMPLE_TEXTS / count))]), F.col("lang"))
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / F.lit(1 << 30)

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, LETTERS):
            for begin, counts in _counts(Texts(block.column(LETTERS))):
                vectors = _weighted(counts, weights).astype(np.float16)
                names = block.column("lang").slice(begin, len(vectors))
                yield pa.RecordBatch.from_arrays([names, pa.array([vector.tobytes() for vector in vectors], pa.binary())], names=["lang", "vector"])

    def fit(table: pa.Table) -> pa.Table:
        packed = sorted(table.column("vector").to_pylist())
        centres, least = _clusters(np.frombuffer(b"".join(packed), np.float16).reshape(-1, BINS).astype(np.float32), CLUSTERS)
        names = table.column("lang")[:1].to_pylist() * len(centres)
        return pa.table({"lang": names, "centroid": [centre.tobytes() for centre in centres], "least": least})

    sample = labelled.where(chance < share).select("lang", LETTERS).mapInArrow(vectorise, "lang string, vector binary")
    fitted = sorted(sample.groupBy("lang").applyInArrow(fit, "lang string, centroid binary, least double").collect(), key=lambda row: (row["lang"], row["centroid"]))
    names = [row["lang"] for row in fitted]
    centroids = np.frombuffer(b"".join(bytes(row["centroid"]) for row in fitted), np.float32).reshape(-1, BINS)
    return Languages(names, centroids, np.array([row["least"] for row in fitted], np.float32), weights)


def identify_languages(documents: DataFrame, model: Languages, text: str = "text") -> DataFrame:
    """Replaces the text by ``lang_pred``, ``score`` (cosine, 0 to 1) and ``in_range``.

    A NULL text, one without a letter, and every text under an empty model get
    ``und`` with a score of 0. Other columns stay, except those with these names.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("in_range", T.BooleanType())]
    gone = {text.lower(), LETTERS, *(field.name for field in fields)}
    others = [field for field in documents.schema.fields if field.name.lower() not in gone]
    names = [field.name for field in others]
    schema = T.StructType([*others, *fields])
    labels = np.array([*model.names, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, LETTERS):
            texts = Texts(block.column(LETTERS))
            nearest, score = np.full(len(texts), len(model.names)), np.zeros(len(texts))
            for begin, counts in _counts(texts):
                if not model.names:
                    break
                cosines = _weighted(counts, model.weights) @ model.centroids.T
                nearest[begin : begin + len(counts)] = cosines.argmax(axis=1)
                score[begin : begin + len(counts)] = cosines.max(axis=1)
            empty = texts.bounds[1:] == texts.bounds[:-1]
            nearest[empty] = len(model.names)
            found = np.append(model.least, np.inf)[nearest]
            columns = [pa.array(labels[nearest], pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(score >= found)]
            yield pa.RecordBatch.from_arrays([*(block.column(name) for name in names), *columns], names=schema.names)

    return documents.select(*[F.col(f"`{name}`") for name in names], letters_only(text).alias(LETTERS)).mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every whole text of ``documents``, learned from four fifths of them.

    ``held_out`` marks the fifth that taught nothing. NULL texts and texts
    without a letter are ``und``; repeated rows each keep a row.
    """
    table = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = learn_languages(table.where(~held_out))
    return identify_languages(table.select("doc_id", held_out.alias("held_out"), "text"), model)
