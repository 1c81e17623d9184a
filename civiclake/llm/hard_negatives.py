"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

The score of two rows is the inner product of their integer vectors. Anchors
meet all other rows in blocks of bounded size: every block keeps its rows
sorted by each component, and answers one anchor after the other with the
threshold algorithm. It reads the sorted lists from the end that the sign of
the anchor's component prefers, scores the rows it meets, and stops once no row
further down could still enter a result. A task holds one block and a stream of
anchors, whatever the size of the table.

The work is the number of anchors times the number of rows, which the choice of
anchors bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.tables import kept
from civiclake.llm.vectors import as_integers, usable_vectors

SCALE = 256
BLOCK_ROWS = 1 << 13
# Rows read from every sorted list at first; each further step reads four times as many.
FIRST_DEPTH = 32
WIDEST = 1 << 62


class Block:
    """Rows with their vectors, sorted by each component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def best(self, anchor: np.ndarray, eligible: np.ndarray, windows: list[tuple[int, int]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window of scores, rows and scores of the ``count`` best eligible rows within it; ties by smaller id."""
        rows, depth = len(self.ids), 0
        down, up = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        seen = ~eligible
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            begin, depth = depth, min(rows, max(FIRST_DEPTH, 4 * depth))
            met = np.full(rows, depth == rows)
            if depth < rows:
                met[self.order[rows - depth : rows - begin, down]] = True
                met[self.order[begin:depth, up]] = True
            fresh = np.flatnonzero(met & ~seen)
            seen |= met
            found, scores = np.concatenate([found, fresh]), np.concatenate([scores, self.vectors[fresh] @ anchor])
            threshold = self.vectors[self.order[rows - depth, down], down] @ anchor[down] + self.vectors[self.order[depth - 1, up], up] @ anchor[up]
            results, settled = [], True
            for low, high in windows:
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                last = low
                if len(inside) >= count:
                    last = np.partition(scores[inside], -count)[-count]
                    inside = inside[scores[inside] >= last]
                first = inside[np.lexsort((self.ids[found[inside]], -scores[inside]))[:count]]
                results.append((found[first], scores[first]))
                settled &= threshold < last
            if settled or depth == rows:
                return results


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, count: int) -> DataFrame:
    """``anchor_id, window, found_id, score``: the best rows of every block, for each window of each anchor.

    ``rows`` and ``anchors`` have ``id, label, vector``, anchors also ``windows``.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    no_windows = F.lit(None).cast("array<struct<low:bigint,high:bigint>>").alias("windows")
    asked = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "id", "label", "vector", "windows")
    together = rows.select(place, "id", "label", "vector", no_windows).unionByName(asked)
    # Rows come before the anchors that search them.
    dealt = together.repartition(blocks, "block").sortWithinPartitions("block", F.col("windows").isNotNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple] = []
        block, number = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            places = batch.column("block").to_numpy()
            ids = batch.column("id").to_numpy()
            labels = batch.column("label").to_numpy()
            vectors = np.asarray(batch.column("vector").flatten()).reshape(len(ids), -1)
            asks = batch.column("windows").is_valid().to_numpy(zero_copy_only=False)
            answers: list[tuple] = []
            edges = np.flatnonzero(np.diff(places) | np.diff(asks.astype(np.int8))) + 1
            for begin, end in zip([0, *edges], [*edges, len(ids)]):
                if places[begin] != number:
                    number, parts, block = places[begin], [], None
                if not asks[begin]:
                    parts.append((ids[begin:end], labels[begin:end], vectors[begin:end]))
                    continue
                if not parts and block is None:
                    continue
                if parts:
                    block, parts = Block(*(np.concatenate(column) for column in zip(*parts))), []
                for at in range(begin, end):
                    eligible = (block.labels == labels[at]) == same_label
                    eligible &= block.ids != ids[at]
                    windows = [(window["low"], window["high"]) for window in batch.column("windows")[at].as_py()]
                    for window, (rows_found, scores) in enumerate(block.best(vectors[at], eligible, windows, count)):
                        answers += [(ids[at], window, *pair) for pair in zip(block.ids[rows_found], scores)]
            columns = zip(*answers) if answers else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in columns], names=["anchor_id", "window", "found_id", "score"]
            )

    return dealt.mapInArrow(run, "anchor_id long, window long, found_id long, score long")


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows of every anchor and window over all blocks, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    frame: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = SCALE,
) -> DataFrame:
    """Per anchor and positive, the best rows of other labels that score ``least_percent`` to 100 % of the positive.

    Positives are an anchor's best other rows of its label. Columns: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score. Rows without
    a label or a complete vector take no part; rows that share a key count once,
    with the smallest label and vector. A positive without such a negative, for
    instance one with a score below 0, gives no row, and so does an empty table.
    """
    session = frame.sparkSession
    vectors, size = usable_vectors(frame.where(F.col(label).isNotNull()), vector, key)
    if not size:
        return session.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )

    def integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = pa.array(as_integers(batch.column("vector"), size, scale).ravel())
            listed = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * size), flat)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], listed], names=["id", "label", "is_anchor", "vector"])

    once = vectors.groupBy(F.col(key).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label).cast("long").alias("label"), is_anchor.alias("is_anchor"), F.col(vector).alias("vector"))).alias("row")
    )
    table = kept(once.select("id", "row.*").mapInArrow(integers, "id long, label long, is_anchor boolean, vector array<long>"))
    blocks = 1 + table.count() // BLOCK_ROWS
    anchors = table.where("is_anchor").drop("is_anchor")

    whole = F.array(F.struct(F.lit(-WIDEST).alias("low"), F.lit(WIDEST).alias("high"))).alias("windows")
    near = _ranked(_search(table, anchors.select("*", whole), blocks, True, positives), positives)
    # At most a handful of positives per anchor.
    window = F.struct(F.ceil(F.col("score") * least_percent / F.lit(100)).alias("low"), F.col("score").alias("high"))
    chosen = kept(
        near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "found_id", "score", window.alias("window")))).alias("positives"))
    )
    asking = anchors.join(chosen, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", F.col("positives.window").alias("windows"))
    hard = _ranked(_search(table, asking, blocks, False, negatives), negatives)
    positive = F.get("positives", F.col("window").cast("int"))
    return hard.join(chosen, "anchor_id").select(
        "anchor_id",
        positive["found_id"].alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
