"""Vector codes and hard negatives against brute force over small random vectors, odd rows included."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclake.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id string"


def random_rows(seed: int, count: int, size: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.2, (4, size))
    rows = [(i, (centres[i % 4] + rng.normal(0, 0.1, size)).astype(np.float32).tolist(), i % 4, "x", None) for i in range(count)]
    rows += [(count + i, rows[7][1], i % 4, None, None) for i in range(9)]  # copies of one vector
    odd = [None, [], [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [None] + [0.0] * (size - 1), [0.5] * (size + 1)]
    rows += [(count + 20 + i, vector, 1, "x", "y") for i, vector in enumerate(odd)]
    return [*rows, (count + 40, [0.0] * size, 2, None, None), (count + 41, rows[3][1], None, None, None), rows[5]]


@pytest.fixture(scope="module")
def rows():
    return random_rows(3, 300, 8)


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def usable(rows, scale):
    kept = [row for row in rows if row[1] and len(row[1]) == 8 and all(x is not None and np.isfinite(x) for x in row[1])]
    return kept, np.floor(np.array([row[1] for row in kept]) * scale).astype(np.int64)


def test_codes_equal_a_full_comparison(spark, table, rows, tmp_path):
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    kept, values = usable(rows, vector_codes.SCALE)
    ids = [row[0] for row in kept]
    start = [ids.index(i) for i in sorted(set(ids))[:256]]
    parts = [values[:, begin : begin + 2] for begin in range(0, 8, 2)]
    books = [part[start].copy() for part in parts]
    for step in range(5):
        gaps = [((part[:, None] - book[None]) ** 2).sum(axis=2) for part, book in zip(parts, books)]
        nearest = [gap.argmin(axis=1) for gap in gaps]
        if step < 4:
            for part, book, index in zip(parts, books, nearest):
                for entry in set(index.tolist()):
                    book[entry] = part[index == entry].sum(axis=0) // (index == entry).sum()
    errors = sum(gap.min(axis=1) for gap in gaps)
    of_label = {row[2]: sum(int(e) for e, other in zip(errors, kept) if other[2] == row[2]) for row in kept}
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    expected = [
        (row[0], "".join(f"{index[at]:02x}" for index in nearest), int(errors[at]), of_label[row[2]], digest) for at, row in enumerate(kept)
    ]
    assert sorted(map(tuple, vector_codes.compress_vectors(spark, str(tmp_path)).collect())) == sorted(expected)


def test_nearest_entry_with_ties_and_far_points():
    book = vector_codes.Codebook(np.array([[0, 0], [4, 0], [0, 0], [1000, 1000]]))
    index, distance = book.nearest(np.array([[2, 0], [0, 0], [100000, -5], [999, 1001]]))
    assert index.tolist() == [0, 0, 3, 3]
    assert distance.tolist() == [4, 0, 99000**2 + 1005**2, 2]


def test_hard_negatives_equal_a_full_ranking(table, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 4)
    kept, values = usable([row for row in rows if row[2] is not None], hard_negatives.SCALE)
    by_id = {row[0]: (row[2], value) for row, value in zip(kept, values)}
    ids = np.array(sorted(by_id))
    labels, vectors = np.array([by_id[i][0] for i in ids]), np.array([by_id[i][1] for i in ids])
    expected = []
    for at in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[at]
        order = np.lexsort((ids, -scores))
        for positive in [j for j in order if j != at and labels[j] == labels[at]][:5]:
            top = scores[positive]
            hard = [j for j in order if labels[j] != labels[at] and 80 * top <= 100 * scores[j] <= 100 * top][:5]
            expected += [(ids[at], ids[positive], rank + 1, ids[j], top, scores[j]) for rank, j in enumerate(hard)]
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


def test_the_search_stops_early_when_one_component_decides():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (5000, 4))
    vectors[:, 0] = rng.permutation(5000) * 10
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                read.append(len(at))
            return super().__getitem__(at)

    block = hard_negatives.Block(np.arange(5000), np.zeros(5000), vectors)
    block.vectors = vectors.view(Counted)
    anchor = np.array([5, 1, -1, 0])
    [(rows, scores)] = block.best(anchor, np.ones(5000, bool), [(-(1 << 62), 1 << 62)], 3)
    assert scores.tolist() == sorted((vectors @ anchor).tolist(), reverse=True)[:3]
    assert sum(read) < 1000


def test_tables_without_vectors_give_no_rows(spark, tmp_path):
    empty = spark.createDataFrame([(1, None, 1, None, None)], SCHEMA)
    empty.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.compress_vectors(spark, str(tmp_path)).count() == 0
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0
