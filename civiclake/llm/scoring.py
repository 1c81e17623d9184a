"""Language-model scores by logistic context mixing.

A text is coded as binary decisions: every byte by its path through a Huffman
tree. Three predictors give each decision a probability from what followed
the same context in the training texts: the previous byte, the previous three,
and the word so far. Their log odds are summed with weights that depend on how
sure the word predictor is, learned online from documents the predictors have
not seen, and the mix is refined by how often each combination proved right.
The score is the log10 probability of all decisions, end of text included.
The contexts of bytes reach across words, so the order of words counts.

Beside it stands a plain baseline, the smoothed frequency of each word.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.repeats import Hashed
from civiclake.llm.tables import kept
from civiclake.llm.text import NOT_SPACE, Texts, blocks

END = 255  # never a byte of UTF-8
FOLDS = 10
HELD_OUT, MIXER_FOLD = 0, 9
SMOOTHING = 0.1
# Text scored together with one table of word counts.
GROUP_BYTES = 16 << 20
# Text coded at once; each byte takes four or five decisions, and each of those some 50 bytes.
CODED_BYTES = 1 << 20
# Text whose decisions are worked out at once: few enough to stay in a processor's cache.
SCORED_BYTES = 1 << 17
# Decisions and words gathered before they are counted.
COUNTED = 1 << 22

# Contexts of the three-byte predictor, and decisions (context and tree node) of the word predictor: fixed sizes, shared by hash.
LONG_CONTEXTS = 1 << 14
WORD_SLOTS = 1 << 22
CHUNK = 1 << 18
LEVELS = 64
_MIX = np.uint32(0x9E3779B1)
_END_TOKEN = np.uint64(1)


class Code:
    """A Huffman tree over byte values: each byte's nodes and turns, end to end."""

    def __init__(self, counts: np.ndarray):
        heap = [(int(n) + 1, i) for i, n in enumerate(counts)]
        heapq.heapify(heap)
        inner = {}
        for node in range(256, 511):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            inner[node] = left, right
            heapq.heappush(heap, (a + b, node))
        paths, todo = {}, [(510, [])]
        while todo:
            node, path = todo.pop()
            if node < 256:
                paths[node] = path
            else:
                todo += [(child, [*path, (node - 256, turn)]) for turn, child in enumerate(inner[node])]
        self.length = np.array([len(paths[i]) for i in range(256)])
        self.first = np.cumsum(self.length) - self.length
        steps = np.array([step for i in range(256) for step in paths[i]], np.uint32)
        self.step = steps[:, 0] * 2 + steps[:, 1]
        #: For every byte value, which nodes it passes and turns right or left at.
        self.turns = np.zeros((2, 256, 256), np.float32)
        for value, path in paths.items():
            for node, turn in path:
                self.turns[turn, value, node] = 1


def coded(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased bytes of all rows, each row followed by the end symbol, and where the rows begin."""
    texts = texts.lower()
    rows = np.arange(len(texts))
    data = np.full(len(texts.data) + len(texts), END, np.uint8)
    inside = np.ones(len(data), bool)
    inside[texts.bounds[1:] + rows] = False
    data[inside] = texts.data
    return data, texts.bounds + np.arange(len(texts) + 1)


def contexts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte: the byte before it, a hash of the three before, and one of the word so far; none reaches into another row."""
    before = np.full((3, len(data)), END, np.uint32)
    for back in range(3):
        before[back, back + 1 :] = data[: max(0, len(data) - back - 1)]
        for step in range(back + 1):
            at = bounds[:-1] + step
            before[back, at[at < bounds[1:]]] = END
    long = (before[0] | before[1] << np.uint32(8) | before[2] << np.uint32(16)) * _MIX >> np.uint32(32 - LONG_CONTEXTS.bit_length() + 1)
    fresh = ~NOT_SPACE[before[0]] | (before[0] == END)
    begin = np.maximum.accumulate(np.where(fresh, np.arange(len(data)), 0))
    word = Hashed(data).of(begin, np.arange(len(data)))
    return before[0], long, word.astype(np.uint32)


def decisions(code: Code, data: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per decision: its byte's length of code, node, turn, and slot of the word predictor."""
    length = code.length[data]
    ends = np.cumsum(length)
    step = code.step[np.repeat((code.first[data] - ends + length).astype(np.int32), length) + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)]
    node = step >> np.uint32(1)
    slot = (np.repeat(word, length) + node * _MIX) * np.uint32(0x85EBCA6B) >> np.uint32(32 - WORD_SLOTS.bit_length() + 1)
    return length, node, step & np.uint32(1), slot


def _level(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Counts as one of ``LEVELS`` steps of log odds; few observations stay near the middle."""
    odds = np.log((ones + 0.1) / (zeros + 0.1))
    return np.clip(np.rint(odds * 4) + LEVELS // 2, 0, LEVELS - 1).astype(np.uint8)


def fold(column: str = "doc_id") -> Column:
    """The document's fold; number 0 is held out."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % FOLDS, F.lit(1))


def _token_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of lower-cased rows, and where each row's begin."""
    texts = texts.lower()
    starts, ends = texts.words(NOT_SPACE)
    return texts.hashes(starts, ends), np.searchsorted(starts, texts.bounds)


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, counts, len(found)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts: 64-bit hashes of the words and of the end that follows each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for block in blocks(batches, "text", CODED_BYTES):
            hashes, _ = _token_hashes(Texts(block.column("text")))
            parts += [(np.array([_END_TOKEN]), np.array([len(block)])), np.unique(hashes, return_counts=True)]
            if sum(len(keys) for keys, _ in parts) > 1 << 22:
                parts = [_merge(parts)]
                if len(parts[0][0]) > 1 << 21:
                    yield pa.RecordBatch.from_arrays([pa.array(parts[0][0].view(np.int64)), pa.array(parts[0][1])], names=["word", "n"])
                    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        keys, counts = _merge(parts)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def byte_counts(texts: DataFrame) -> np.ndarray:
    """How often each byte value occurs in the coded texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for block in blocks(batches, "text", CODED_BYTES):
            total += np.bincount(coded(Texts(block.column("text")))[0], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], names=["value", "n"])

    rows = texts.mapInArrow(run, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(256, np.int64)
    for row in rows:
        counts[row["value"]] = row["n"]
    return counts


class Model:
    """The predictors as tables of log-odds levels, and the mix of any three levels."""

    def __init__(self, code: Code, levels: np.ndarray):
        self.code = code
        short, long = 256 * 256, LONG_CONTEXTS * 256
        self.short, self.long, self.word = levels[:short], levels[short : short + long], levels[short + long :]
        self.costs = np.zeros(2 * LEVELS**3, np.float32)

    def combinations(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every decision as turn and the three levels in one number, and the decisions of each byte."""
        last, long, word = contexts(data, bounds)
        length, node, turn, slot = decisions(self.code, data, word)
        place = turn * np.uint32(LEVELS) + self.word.take(slot)
        place = place * np.uint32(LEVELS) + self.long.take(np.repeat(long * np.uint32(256), length) + node)
        return place * np.uint32(LEVELS) + self.short.take(np.repeat(last * np.uint32(256), length) + node), length

    def fit_mix(self, counts: np.ndarray, passes: int = 60, rate: float = 0.05, trust: float = 8.0) -> None:
        """Learns the gated weights online from ``counts`` of combinations, then refines each combination."""
        zeros, ones = counts.reshape(2, -1).astype(float)
        seen = np.flatnonzero(zeros + ones)
        levels = np.stack(np.unravel_index(np.arange(LEVELS**3), (LEVELS,) * 3), 1)
        inputs = np.concatenate([(levels - LEVELS / 2) / 4, np.ones((len(levels), 1))], 1)
        gate = np.minimum(np.abs(levels[:, 0] - LEVELS // 2) // 4, 5)
        weights = np.tile([0.5, 0.3, 0.1, 0.0], (6, 1))
        shuffled = np.random.default_rng(0).permutation(seen)
        for _ in range(passes):
            for part in np.array_split(shuffled, max(1, len(shuffled) // 2048)):
                n = zeros[part] + ones[part]
                odds = 1 / (1 + np.exp(-(inputs[part] * weights[gate[part]]).sum(1)))
                error = ones[part] - n * odds
                for g in range(6):
                    own = gate[part] == g
                    if own.any():
                        weights[g] += rate * (error[own] @ inputs[part][own]) / n[own].sum()
        mixed = np.clip(1 / (1 + np.exp(-(inputs * weights[gate]).sum(1))), 1e-5, 1 - 1e-5)
        refined = np.clip((ones + trust * mixed) / (ones + zeros + trust), 1e-6, 1 - 1e-6)
        self.costs = np.log10(np.concatenate([1 - refined, refined])).astype(np.float32)

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log10 probability of every row."""
        place, length = self.combinations(data, bounds)
        begins = np.concatenate([[0], np.cumsum(length)])[bounds[:-1]]
        return np.add.reduceat(self.costs.take(place), begins, dtype=np.float64)


def _places(code: Code, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each predictor counts: a place per byte for the two contexts of bytes, one per decision for the words."""
    last, long, word = contexts(data, bounds)
    _, _, turn, slot = decisions(code, data, word)
    return last * np.uint32(256) + data, long * np.uint32(256) + data, slot * np.uint32(2) + turn


def _count(places: list[tuple[np.ndarray, ...]], total: np.ndarray) -> None:
    """Adds the places of all predictors to their parts of ``total``."""
    begin = 0
    for size, parts in zip((256 * 256, LONG_CONTEXTS * 256, 2 * WORD_SLOTS), zip(*places, strict=True), strict=False):
        part = total[begin : begin + size]
        np.add(part, np.bincount(np.concatenate(parts), minlength=size), out=part, casting="unsafe")
        begin += size


def train(texts: DataFrame) -> Model:
    """Fits the predictors on all folds but two, and the mix on ``MIXER_FOLD``; ``texts`` has ``fold`` and ``text``.

    Tasks count into arrays of fixed size, which are added up in pieces; only
    the finished tables, 8 MB for any corpus, reach the driver.
    """
    spark = texts.sparkSession
    code = Code(byte_counts(texts.filter(F.col("fold") != HELD_OUT).select("text")))
    size = 256 * 256 + LONG_CONTEXTS * 256 + 2 * WORD_SLOTS
    split = size - 2 * WORD_SLOTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int32)
        places, waiting = [], 0
        for block in blocks(batches, "text", SCORED_BYTES):
            places.append(_places(code, *coded(Texts(block.column("text")))))
            waiting += len(places[-1][-1])
            if waiting > COUNTED:
                _count(places, total)
                places, waiting = [], 0
        _count(places, total)
        for begin in [*range(0, split, CHUNK), *range(split, size, CHUNK)]:
            part = total[begin : min(begin + CHUNK, split if begin < split else size)]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([begin]), pa.array([zstandard.compress(part.tobytes(), 1)])], names=["begin", "counts"])

    def add(pieces: pa.Table) -> pa.Table:
        begin = pieces.column("begin")[0].as_py()
        total = sum(np.frombuffer(zstandard.decompress(x.as_py()), np.int32).astype(np.int64) for x in pieces.column("counts"))
        if begin >= split:
            levels = _level(total[1::2], total[::2])
        else:
            per_context = total.reshape(-1, 256).astype(np.float32)
            levels = _level(per_context @ code.turns[1], per_context @ code.turns[0]).reshape(-1)
        return pa.table({"begin": [begin], "levels": [levels.tobytes()]})

    learned = texts.filter(~F.col("fold").isin(HELD_OUT, MIXER_FOLD)).select("text")
    levels = np.full(split + WORD_SLOTS, LEVELS // 2, np.uint8)
    for row in learned.mapInArrow(count, "begin long, counts binary").groupBy("begin").applyInArrow(add, "begin long, levels binary").collect():
        begin = row["begin"] if row["begin"] < split else split + (row["begin"] - split) // 2
        levels[begin : begin + len(row["levels"])] = np.frombuffer(row["levels"], np.uint8)
    model = Model(code, levels)
    shared = spark.sparkContext.broadcast(model)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * LEVELS**3, np.int64)
        for block in blocks(batches, "text", CODED_BYTES):
            total += np.bincount(shared.value.combinations(*coded(Texts(block.column("text"))))[0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["place", "n"])

    counts = np.zeros(2 * LEVELS**3, np.int64)
    fitting = texts.filter(F.col("fold") == MIXER_FOLD).select("text").mapInArrow(combine, "place long, n long")
    found = fitting.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts[found.column("place").to_numpy()] = found.column("n").to_numpy()
    model.fit_mix(counts)
    return model


def _words_of_groups(grouped: DataFrame) -> DataFrame:
    """The distinct words of every group of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for block in blocks(batches, "text", CODED_BYTES):
            hashes, first = _token_hashes(Texts(block.column("text")))
            groups = np.repeat(block.column("group").to_numpy(), np.diff(first))
            for group in np.unique(block.column("group").to_numpy()):
                parts = found.setdefault(group, [np.array([_END_TOKEN])])
                parts.append(np.unique(hashes[groups == group]))
                if sum(map(len, parts[1:])) > COUNTED + 2 * len(parts[0]):
                    found[group] = [np.unique(np.concatenate(parts))]
        for group, parts in found.items():
            words = np.unique(np.concatenate(parts))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), group)), pa.array(words.view(np.int64))], names=["group", "word"])

    return grouped.mapInArrow(run, "group long, word long")


def score(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` for every document.

    Texts are dealt into groups of about ``GROUP_BYTES``; each group is scored
    next to the counts of its own words, so no task holds the vocabulary. A
    NULL text is empty and has only its end; a document without an id is in a
    training fold; repeated rows are scored one by one. ``bits_per_byte`` is
    the score in bits over the text's bytes, NULL for an empty text. With nothing to learn
    from, no word is known and the counters are even.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", fold().alias("fold"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = spark.sparkContext.broadcast(train(texts))
    counts = kept(count_words(texts.filter(F.col("fold") != HELD_OUT).select("text")))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    known = counts.filter("n > 0")
    whole = np.log10(tokens + SMOOTHING * (distinct + 1))

    groups = 1 + size // GROUP_BYTES
    grouped = texts.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups))).repartition(groups, "group")
    looked_up = _words_of_groups(grouped).join(known, "word").select("group", "word", "n")

    def run(rows: pa.Table, words: pa.Table) -> pa.Table:
        keys, n = words.column("word").to_numpy().view(np.uint64), words.column("n").to_numpy()
        order = np.argsort(keys)
        keys, n = np.append(keys[order], np.uint64(0)), np.append(n[order], 0)
        out = []
        for block in blocks(rows.to_batches(), "text", SCORED_BYTES):
            column = Texts(block.column("text"))
            hashes, first = _token_hashes(column)
            hashes, first = np.insert(hashes, first[1:], _END_TOKEN), first + np.arange(len(first))
            place = np.searchsorted(keys[:-1], hashes)
            c = np.where(keys[place] == hashes, n[place], 0)
            sums = [np.add.reduceat(x, first[:-1]) for x in (np.log10(c + SMOOTHING) - whole, (c > 0).astype(np.int64))]
            held = pa.array(block.column("fold").to_numpy() == HELD_OUT)
            columns = [block.column("doc_id"), held, pa.array(np.diff(first)), pa.array(sums[1]), pa.array(np.full(len(block), tokens))]
            scores, size = model.value.scores(*coded(column)), np.diff(column.bounds)
            bits = pa.array(-scores * np.log2(10) / np.maximum(size, 1), mask=size == 0)
            out.append(pa.RecordBatch.from_arrays([*columns, pa.array(sums[0]), pa.array(scores), bits], names=names))
        return pa.Table.from_batches(out)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return grouped.groupBy("group").cogroup(looked_up.groupBy("group")).applyInArrow(run, schema)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and baseline scores of every document."""
    return score(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
