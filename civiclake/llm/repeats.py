"""Removal of long repeated passages with run-length indexes.

Every byte that lies in a 400-byte string found anywhere else in the corpus is
removed. The corpus is cut into overlapping segments so that equal 400-byte
strings land under one key: the smallest hash among the 300-byte grams of the
string. Only keys found twice go on. Segments that are equal settle each
other; the different segments of a key are indexed together: suffixes are
sorted, the Burrows-Wheeler transform of a repetitive collection falls into
few runs, and the match lengths at the run ends give those of all positions in
one sweep.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.tables import kept, may_contain, membership_filter
from civiclake.llm.text import BLOCK_BYTES, Texts, blocks, row_of, scramble

LENGTH = 400
GRAM = 300
SPAN = LENGTH - GRAM + 1
# Different segments of one key that are indexed together; a key with more is settled string by string.
KEY_SEGMENTS = 2048
INDEX_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTES = scramble(np.arange(1, 257, dtype=np.uint64))
_PAD = 7


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Hashed:
    """Hashes of all substrings of a byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        size = max(1 << (len(data) + 1).bit_length(), 1 << 16)
        if size not in _POWERS:
            _POWERS.clear()
            _POWERS[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        up, self.down = _POWERS[size]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * up[: len(data)], out=self.sums[1:])

    def every(self, size: int) -> np.ndarray:
        """The hash of the substring of ``size`` bytes from each position."""
        count = max(0, len(self.sums) - size)
        return scramble((self.sums[size : size + count] - self.sums[:count]) * self.down[:count])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def _lowest_grams(texts: Texts, hashed: Hashed) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all grams, the smallest in each 400-byte string by its start, and which strings lie in one row."""
    grams = hashed.every(GRAM)
    lowest = _sliding(grams, SPAN, np.minimum)
    change = np.zeros(len(lowest) + 1, np.int8)
    long = np.diff(texts.bounds) >= LENGTH
    np.add.at(change, texts.bounds[:-1][long], 1)
    np.add.at(change, texts.bounds[1:][long] - LENGTH + 1, -1)
    return grams, lowest, np.cumsum(change[:-1], dtype=np.int8) > 0


def gram_keys(texts: Texts) -> np.ndarray:
    """The key of every gram that is smallest in some string; a key found twice in one passage is there twice."""
    grams, lowest, inside = _lowest_grams(texts, Hashed(texts.data))
    if not len(lowest):
        return lowest
    edge = np.zeros(SPAN - 1, np.uint64)
    return grams[_sliding(np.concatenate([edge, np.where(inside, lowest, 0), edge]), SPAN, np.maximum) == grams]


def segments(texts: Texts) -> tuple[np.ndarray, ...]:
    """``row, start, end, key, hash`` of the segments of all rows; places are relative to the whole array.

    Every 400-byte string of a row begins in exactly one segment and lies in
    it whole, and its key depends on the string alone.
    """
    hashed = Hashed(texts.data)
    _, lowest, inside = _lowest_grams(texts, hashed)
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (lowest[1:] != lowest[:-1])
    heads = texts.bounds[:-1][np.diff(texts.bounds) >= LENGTH]
    first[heads] = True
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + LENGTH
    return row_of(starts, texts.bounds), starts, ends, lowest[starts], hashed.of(starts, ends)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Texts, int]]:
    """Blocks of rows; a text beyond the block size comes in overlapping pieces, each with its offset."""
    for block in blocks(batches, "text"):
        texts = Texts(block.column("text"))
        if len(texts.data) <= 2 * BLOCK_BYTES:
            yield block, texts, 0
            continue
        for offset in range(0, len(texts.data), BLOCK_BYTES):
            piece = object.__new__(Texts)
            piece.data = texts.data[offset : offset + BLOCK_BYTES + LENGTH - 1]
            piece.bounds = np.array([0, len(piece.data)])
            yield block, piece, offset


def _suffix_order(text: np.ndarray, pads: np.ndarray) -> np.ndarray:
    """All positions in the order of their suffixes; every pad is a symbol of its own, lower than any byte."""
    size = len(text)
    symbols = np.concatenate([np.where(pads, 0, text.astype(np.int64) + 1), np.zeros(_PAD, np.int64)])
    keys = np.zeros(size, np.int64)
    for i in range(_PAD):
        keys = keys * 257 + symbols[i : i + size]
    done = _PAD
    places = np.flatnonzero(pads)
    while True:
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        new = np.ones(size, bool)
        new[1:] = ranked[1:] != ranked[:-1]
        ranks = np.empty(size, np.int64)
        ranks[order] = np.cumsum(new) + len(places)
        ranks[places] = np.arange(len(places))
        if new[np.flatnonzero(~pads[order])].all():
            return order
        after = np.full(size, -1, np.int64)
        after[: max(0, size - done)] = ranks[done:]
        keys = ranks * (2 * size + 2) + after + 1
        done *= 2


def repeated_starts(parts: list[bytes]) -> list[np.ndarray]:
    """Per text, the places where a 400-byte string begins that also begins elsewhere in these texts.

    Where neighbours in suffix order follow the same byte, the pair one step
    to the left matches one byte longer. So match lengths are needed only where
    the transform changes from one run to the next; a sweep carries them on.
    """
    gap = bytes(_PAD)
    text = np.frombuffer(gap + gap.join(parts) + gap, np.uint8)
    sizes = np.array([len(part) for part in parts])
    begins = _PAD + np.concatenate([[0], np.cumsum(sizes + _PAD)[:-1]])
    pads = np.ones(len(text), bool)
    limit = np.zeros(len(text), np.int64)
    for begin, size in zip(begins, sizes, strict=True):
        pads[begin : begin + size] = False
        limit[begin : begin + size] = begin + size
    order = _suffix_order(text, pads)
    order = order[~pads[order]]
    before = np.where(pads[order - 1], -1, text[order - 1].astype(np.int16))
    ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))
    left, right = order[ends], order[ends + 1]
    most = np.minimum(limit[left] - left, limit[right] - right)
    enough = most >= LENGTH
    left, right, most = left[enough], right[enough], most[enough]
    loads = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    common, going = np.zeros(len(left), np.int64), np.arange(len(left))
    while len(going):
        same = loads[np.minimum(left[going] + common[going], len(loads) - 1)] == loads[np.minimum(right[going] + common[going], len(loads) - 1)]
        common[going[same]] += 8
        going = going[same & (common[going] < most[going])]
    for _ in range(8):
        step = (common < most) & (text[np.minimum(left + common, len(text) - 1)] == text[np.minimum(right + common, len(text) - 1)])
        common += step
    common = np.minimum(common, most)
    reach = np.zeros(len(text), np.int64)
    np.maximum.at(reach, left, left + common)
    np.maximum.at(reach, right, right + common)
    starts = np.maximum.accumulate(reach) - np.arange(len(text)) >= LENGTH
    return [np.flatnonzero(starts[begin : begin + size]) for begin, size in zip(begins, sizes, strict=True)]


def _runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges covered by the strings that begin at these places."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > LENGTH)
    return list(zip(starts[np.concatenate([[0], cut + 1])].tolist(), (starts[np.concatenate([cut, [len(starts) - 1]])] + LENGTH).tolist(), strict=True))


def _scan(docs: DataFrame, schema: str, emit: Callable) -> DataFrame:
    """One pass over the texts; ``emit`` gets a block, its texts and their offset, and returns columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        for block, texts, offset in _pieces(batches):
            columns = [pa.array(c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c) for c in emit(block, texts, offset)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(run, schema)


def _index_keys(parts: DataFrame) -> DataFrame:
    """``key, hash, start, end``: repeated ranges in the segments, indexed with all others of their key."""

    def flush(rows: list[dict]) -> pa.RecordBatch:
        found = repeated_starts([row["part"] for row in rows]) if rows else []
        out = [(row["key"], row["hash"], *run) for row, starts in zip(rows, found, strict=False) for run in _runs(starts)]
        columns = list(zip(*out, strict=True)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["key", "hash", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if rows and size >= INDEX_BYTES and row["key"] != rows[-1]["key"]:
                    yield flush(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["part"])
        yield flush(rows)

    return parts.repartition("key").sortWithinPartitions("key").mapInArrow(run, "key long, hash long, start int, end int")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``row_hash, start, end`` of all bytes in repeated 400-byte strings; ranges may overlap.

    ``docs`` has ``row_hash`` and ``text``. Texts are read in passes that keep
    only hashes: first to find the keys that occur twice, then their segments,
    last the bytes of those segments that have to be compared.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast
    keys = _scan(docs, "key long", lambda block, texts, offset: [gram_keys(texts)])
    twice = kept(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key"))
    repeated = shared(membership_filter(twice, F.col("key")))

    def places(block, texts, offset):
        row, start, end, key, own = segments(texts)
        asked = may_contain(repeated.value, key)
        row, start, end, key, own = (x[asked] for x in (row, start, end, key, own))
        begin = start - texts.bounds[row] + offset
        return [block.column("row_hash").to_numpy()[row], begin.astype(np.int32), (begin + end - start).astype(np.int32), key, own]

    found = kept(_scan(docs, "row_hash long, start int, end int, key long, hash long", places))
    classes = kept(found.groupBy("key", "hash").agg(F.count(F.lit(1)).alias("n")))
    per_key = classes.groupBy("key").agg(F.count(F.lit(1)).alias("classes"), F.sum("n").alias("n"))
    # A key with a single segment was found twice if the segment repeats itself.
    mixed = kept(per_key.filter("classes > 1").union(per_key.filter("n = 1").join(twice, "key", "left_semi")))
    wanted = kept(classes.join(mixed.filter(F.col("classes") <= KEY_SEGMENTS), "key").select("key", "hash"))
    compared = shared(membership_filter(wanted, F.col("hash")))

    def contents(block, texts, offset):
        _, start, end, key, own = segments(texts)
        asked = np.flatnonzero(may_contain(compared.value, own) & may_contain(repeated.value, key))
        asked = asked[np.unique(own[asked], return_index=True)[1]]
        data = texts.data.tobytes()
        return [key[asked], own[asked], pa.array([data[a:b] for a, b in zip(start[asked], end[asked], strict=True)], pa.binary())]

    parts = _scan(docs, "key long, hash long, part binary", contents).join(wanted, ["key", "hash"], "left_semi")
    within = kept(_index_keys(parts.groupBy("key", "hash").agg(F.first("part").alias("part"))))
    equal = found.join(classes.filter("n > 1"), ["key", "hash"]).select("row_hash", "start", "end")
    begin = F.col("found.start")
    partly = found.alias("found").join(within.alias("within"), ["key", "hash"]).select(
        "row_hash", (begin + F.col("within.start")).alias("start"), (begin + F.col("within.end")).alias("end")
    )
    ranges = equal.union(partly)
    crowded = mixed.filter(F.col("classes") > KEY_SEGMENTS).select("key")
    if not crowded.isEmpty():
        ranges = ranges.union(_settle_strings(docs, crowded))
    return ranges


def _settle_strings(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Repeated strings under keys with too many different segments for one index: every string is counted by its hash."""
    crowded = docs.sparkSession.sparkContext.broadcast(membership_filter(keys, F.col("key")))

    def strings(block, texts, offset):
        row, start, end, key, own = segments(texts)
        asked = may_contain(crowded.value, key)
        row, start, count = row[asked], start[asked], (end - start)[asked] - LENGTH + 1
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at, row = np.repeat(start, count) + inner, np.repeat(row, count)
        begin = (at - texts.bounds[row] + offset).astype(np.int32)
        return [block.column("row_hash").to_numpy()[row], begin, Hashed(texts.data).of(at, at + LENGTH)]

    found = kept(_scan(docs, "row_hash long, start int, string long", strings))
    twice = found.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return found.join(twice, "string").select("row_hash", "start", (F.col("start") + LENGTH).alias("end"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document, ``kept`` being the bytes that stay.

    All copies of a passage go, the first included. A NULL text is empty, and
    repeated rows are copies of each other. What stays may end within a
    character, as passages are found byte by byte.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"), "text")
    ranges = repeated_ranges(keyed.select("row_hash", "text")).distinct()
    ranges = ranges.groupBy("row_hash").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = Texts(batch.column("text"))
            change = np.zeros(len(texts.data) + 1, np.int32)
            lists = batch.column("ranges").fill_null([]) if batch.column("ranges").null_count else batch.column("ranges")
            flat = lists.flatten()
            base = np.repeat(texts.bounds[:-1], np.diff(lists.offsets.to_numpy()))
            np.add.at(change, base + flat.field(0).to_numpy(), 1)
            np.add.at(change, base + flat.field(1).to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = texts.bounds[:-1][texts.bounds[:-1] < len(gone)]
            begins[heads] = gone[heads]
            left = np.concatenate([[0], np.cumsum(~gone)])[texts.bounds]
            rest = texts.data[~gone].tobytes()
            stay = pa.array([rest[a:b] for a, b in zip(left[:-1], left[1:], strict=True)], pa.binary())
            columns = [batch.column("doc_id"), pa.array(np.diff(texts.bounds)), pa.array(texts.count(gone)), pa.array(texts.count(begins)), stay]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = keyed.join(ranges, "row_hash", "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once all long repeated passages are gone."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
