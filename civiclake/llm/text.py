"""Vectorised text work on the UTF-8 bytes of Arrow string columns.

Python tasks that read whole texts do it here: a batch of rows is one byte
array with row bounds, and words, lines and windows are index arrays into it.
No function loops over words in Python, and memory is bounded by the block
size (or by one row, where a single text is larger than a block).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 4 << 20

# Bytes of [^\x20\x09-\x0D]: everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Bytes of lower-cased [^\x00-\x2F\x3A-\x60\x7B-\x7F]: digits, letters, and all beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_LONG_SPAN = 256


class Texts:
    """The rows of one string column: their bytes end to end, and where each row begins and ends."""

    def __init__(self, column: pa.Array):
        column = column.fill_null("") if column.null_count else column
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        _, offsets, data = column.buffers()
        if offsets is None or not len(column):
            bounds = np.zeros(len(column) + 1, np.int64)
        else:
            bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[bounds[0] : bounds[-1]]
        self.bounds = bounds.astype(np.int64) - int(bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Texts:
        """The same rows with A-Z in lower case."""
        other = object.__new__(Texts)
        other.data, other.bounds = LOWER[self.data], self.bounds
        return other

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Per row, how many of its bytes are marked."""
        total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def words(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of bytes in ``kind``; none crosses a row."""
        inside = kind[self.data]
        size = len(inside)
        after, before = np.zeros(size, bool), np.zeros(size, bool)
        after[1:], before[:-1] = inside[:-1], inside[1:]
        after[self.bounds[:-1][self.bounds[:-1] < size]] = False
        before[self.bounds[1:][self.bounds[1:] > 0] - 1] = False
        return np.flatnonzero(inside & ~after), np.flatnonzero(inside & ~before) + 1

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the newline-separated lines of every row; an empty row has one empty line."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.bounds[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.bounds[1:], breaks]), kind="stable")
        return starts, ends

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans, equal for equal bytes wherever they stand."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        loads = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        size = ends - starts
        value = scramble((loads[starts] & _MASKS[np.minimum(size, 8)]) + size.astype(np.uint64) * _ODD2)
        rest, done = np.flatnonzero(size > 8), 8
        while len(rest) and done < _LONG_SPAN:
            chunk = loads[starts[rest] + done] & _MASKS[np.minimum(size[rest] - done, 8)]
            value[rest] = scramble(value[rest] * _ODD2 + chunk)
            done += 8
            rest = rest[size[rest] > done]
        for i in rest:
            digest = hashlib.blake2b(self.data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
            value[i] = np.frombuffer(digest, np.uint64)[0]
        return value


def scramble(value: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64."""
    value = (value ^ (value >> np.uint64(32))) * _ODD
    value = (value ^ (value >> np.uint64(29))) * _ODD2
    return value ^ (value >> np.uint64(32))


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values, by the position of the first."""
    count = max(0, len(values) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * _ODD + values[i : i + count]
    return scramble(total)


def row_of(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The row that holds each position; rows are given by ascending bounds."""
    return np.searchsorted(bounds, positions, side="right") - 1


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` holds at most ``limit`` bytes, or one row."""
    for batch in batches:
        bounds = Texts(batch.column(column)).bounds
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + limit, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def add_text_columns(
    frame: DataFrame, column: str, fields: list[T.StructField], compute: Callable[[pa.RecordBatch], list]
) -> DataFrame:
    """Appends columns that ``compute`` derives from blocks of rows; a column of the same name is replaced.

    Names are compared without case, as Spark resolves them.
    """
    new = {field.name.lower() for field in fields}
    kept = [field for field in frame.schema.fields if field.name.lower() not in new]
    names = [field.name for field in kept]
    schema = T.StructType([*kept, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, column):
            values = [batch.column(name) for name in names] + [pa.array(value) for value in compute(batch)]
            yield pa.RecordBatch.from_arrays(values, names=schema.names)

    return frame.mapInArrow(run, schema)


def text_key(column: str = "text") -> Column:
    """128 bits that stand for a text: equal for equal texts, NULL like the empty text."""
    text = F.coalesce(F.col(column), F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(7), text).alias("b"))
