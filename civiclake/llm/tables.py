"""Small helpers for joins between what a job has gathered and what it reads."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from civiclake.session import shared_root

# Rows up to which a gathered table of narrow rows (under 100 bytes each) is sent to every task.
BROADCAST_ROWS = 1 << 17
# Rows that a partition of a stored table holds at least, if there are as many.
PARTITION_ROWS = 1 << 15
# Bits of a membership filter: 8 MB, whatever the number of members.
FILTER_BITS = 26


def _stored(frame: DataFrame) -> tuple[DataFrame, int]:
    """The frame in the shared checkpoint folder, in partitions that are worth a task each, and its rows."""
    shared_root(frame.sparkSession)
    seen = Observation()
    stored = frame.observe(seen, F.count(F.lit(1)).alias("rows")).checkpoint()
    rows = seen.get["rows"]
    return stored.coalesce(1 + rows // PARTITION_ROWS), rows


def kept(frame: DataFrame) -> DataFrame:
    """The frame, computed once and stored in the shared checkpoint folder."""
    return _stored(frame)[0]


def kept_for_join(frame: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """The same, marked for broadcast if it has at most ``limit`` rows; a larger one is joined by shuffle."""
    stored, rows = _stored(frame)
    return F.broadcast(stored) if rows <= limit else stored


def membership_filter(frame: DataFrame, hashed: Column) -> np.ndarray:
    """A bit per possible value of the low hash bits, set for those that occur.

    Its size is fixed, so tasks can hold it for any number of members. It only
    spares later joins most of the rows that cannot match.
    """
    position = (hashed.bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1).alias("position")
    rows = (
        frame.select(position)
        .groupBy(F.bitmap_bucket_number("position").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bits"))
        .collect()
    )
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in rows:
        part = np.frombuffer(row["bits"], np.uint8)
        begin = (row["bucket"] - 1) * len(part)
        bits[begin : begin + len(part)] = part
    return bits


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be a member; members always are."""
    low = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1
