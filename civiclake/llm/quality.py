"""Quality rules as a ledger: measure once, store failure bits, decide later.

Every document is measured in one pass. Each rule turns the measurements into
one bit of ``failures``, so a policy is just a bit mask: applying another
version, or asking what a rule costs, never reads the texts again.
"""

from __future__ import annotations

import functools
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclake.llm.text import NOT_SPACE, Texts, add_text_columns, row_of, scramble, windows

REPEAT_WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

# One bit each, in this order; a rule never changes its place, new ones go to the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols_for_words": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "odd_word_length": "n_words > 0 AND (word_chars > 20 * n_words OR word_chars < 2 * n_words)",
}

POLICIES: dict[str, list[str]] = {
    "v1": ["too_few_words", "repeated_windows"],
    "v2": list(RULES),
}
CURRENT_POLICY = "v2"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the keys found twice or more, and all but the first of each."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    found, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    found[order], later[order] = same[1:] | same[:-1], same[:-1]
    return found, later


def _measure(column: str, batch: pa.RecordBatch) -> list:
    texts = Texts(batch.column(column))
    rows = len(texts)
    starts, ends = texts.words(NOT_SPACE)
    first = np.searchsorted(starts, texts.bounds)
    owner = np.repeat(np.arange(rows), np.diff(first))
    salt = scramble(np.arange(rows, dtype=np.uint64) + np.uint64(1))

    line_start, line_end = texts.lines()
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[has_word], line_end[has_word]
    line_row = row_of(line_start, texts.bounds)
    _, later = _repeats(texts.hashes(line_start, line_end) ^ salt[line_row])

    covered = np.zeros(len(starts) + 1, np.int32)
    at = np.arange(max(0, len(starts) - REPEAT_WINDOW + 1))
    at = at[at + REPEAT_WINDOW <= first[1:][owner[at]]]
    found, _ = _repeats(windows(texts.hashes(starts, ends), REPEAT_WINDOW)[at] ^ salt[owner[at]])
    np.add.at(covered, at[found], 1)
    np.add.at(covered, at[found] + REPEAT_WINDOW, -1)
    repeated = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])

    characters = NOT_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)
    return [
        np.diff(first),
        texts.count(characters),
        texts.count(_SYMBOL[texts.data]),
        np.bincount(line_row[later], minlength=rows),
        repeated[first[1:]] - repeated[first[:-1]],
        np.bincount(line_row, minlength=rows),
    ]


def failure_bits() -> Column:
    """All rules on the measurements, one bit each."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return functools.reduce(operator.add, bits).cast("long")


def policy_mask(policy: str) -> int:
    """The bits that a policy looks at."""
    return sum(1 << i for i, name in enumerate(RULES) if name in POLICIES[policy])


def with_ledger(docs: DataFrame, column: str = "text") -> DataFrame:
    """Adds the measurements and ``failures`` to every row, reading each text once and shuffling nothing.

    A NULL text counts as empty, so it fails ``too_few_words``. Repeated rows
    are measured one by one. Input columns named like a measurement or
    ``failures`` are replaced; all others pass through.
    """
    fields = [T.StructField(name, T.LongType()) for name in MEASURES]
    measured = add_text_columns(docs, column, fields, functools.partial(_measure, column))
    return measured.withColumn("failures", failure_bits())


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: rows that fail it, and rows that only it rejects.

    One aggregation over the stored bits; an empty ledger gives zeros.
    """
    mask = policy_mask(policy)
    seen = F.col("failures").bitwiseAND(F.lit(mask))
    bits = {name: 1 << i for i, name in enumerate(RULES) if mask >> i & 1}
    counts = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(seen.bitwiseAND(F.lit(bit)) != 0).alias("failed"),
            F.count_if(seen == bit).alias("failed_alone"),
        )
        for name, bit in bits.items()
    ]
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def reject_low_quality(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents that pass the policy, with their own columns only."""
    judged = with_ledger(docs.select(F.struct("*").alias("row"), "text"))
    return judged.filter(passes(policy)).select("row.*")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    base = F.col("failures").bitwiseAND(F.lit(policy_mask("v1"))) != 0
    return with_ledger(docs).select("doc_id", *MEASURES, "failures", base.alias("base_failed"), passes().alias("kept"))
