"""Data-quality checks over curated tables.

Checks return DataFrames, never collected rows: the offending values for
``check_unique`` and ``check_not_null``, and one count row per check for
``run_checks``. Uniqueness is a grouped count with a map-side partial step,
so a value repeated in a third of the table is counted inside each task
before the shuffle. A table's not-null counts ride along with its first
uniqueness check, so the table is computed once per uniqueness check.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One declared test: ``kind`` is ``unique`` or ``not_null``."""

    table: str
    column: str
    kind: str
    severity: str = "error"

    @property
    def name(self) -> str:
        return f"{self.column}_{self.kind}"


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts (``n``)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def duplicate_keys(df: DataFrame, col: str) -> DataFrame:
    """Alias of ``check_unique`` for key columns: keys held by 2+ rows, with ``n``."""
    return check_unique(df, col)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def _stacked(counts: DataFrame, table: str, checks: list[Check], cols: list[str]) -> DataFrame:
    """One row per check from a one-row frame holding each check's count."""
    stack = ", ".join(f"'{c.name}', '{c.severity}', {col}" for c, col in zip(checks, cols))
    return counts.selectExpr(f"stack({len(checks)}, {stack}) AS (check_name, severity, failures)").select(
        F.lit(table).alias("table_name"), "check_name", "severity", "failures"
    )


def _table_checks(table: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """All checks of one table, computing the table once per uniqueness check.

    The first uniqueness check groups by its column and counts, per value,
    the rows and the NULLs of every not-null column; a second, global
    aggregation over those groups gives every count. Each further uniqueness
    check is its own grouped count. All groupings have a map-side partial step.
    """
    unique = [c for c in checks if c.kind == "unique"]
    not_null = [c for c in checks if c.kind == "not_null"]
    nulls = [F.count_if(F.col(c.column).isNull()).alias(f"_null{i}") for i, c in enumerate(not_null)]
    if not unique:
        return _stacked(df.agg(*nulls), table, not_null, [f"_null{i}" for i in range(len(not_null))])
    first, *others = unique
    grouped = df.groupBy(first.column).agg(F.count(F.lit(1)).alias("_rows"), *nulls)
    counts = grouped.agg(
        F.count_if(F.col(first.column).isNotNull() & (F.col("_rows") > 1)).alias("_dup"),
        *[F.coalesce(F.sum(f"_null{i}"), F.lit(0)).alias(f"_null{i}") for i in range(len(not_null))],
    )
    out = _stacked(counts, table, [first, *not_null], ["_dup", *[f"_null{i}" for i in range(len(not_null))]])
    for c in others:
        failing = check_unique(df, c.column).agg(F.count(F.lit(1)).alias("_dup"))
        out = out.unionByName(_stacked(failing, table, [c], ["_dup"]))
    return out


def run_checks(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """One row per check: table_name, check_name, severity, failures.

    ``failures`` is the number of distinct non-NULL values held by more than
    one row for a uniqueness check, and the number of NULL rows for a
    not-null check; a passing check reports 0.
    """
    checks = list(checks)
    parts = [
        _table_checks(table, tables[table], [c for c in checks if c.table == table])
        for table in dict.fromkeys(c.table for c in checks)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
