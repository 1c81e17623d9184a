"""Reductions: whole-row de-duplication, per-key minimums, newest version.

All three are hash or sort aggregations with a map-side partial step, so a
hot key (one station or incident holding a large share of the rows) is
combined inside each input task before the shuffle instead of landing in a
single task as a window partition would.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Removes rows equal in every column (after typing, so 1.5 and 1.50 merge)."""
    return df.distinct()


def collapse_min(df: DataFrame, keys: Sequence[str | Column], measures: Iterable[str]) -> DataFrame:
    """One row per key; each measure takes its own minimum, ignoring NULL.

    A NaN anywhere in the group makes that measure NaN; a group with only
    NULLs gives NULL. Different measures may come from different input rows.
    """
    # NaN takes part as the least number, so that one value per measure is held and moved. Measures are never infinite.
    least, nan = F.lit(float("-inf")), F.lit(float("nan"))
    lowest = {m: F.min(F.when(F.isnan(m), least).otherwise(F.col(m))) for m in measures}
    aggs = [F.when(low == least, nan).otherwise(low).alias(m) for m, low in lowest.items()]
    return df.groupBy(*keys).agg(*aggs)


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: str,
    columns: Sequence[str] | None = None,
    rank_col: str | None = None,
) -> DataFrame:
    """Keeps, per ``key``, a row with the greatest ``order_by`` value.

    ``key`` is one column or several. ``order_by`` is compared as given
    (text stays text). Ties on it are broken by the remaining columns, so the
    winner is the same under any partitioning and exact repeats count once.
    Implemented as ``max`` over a struct whose first field is ``order_by``:
    an aggregation with a partial step, not a window sort of each key's
    whole history. ``rank_col`` adds the kept row's rank within its key,
    which is always 1, for tables that store it.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in (columns or df.columns) if c not in (*keys, order_by)]
    best = F.max(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("_best")
    out = df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order_by, *rest]])
    return out.withColumn(rank_col, F.lit(1).cast("long")) if rank_col else out


def collapse_min_of_latest(df: DataFrame, keys: Sequence[str], latest: str, measures: Iterable[str]) -> DataFrame:
    """Per key, each measure's minimum over only the rows with the greatest ``latest``.

    Same NULL and NaN rules as ``collapse_min``. One aggregation: for each
    measure the maximum of ``(latest, measure is not NULL, -measure)`` picks
    the newest rows first, then a non-NULL value, then the smallest value
    (NaN, the greatest double, wins when present). The result carries
    ``latest`` as well.
    """
    measures = list(measures)
    aggs = [
        F.max(F.struct(F.col(latest).alias("t"), F.col(m).isNotNull().alias("known"), (-F.col(m)).alias("neg"))).alias(
            f"_{i}"
        )
        for i, m in enumerate(measures)
    ]
    reduced = df.groupBy(*keys).agg(F.max(latest).alias(latest), *aggs)
    return reduced.select(*keys, latest, *[(-F.col(f"_{i}.neg")).alias(m) for i, m in enumerate(measures)])
