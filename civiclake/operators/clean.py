"""Row-preserving cleaning operators: project, type, mask and filter.

Each operator is a ``DataFrame -> DataFrame`` function built from one
``select`` or ``where``, so Catalyst fuses consecutive steps into a single
projection and pushes filters down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions import columns as C


def project_except(df: DataFrame, *cols: str) -> DataFrame:
    """Keeps all columns but the helpers named."""
    return df.drop(*cols)


def filter_ids(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Keeps rows whose id is one of ``values``, compared as exact text."""
    return df.where(F.col(col).isin(list(values)))


def strict(parsed: Column, raw: Column | str, what: str) -> Column:
    """``parsed``, but a non-NULL raw value that does not parse fails the job."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    failure = F.raise_error(F.concat(F.lit(f"cannot convert {what}: "), raw.cast("string")))
    return F.when(raw.isNotNull() & parsed.isNull(), failure).otherwise(parsed)


def calendar_parts(df: DataFrame, col: str, as_text: bool = False, prefix: str = "") -> DataFrame:
    """Adds year, month, day, date and hour of a datetime column.

    Named ``ano``, ``mes``, ``dia``, ``data`` and ``hora`` (after ``prefix``).
    ``as_text`` writes year, month, day and hour as unpadded text, the form
    some delivery partitions use.
    """
    t = F.col(col)
    parts = {"ano": F.year(t), "mes": F.month(t), "dia": F.dayofmonth(t), "hora": F.hour(t)}
    out = df
    for part, value in parts.items():
        out = out.withColumn(prefix + part, value.cast("string") if as_text else value)
    return out.withColumn(prefix + "data", F.to_date(t))


# ------------------------------------------------------------ conformance to a schema

_LENIENT = {
    "string": lambda c: c,
    "double": lambda c: C.parse_decimal(c, allow_nan=False),
    "bigint": lambda c: C.round_half_away(C.parse_decimal(c, allow_nan=False)),
    "date": C.parse_date,
    "timestamp_ntz": C.parse_local_datetime_or_date,
    "timestamp": C.parse_instant,
}


def _conform(df: DataFrame, schema: Mapping[str, str], renames: Mapping[str, str] | None, fail: bool) -> DataFrame:
    renames = renames or {}
    cols = []
    for name, dtype in schema.items():
        source = F.col(renames.get(name, name))
        parsed = _LENIENT[dtype](source)
        cols.append((strict(parsed, source, name) if fail and dtype != "string" else parsed).alias(name))
    return df.select(*cols)


def conform_lenient(df: DataFrame, schema: Mapping[str, str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Selects, renames and types columns; a value that does not convert becomes NULL.

    ``schema`` maps each output column to one of ``string``, ``double``,
    ``bigint`` (rounded half away from zero), ``date``, ``timestamp_ntz``
    (wall clock; a bare date is its midnight) or ``timestamp`` (instant);
    ``renames`` maps an output column to the input column it comes from.
    """
    return _conform(df, schema, renames, fail=False)


def conform_strict(df: DataFrame, schema: Mapping[str, str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """As ``conform_lenient``, but a non-NULL value that does not convert fails the job."""
    return _conform(df, schema, renames, fail=True)
