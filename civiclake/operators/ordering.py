"""Orderings of registry tables by their id.

A stored table does not keep row order, so these matter for what a reader
sees and, for the strict variant, for failing on malformed ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Integer text: optional minus and digits, nothing around them.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def integer_id_or_fail(col: str):
    """The id read as a long; a non-NULL id that is not integer text fails."""
    c = F.col(col)
    as_long = F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))
    failure = F.raise_error(F.concat(F.lit(f"{col} is not integer text: "), c))
    return F.when(c.isNotNull() & as_long.isNull(), failure).otherwise(as_long)


def sort_numeric_strict(df: DataFrame, col: str) -> DataFrame:
    """Orders text ids by value; a non-integer id is an error."""
    return df.orderBy(integer_id_or_fail(col))


def sort_numeric_lenient(df: DataFrame, col: str) -> DataFrame:
    """Orders text ids by value; non-integer ids first, as NULL."""
    return df.orderBy(F.when(F.col(col).rlike(INTEGER_PATTERN), F.col(col).try_cast("long")).asc_nulls_first())


def sort_text(df: DataFrame, col: str) -> DataFrame:
    """Orders ids as text."""
    return df.orderBy(F.col(col))


def check_integer_ids(df: DataFrame, col: str) -> DataFrame:
    """Passes rows through unsorted, failing the job on a non-integer id."""
    c = F.col(col)
    checked = F.when(integer_id_or_fail(col).isNotNull() | c.isNull(), c)
    return df.select(*[checked.alias(col) if n == col else F.col(n) for n in df.columns])


def in_ranges(df: DataFrame, *columns: str) -> DataFrame:
    """Moves rows so that each task holds one range of ``columns``, such as a span of reading times.

    A reduction whose keys include these columns then needs no shuffle of its own,
    and its result can be written by day where it lies. The rows are read twice, so
    this suits rows that are cheap to read.
    """
    return df.repartitionByRange(*columns)


def days_together(df: DataFrame, wanted: bool = True, day: str = "data_particao") -> DataFrame:
    """Moves the rows of a day into one task, if ``wanted``, with the same use as ``in_ranges``; rows are read once."""
    return df.repartition(day) if wanted else df


def days_in_turn(df: DataFrame, day: Column, turn: str) -> DataFrame:
    """Moves the rows of a day into one task, dealing the days out in turn, so that no task gets many more than another.

    Adds the task's number as ``turn``. A reduction with it among its keys needs no shuffle of its own.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.coalesce(F.pmod(F.unix_date(day), F.lit(tasks)), F.lit(0))
    return df.withColumn(turn, number).repartitionById(tasks, F.col(turn))
