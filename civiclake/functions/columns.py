"""Column expressions that turn raw feed text into typed values.

Every function here takes and returns a ``Column`` built only from
``pyspark.sql.functions``, so the work stays inside the JVM and inside
whole-stage code generation. Lenient parsers return NULL for text that is
not in the expected shape; Spark's own casts are more forgiving (they accept
``2024`` as a date or ``1.5d`` as a double), so every cast is guarded by a
full-text regular expression first.

Java regular expressions are used with ``\\z`` (end of input) rather than
``$``, because ``$`` also matches just before a final line break.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional minus, digits, optional fraction.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# The same without a minus, or with one before nothing but zeros.
NOT_NEGATIVE_PATTERN = r"^(-(?=[0.]+\z))?[0-9]+(\.[0-9]+)?\z"
# Not-a-number text, in any letter case.
NAN_PATTERN = r"^(?i)nan\z"
# Wall-clock datetime in exactly the form YYYY-MM-DD HH:MM:SS.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Calendar date in exactly the form YYYY-MM-DD.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Valid time of day HH:MM:SS.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Instant text with an offset: date, T, time, then +HH:MM or -HH:MM.
OFFSET_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str, allow_nan: bool = True) -> Column:
    """Plain decimal text as a double; NaN text as NaN when allowed; else NULL.

    ``-0`` gives ``0.0``: adding zero folds the signed zero, so equal values
    look alike whether or not a later step de-duplicates them.
    """
    c = _col(c)
    parsed = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double") + F.lit(0.0))
    if allow_nan:
        parsed = parsed.when(c.rlike(NAN_PATTERN), F.lit(float("nan")))
    return parsed


def parse_not_negative(c: Column | str) -> Column:
    """Like ``parse_decimal``, with negative numbers as NULL; each text is converted once."""
    c = _col(c)
    parsed = F.when(c.rlike(NOT_NEGATIVE_PATTERN), c.try_cast("double") + F.lit(0.0))
    return parsed.when(c.rlike(NAN_PATTERN), F.lit(float("nan")))


def mask_negative(d: Column | str) -> Column:
    """A negative number becomes NULL; zero, NaN and positives stay."""
    d = _col(d)
    return F.when(d < 0, F.lit(None).cast("double")).otherwise(d)


def round_half_away(d: Column | str) -> Column:
    """Double rounded to a whole number, halves away from zero, as a long.

    NaN and values beyond the long range give NULL.
    """
    return F.round(_col(d)).try_cast("long")


def parse_rounded(c: Column | str) -> Column:
    """Plain decimal (or NaN) text rounded half away from zero to a long."""
    return round_half_away(parse_decimal(c))


def strip_id_suffix(c: Column | str) -> Column:
    """Removes one trailing ``.0``: ``12.0`` gives ``12``; ``12.00`` stays."""
    return F.regexp_replace(_col(c), r"\.0\z", "")


def canonical_numeric_id(c: Column | str) -> Column:
    """Id text read as a number, rounded half away from zero, as integer text.

    ``5.0`` and ``005`` give ``5``; text that is not a number gives NULL.
    """
    return round_half_away(parse_decimal(c, allow_nan=False)).cast("string")


def calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Date of year, month and day parts (integers or integer text).

    NULL when a part is missing or they do not form a valid date; unlike
    ``make_date`` under ANSI mode, a bad partition value never fails a job.
    """
    parts = [_col(p).try_cast("int") for p in (year, month, day)]
    return F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def parse_local_datetime(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` as a wall-clock ``timestamp_ntz``; else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATETIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_local_datetime_or_date(c: Column | str) -> Column:
    """Like ``parse_local_datetime``, but a bare valid date gives its midnight."""
    c = _col(c)
    return F.when(c.rlike(DATETIME_PATTERN), c.try_cast("timestamp_ntz")).when(
        c.rlike(DATE_PATTERN), c.try_cast("date").cast("timestamp_ntz")
    )


def parse_date(c: Column | str) -> Column:
    """Text that is exactly a valid ``YYYY-MM-DD`` date; else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_date_prefix(c: Column | str) -> Column:
    """The valid date in the first ten characters of the text; else NULL."""
    return parse_date(F.substring(_col(c), 1, 10))


def parse_time_of_day(c: Column | str) -> Column:
    """The text itself when it is a valid ``HH:MM:SS`` time; else NULL."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c)


def hour_to_time(h: Column | str) -> Column:
    """Hour number as two-digit ``HH:00:00`` text (3 gives ``03:00:00``)."""
    h = _col(h)
    return F.when((h >= 0) & (h <= 23), F.format_string("%02d:00:00", h))


def parse_instant(c: Column | str) -> Column:
    """Text as an instant (``timestamp``), in one of two forms.

    ``YYYY-MM-DD HH:MM:SS`` is UTC; ``YYYY-MM-DDTHH:MM:SS+HH:MM`` (or ``-HH:MM``)
    honours its offset. Any other text gives NULL. The result does not
    depend on the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(DATETIME_PATTERN), F.concat(c, F.lit("Z")).try_cast("timestamp")).when(
        c.rlike(OFFSET_INSTANT_PATTERN), c.try_cast("timestamp")
    )


def wall_clock(ts: Column | str, zone: str) -> Column:
    """Instant as wall-clock ``timestamp_ntz`` in ``zone`` (an IANA name).

    Assumes a UTC session time zone (see ``civiclake.session.use_utc``), under
    which casting an instant to ``timestamp_ntz`` gives its UTC wall clock.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts).cast("timestamp_ntz"))


def concat_key(*parts: Column | str, sep: str = "_") -> Column:
    """Parts joined by ``sep``; NULL when any part is NULL (unlike ``concat_ws``)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p))
    return F.concat(*cols)


@lru_cache(maxsize=1)
def _accent_map() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    Built from the Unicode database rather than written out: each such
    character maps to its base letter, which is exactly what decomposing and
    deleting the combining marks leaves behind.
    """
    src, dst = [], []
    for cp in range(0x00C0, sys.maxunicode + 1):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(x for x in nfd if not unicodedata.category(x).startswith("M"))
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(c: Column | str) -> Column:
    """Canonical decomposition with every combining mark deleted.

    ``Remoção`` gives ``Remocao``; case, spaces and characters that carry no
    mark (``º``, ``ø``, ``ß``) stay. Precomposed letters are mapped to their
    base letter with ``translate``; marks already decomposed in the text are
    removed with ``\\p{M}``.
    """
    src, dst = _accent_map()
    return F.regexp_replace(F.translate(_col(c), src, dst), r"\p{M}", "")
