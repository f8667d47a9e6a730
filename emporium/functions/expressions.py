"""Column expressions used across the models.

All of them are built from Spark's own functions, so they stay inside whole-stage code
generation and never call back into Python.  Timestamps in this project have no time
zone (``timestamp_ntz``); every time helper here works on the wall-clock fields and is
therefore independent of the session time zone.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact decimal used for rounded quotients: wide enough for money totals and counts,
# and it leaves 18 fractional digits in a quotient before the final rounding.
_EXACT = T.DecimalType(20, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """A boolean that is false, never NULL, when the predicate is NULL."""
    return F.coalesce(predicate, F.lit(False))


def ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    NULL when the denominator is 0 or NULL.  Both sides are taken as exact decimals, so
    the quotient is not routed through floating point before rounding.
    """
    n = _col(numerator).cast(_EXACT)
    d = _col(denominator).cast(_EXACT)
    return F.when(d != 0, F.round(n / d, scale))


def mean(value: Column | str, scale: int) -> Column:
    """Mean of the non-NULL values as an aggregate, rounded to ``scale`` places."""
    v = _col(value)
    return ratio(F.sum(v), F.count(v), scale)


def ratio_or_zero(numerator: Column | str, denominator: Column | str, scale: int = 6) -> Column:
    """``numerator / denominator`` rounded, or 0 unless the denominator is above 0."""
    d = _col(denominator)
    return F.when(d > 0, ratio(numerator, d, scale)).otherwise(F.lit(0))


def surrogate_key(value: Column | str) -> Column:
    """Lower-case hex MD5 of the value as text."""
    return F.md5(_col(value).cast(T.StringType()))


def packed_id(text: Column | str) -> Column:
    """An id as bytes, for moving it between tasks: 32 lower-case hex digits take 16 bytes, any other text stays whole.

    Different texts give different bytes, so packed ids can be joined and counted; only their order has no meaning.
    ``unpacked_id`` gives the text back.
    """
    t = _col(text)
    other = F.concat(F.lit(bytes(17)), t.cast(T.BinaryType()))
    return F.when(t.rlike(r"^[0-9a-f]{32}\z"), F.unhex(t)).otherwise(other)


def unpacked_id(packed: Column | str) -> Column:
    """The text that ``packed_id`` was given."""
    b = _col(packed)
    return F.when(F.length(b) == 16, F.lower(F.hex(b))).otherwise(F.substring(b, 18, 2**31 - 1).cast(T.StringType()))


def date_key(ts: Column | str) -> Column:
    """The calendar date of ``ts`` as a ``yyyymmdd`` integer."""
    d = F.to_date(_col(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType())


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar-day boundaries crossed from ``start`` to ``end`` (end date minus start date)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast(T.LongType())


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``: 10:59 to 11:01 is 1, reversed -1.

    Computed from the calendar dates and wall-clock hours, which is exact for
    zone-less timestamps and unaffected by daylight-saving changes.
    """
    s, e = _col(start), _col(end)
    return (F.datediff(F.to_date(e), F.to_date(s)).cast(T.LongType()) * 24
            + F.hour(e) - F.hour(s)).cast(T.LongType())


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds from ``start`` to ``end`` as an exact decimal with microseconds.

    Built from calendar dates and wall-clock fields, so zone-less timestamps are never
    shifted by the session time zone (a daylight-saving gap does not lose an hour).
    """
    s, e = _col(start), _col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast(T.DecimalType(20, 6))

    def clock(c: Column) -> Column:
        whole = (F.hour(c) * 3600 + F.minute(c) * 60).cast(T.DecimalType(20, 6))
        return whole + F.date_part(F.lit("SECOND"), c).cast(T.DecimalType(20, 6))

    return (days * 86400 + clock(e) - clock(s)).cast(T.DecimalType(24, 6))


def score_to_int(text: Column | str) -> Column:
    """Read score text as a decimal number and round it half away from zero to an integer.

    '4' and '4.0' give 4, '4.5' gives 5; NULL stays NULL; text that is not a number
    raises under ANSI casting instead of silently becoming NULL.
    """
    return _col(text).cast(T.DecimalType(38, 0)).cast(T.IntegerType())


def pad_zip(prefix: Column | str) -> Column:
    """Zip prefix as five digits, restoring leading zeros lost in export."""
    return F.when(F.length(_col(prefix)) < 5, F.lpad(_col(prefix), 5, "0")).otherwise(_col(prefix))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters that decompose into one base letter plus combining marks, and those bases.

    Built from the Unicode database rather than listed by hand: every code point of the
    Basic Multilingual Plane whose canonical decomposition is a single base character
    followed only by combining marks maps to that base.
    """
    src, dst = [], []
    for cp in range(0xA0, min(0x10000, sys.maxunicode + 1)):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) > 1 and all(unicodedata.category(c).startswith("M") for c in nfd[1:]):
            base = nfd[0]
            if not unicodedata.category(base).startswith("M"):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def normalize_text_key(text: Column | str) -> Column:
    """Matching key for free-typed names such as city names.

    Lower case, accents and other combining marks removed, outer white space trimmed and
    inner runs of white space made one space.  NULL stays NULL.
    """
    src, dst = _accent_table()
    folded = F.translate(F.lower(_col(text)), src, dst)
    no_marks = F.regexp_replace(folded, r"\p{M}+", "")
    trimmed = F.regexp_replace(no_marks, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")


def haversine_km(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str,
                 radius_km: float = 6371.0) -> Column:
    """Great-circle distance between two points on a sphere of the given radius; NULL if a coordinate is."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # ``least`` would take 1 for a NULL.
    return F.when(a.isNotNull(), F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a))))
