"""Small column builders used everywhere.

They keep the semantics of the original pandas job in one place:
0/1 flags where a missing value counts as false, NumPy-style rounding
(half to even on the scaled double), and Python's notion of white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's white space (``\s``, str.strip): the Unicode White_Space set plus
# U+001C..U+001F. Spelled out as a plain class: Java's (?U)\s would miss
# U+001C..U+001F and is several times slower.
WS_CLASS = (r"[\t-\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
WS_RUN = WS_CLASS + "+"
# The same characters other than the space itself, for one-pass translate().
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
            + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (NULL counts as false)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL so that comparisons and means skip it."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def rnd(c: str | Column, digits: int) -> Column:
    """Round half to even on the scaled double, as NumPy's ``round`` does."""
    scale = 10.0 ** digits
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def mean_round(total: Column, count: Column, digits: int) -> Column:
    """``rnd(total / count, digits)`` computed as ``rint(total * 10^d / count)``.

    Scaling the exact integer (or half-integer) sum before the single
    division keeps the result independent of how Spark splits the sum,
    so rounding ties land the same way on every partitioning.
    """
    scale = 10.0 ** digits
    return F.when(count > 0, F.rint(total.cast("double") * F.lit(scale) / count) / F.lit(scale))


def mean_hundredths(total_hundredths: Column, count: Column, digits: int = 3) -> Column:
    """Mean of 2-decimal values given the exact sum of their hundredths, rounded."""
    scale = 10.0 ** (digits - 2)
    return F.when(count > 0, F.rint(total_hundredths.cast("double") * F.lit(scale) / count)
                  / F.lit(10.0 ** digits))


def hundredths(c: str | Column) -> Column:
    """A 2-decimal double as an exact integer count of hundredths."""
    return F.rint(col(c) * F.lit(100.0)).cast("long")


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip``).

    A trim looks only at the ends of a string, a regular expression at every character.
    """
    return F.trim(col(c), F.lit(" " + WS_CHARS))


def normalize_text(c: str | Column) -> Column:
    """NULL to '', lower-case, collapse white-space runs to one space, trim."""
    lowered = F.lower(F.coalesce(col(c), F.lit("")))
    spaced = F.translate(lowered, WS_CHARS, " " * len(WS_CHARS))
    return F.trim(F.regexp_replace(spaced, " {2,}", " "))


def export_string(c: str | Column) -> Column:
    """The exported form of a string: stripped; NULL and 'nan' become ''."""
    c = col(c)
    s = strip_ws(c)
    return F.when(c.isNull() | (s == F.lit("nan")), F.lit("")).otherwise(s)


# Wall-clock timestamps (TIMESTAMP_NTZ) carry no zone. Spark's
# timestamp_diff and date_format cast them through the session time zone,
# which shifts values around DST changes; these helpers use only the
# zone-free date and time-of-day parts.
US_PER_DAY = 86_400_000_000
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp."""
    c = col(c)
    return (F.unix_date(F.to_date(c)).cast("long") * F.lit(US_PER_DAY)
            + F.hour(c).cast("long") * F.lit(3_600_000_000)
            + F.minute(c).cast("long") * F.lit(60_000_000)
            + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long"))


def micros_between(a: str | Column, b: str | Column) -> Column:
    """b - a in microseconds, exact and independent of the session time zone."""
    return epoch_micros(b) - epoch_micros(a)


def from_epoch_micros(us: Column) -> Column:
    """Wall-clock timestamp ``us`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", us, F.to_timestamp_ntz(F.lit(EPOCH_NTZ)))


def as_instant(c: str | Column) -> Column:
    """Read a wall-clock timestamp as a UTC instant (for watermarks and windows)."""
    return F.timestamp_micros(epoch_micros(c))


def instant_to_wall(c: str | Column) -> Column:
    return from_epoch_micros(F.unix_micros(col(c)))


def day_name(day_of_week: Column) -> Column:
    """Full English day name of a Monday=0 weekday number."""
    return F.when(day_of_week.isNotNull(),
                  F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), day_of_week + 1))


def month_name(month: Column) -> Column:
    return F.when(month.isNotNull(),
                  F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month))
