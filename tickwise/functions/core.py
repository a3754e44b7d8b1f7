"""Time and number helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
# Epoch seconds of the years 1 to 9999, the range of Spark's timestamps.
FIRST_SECOND, END_SECOND = -62_135_596_800.0, 253_402_300_800.0
# Forms that a cast takes for numbers although they only mark a literal's type or base.
TYPED_LITERAL = r"(?i)[0-9.][df]\s*$|^\s*[+-]?0x"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a present, finite double; false for NULL, NaN and +/-Infinity."""
    c = as_column(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))


def finite_or_null(c: str | Column) -> Column:
    c = as_column(c)
    return F.when(is_finite(c), c)


def text_to_double(c: str | Column) -> Column:
    """Number text to double; text that is not a number gives NULL, never an error.
    'NaN' and 'Infinity' give the non-finite doubles; typed literals such as '12d',
    '1.5f' and '0x1p3' are not numbers."""
    c = as_column(c)
    return F.when(~c.cast("string").rlike(TYPED_LITERAL), c.try_cast("double"))


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 UTC as a double, keeping microseconds."""
    return F.unix_micros(as_column(ts)) / F.lit(float(MICROS_PER_SECOND))


def usable_epoch(seconds: str | Column) -> Column:
    """True for finite epoch seconds in the years 1 to 9999."""
    s = as_column(seconds)
    return is_finite(s) & (s >= F.lit(FIRST_SECOND)) & (s < F.lit(END_SECOND))


def ts_from_epoch(seconds: str | Column) -> Column:
    """Epoch seconds (double) to a timestamp, rounded to the microsecond.
    NULL, NaN, infinite and out-of-range input give NULL (never an error)."""
    s = as_column(seconds)
    ok = usable_epoch(s)
    micros = F.round(F.when(ok, s) * F.lit(float(MICROS_PER_SECOND))).cast("long")
    return F.when(ok, F.timestamp_micros(micros))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(as_column(ts)) / F.lit(MICROS_PER_SECOND * SECONDS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def _two_digits(v: Column) -> Column:
    return F.lpad(v.cast("string"), 2, "0")


def _readable_from_whole_seconds(secs: Column) -> Column:
    days = F.floor(secs / F.lit(SECONDS_PER_DAY))
    of_day = secs - days * F.lit(SECONDS_PER_DAY)
    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"), F.lit(" "),
        _two_digits(F.floor(of_day / 3600)), F.lit(":"),
        _two_digits(F.floor((of_day % 3600) / 60)), F.lit(":"),
        _two_digits(of_day % 60),
    )


def utc_readable(ts: str | Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, the fraction cut off."""
    micros = F.unix_micros(as_column(ts))
    return _readable_from_whole_seconds(F.floor(micros / F.lit(MICROS_PER_SECOND)))


def utc_readable_from_epoch(seconds: str | Column) -> Column:
    """Epoch seconds as 'yyyy-MM-dd HH:mm:ss' in UTC, the fraction cut off
    (never rounded up).  NULL, non-finite or out-of-range input gives NULL."""
    s = as_column(seconds)
    ok = usable_epoch(s)
    return F.when(ok, _readable_from_whole_seconds(F.floor(F.when(ok, s))))
