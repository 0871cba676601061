"""Parsing and printing instants.

Feeds carry ISO-8601 text; a value is only read as an instant when it has a
date, a 'T', a time with an optional fraction and an explicit zone ('Z' or
a +HH:MM / -HH:MM offset). Anything else is NULL rather than a guess in the
session zone, so a bad record never fails a job or lands in a wrong window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date 'T' time, optional fraction, then 'Z' or a +HH:MM / -HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

# A fraction beyond microseconds, which are all that a timestamp holds.
LONG_FRACTION_PATTERN = r"(\.\d{6})\d+"

# A calendar date written as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def iso_instant(text: Column) -> Column:
    """ISO-8601 text with an explicit zone to a UTC timestamp, else NULL."""
    # A seventh digit of the fraction would be the 27th character.
    long = F.substring(text, 27, 1).between("0", "9")
    cut = F.when(long, F.regexp_replace(text, LONG_FRACTION_PATTERN, "$1")).otherwise(text)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), cut.try_cast("timestamp"))


def iso_date(text: Column) -> Column:
    """'YYYY-MM-DD' text to a date, else NULL (also for impossible dates)."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def floor_to(ts: Column, micros: int) -> Column:
    """Floor a timestamp to an epoch-aligned bucket of ``micros`` microseconds."""
    u = F.unix_micros(ts)
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def plus_micros(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))


def utc_iso_text(ts: Column) -> Column:
    """UTC text 'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00'; the fraction only when non-zero.

    This is the form Python's ``datetime.isoformat()`` gives for an aware
    UTC value, which the upstream producers write.
    """
    frac = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def sql_floor(expr: str, micros: int) -> str:
    """Reference SQL: floor a TIMESTAMPTZ to an epoch-aligned bucket, zone-free."""
    return f"(({expr}) - to_microseconds(epoch_us({expr}) % {micros}))"


def sql_plus(expr: str, micros: int) -> str:
    """Reference SQL: add a fixed number of microseconds, zone-free."""
    return f"(({expr}) + to_microseconds({micros}))"


def sql_utc_date(expr: str) -> str:
    """Reference SQL: the UTC calendar date of a TIMESTAMPTZ, zone-free."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({expr}) / {MICROS_PER_DAY}) AS INTEGER))"
