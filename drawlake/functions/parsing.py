"""Parsers of the raw record texts, written as native column expressions.

The landed texts are dirty (see the README): tabs and no-break spaces as
separators, full-width digits, offsets, impossible days, ``NaN``.  Each parser
returns NULL for a value it cannot read, never fails the job, and keeps the
work inside whole-stage code generation (no Python UDF).
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _regex_class(chars: list[str]) -> str:
    """A Java regular-expression character class matching exactly ``chars``."""
    points = sorted(ord(c) for c in chars)
    ranges: list[tuple[int, int]] = []
    for p in points:
        if ranges and p == ranges[-1][1] + 1:
            ranges[-1] = (ranges[-1][0], p)
        else:
            ranges.append((p, p))
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:x}}}" if lo == hi else f"\\x{{{lo:x}}}-\\x{{{hi:x}}}")
    return "[" + "".join(parts) + "]"


# White space as Python's str.split() understands it (tab, no-break space,
# the Unicode spaces, line and paragraph separators), derived from the
# character database rather than listed by hand.
WHITESPACE = _regex_class([chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()])

# Every non-ASCII Unicode decimal digit (full-width, Arabic-Indic, ...) and the
# ASCII digit of the same value, for ``translate``.
_DIGITS = [chr(c) for c in range(128, sys.maxunicode + 1) if unicodedata.decimal(chr(c), None) is not None]
UNICODE_DIGITS_FROM = "".join(_DIGITS)
UNICODE_DIGITS_TO = "".join(str(unicodedata.decimal(c)) for c in _DIGITS)


def strip_whitespace(col: Column) -> Column:
    """Remove outer white space (Spark's ``trim`` only removes the space character)."""
    return F.regexp_replace(col, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def parse_numbers(col: Column, count: int = 6) -> Column:
    """The ``count`` whitespace-separated integers of a text, or NULL.

    A token is an optional sign and decimal digits (any script) whose value
    fits a signed 32-bit integer.  One bad token, or a different token count,
    gives NULL.  Values are not range-checked.
    """
    text = F.translate(strip_whitespace(col), UNICODE_DIGITS_FROM, UNICODE_DIGITS_TO)
    token = "[+-]?[0-9]+"
    shape = f"^{token}(?:{WHITESPACE}+{token}){{{count - 1}}}$"
    # A token beyond 32 bits becomes a NULL element, which rejects the text.
    values = F.split(text, f"{WHITESPACE}+").try_cast("array<int>")
    return F.when(text.rlike(shape) & (F.size(F.array_compact(values)) == count), values)


# An ISO-8601 date or date-time: date alone, or date, 'T' or one space, hh:mm,
# optional :ss and fraction, optional 'Z' or +hh:mm / -hh:mm, and nothing after it
# (\z, unlike $, does not pass over a closing line break).
ISO_DATETIME = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-5][0-9])(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def parse_utc_timestamp(col: Column) -> Column:
    """An ISO-8601 text as a zone-less timestamp holding UTC, or NULL.

    A time with an offset is converted to UTC; one without is taken as UTC.
    The result does not depend on the session time zone: one regular
    expression validates the text, the fixed-position fields are cut out by
    position, and the offset is subtracted as an interval.
    """
    matched = col.rlike(ISO_DATETIME)
    has_time = F.length(col) > 10
    # After 'yyyy-MM-ddThh:mm' comes an optional ':ss', '.fraction' and offset.
    rest = F.substring(col, 17, 64)
    has_seconds = rest.startswith(":")
    after_seconds = F.when(has_seconds, F.substring(rest, 4, 64)).otherwise(rest)
    fraction = F.regexp_extract(after_seconds, r"^\.([0-9]+)", 1)
    offset = F.regexp_extract(after_seconds, r"(Z|[+-][0-9]{2}:[0-9]{2})$", 1)

    def number(start: int, length: int) -> Column:
        return F.substring(col, start, length).try_cast("int")

    hour = F.when(has_time, number(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, number(15, 2)).otherwise(F.lit(0))
    second = F.when(has_seconds, F.substring(rest, 2, 2)).otherwise(F.lit("00"))
    micros = F.substring(F.rpad(fraction, 6, "0"), 1, 6)
    seconds = F.concat(second, F.lit("."), micros).try_cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(number(1, 4), number(6, 2), number(9, 2), hour, minute, seconds)
    signed = offset.rlike("^[+-]")
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    off_h = F.when(signed, F.substring(offset, 2, 2).try_cast("int")).otherwise(F.lit(0))
    off_m = F.when(signed, F.substring(offset, 5, 2).try_cast("int")).otherwise(F.lit(0))
    offset_ok = (off_h <= 23) & (off_m <= 59)
    utc = local - F.make_dt_interval(F.lit(0), sign * off_h, sign * off_m, F.lit(0))
    return F.when(matched & offset_ok, utc)


DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def parse_decimal(col: Column) -> Column:
    """A decimal text (outer white space removed) as a double; NULL for NaN, infinities and junk."""
    text = strip_whitespace(col)
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def year_month(ts: Column) -> Column:
    """The yyyy-MM month label of a zone-less UTC timestamp."""
    # Formatting functions would pass through the session time zone; the text does not.
    return F.substring(ts.cast("string"), 1, 7)


def utc_time(ts: Column) -> Column:
    """An instant as a zone-less timestamp holding UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(86_400_000_000))
    seconds = ((micros - days * F.lit(86_400_000_000)) / F.lit(1_000_000)).cast("decimal(18,6)")
    start = F.make_timestamp_ntz(*[F.lit(x) for x in (1970, 1, 1, 0, 0, 0)])
    return start + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), seconds)
