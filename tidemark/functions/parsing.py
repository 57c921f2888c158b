"""Lenient, exact parsers for raw text fields, as Spark column expressions.

They never raise: anything outside the accepted grammar becomes null, so a
bad value is caught by a validation rule instead of failing the job. Both are
built from JVM-side built-ins (regular expressions, ``try_make_timestamp``,
``try_cast``) so they stay inside whole-stage code generation.

Timestamp parsing evaluates its pattern once per value: one projection spells a
matching value out in full (see :func:`spelled_timestamp`), and a second casts that
text. Both stay short, because the JVM never compiles a generated method beyond 8,000
bytes of bytecode and interprets it for every row instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-M[M]-d[d], then optionally 'T' or one space and H[H]:m[m], then optionally
# :s[s] with a fraction of up to six digits, then optionally 'Z' or +HH:mm / -HH:mm.
# Surrounding white space is ignored.
TIMESTAMP_PATTERN = (
    r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?\s*$"
)
# All of its groups in a fixed order; ';' (which no group can contain) ends time and zone, as
# the pattern leaves a line terminator at the end of the text in place.
_SPELLED = "$1-$2-$3T$4:$5:$6$7;$8;"

# An optional sign and decimal digits, surrounded by optional white space.
INTEGER_PATTERN = r"^\s*([+-]?\d+)\s*$"

MICROS_PER_DAY = 86_400_000_000


def spelled_timestamp(text: Column) -> Column:
    """``text`` as ``yyyy-M-dTH:m:s[.f];[zone];`` with absent times as 0, or null when it
    does not match.

    The common exact shape ``yyyy-MM-ddTHH:mm:ss`` is recognised without a
    regular expression, by its digits and separators at their places, and stays
    as it is; any other text takes one regex match.
    """
    canonical = F.translate(text, "123456789", "000000000") == "0000-00-00T00:00:00"
    rewritten = F.regexp_replace(text, TIMESTAMP_PATTERN, _SPELLED)
    filled = F.replace(F.replace(rewritten, F.lit("T::;"), F.lit("T0:0:0;")), F.lit(":;"), F.lit(":0;"))
    # Text that does not match comes back unchanged; a match always changes it.
    return F.when(canonical, text).when(rewritten != text, filled)


def timestamp_from_spelled(spelled: Column) -> Column:
    """Build a UTC instant from :func:`spelled_timestamp`, or null if impossible."""
    local = _utc_instant(F.substring_index(spelled, ";", 1))
    zone = F.substring_index(F.substring_index(spelled, ";", 2), ";", -1)
    # An offset that no clock can have leaves its time, and so the instant, null.
    offset = F.unix_micros(_utc_instant(F.concat(F.lit("1970-01-01T"), F.substring(zone, 2, 5), F.lit(":0"))))
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    return F.timestamp_micros(F.unix_micros(local) - F.when(F.length(zone) == 6, offset * sign).otherwise(F.lit(0)))


def _utc_instant(clock: Column) -> Column:
    return F.concat(clock, F.lit("Z")).try_cast("timestamp")


def parse_timestamp(text: Column) -> Column:
    """Parse text into a UTC instant (TimestampType), or null.

    The value does not depend on the session time zone: a string without an
    offset is read as UTC, and an offset converts to UTC. Impossible dates and
    times (February 30, month 13, hour 25, second 60) give null. For several
    columns of one DataFrame, spell them out in a projection of their own, so
    that the pattern is matched once per value.
    """
    return timestamp_from_spelled(spelled_timestamp(text))


def parse_bigint(text: Column) -> Column:
    """Parse signed decimal digits into a 64-bit integer, or null.

    Decimals, exponents, NaN, words, empty text and values outside the 64-bit
    range give null.
    """
    # Plain digits that cannot overflow need no regular expression.
    plain = F.length(text).between(1, 18) & (F.translate(text, "0123456789", "") == "")
    digits = F.regexp_extract(text, INTEGER_PATTERN, 1)
    return F.when(plain, text.cast("bigint")).when(digits != "", digits.try_cast("bigint"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (both dates), negative if reversed."""
    return F.datediff(later, earlier).cast("int")
