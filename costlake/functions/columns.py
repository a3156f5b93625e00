"""Scalar column expressions for cost report fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlake.schemas import DECIMAL

# A decimal number: optional sign, digits with an optional point, optional exponent.
# ASCII digits only; the JVM parser would also accept other scripts' digits.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Billing period timestamps as exported: yyyy-MM-ddTHH:mm:ss.SSS and a literal Z.
BILLING_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]\.[0-9]{3}Z\z"

# Characters trimmed from both ends of every field.
TRIM_CHARS = " \t"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Trim spaces and tabs from both ends; an empty result becomes NULL.

    Trimming a set of characters is much slower than trimming spaces, so only text with a tab takes that way.
    """
    text = _col(c).cast("string")
    trimmed = F.when(text.contains("\t"), F.btrim(text, F.lit(TRIM_CHARS))).otherwise(F.btrim(text))
    return F.nullif(trimmed, F.lit(""))


def is_number_text(c: Column | str) -> Column:
    """True when the (already cleaned) text is a decimal number."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_decimal(c: Column | str) -> Column:
    """Cleaned text to decimal(38,12); anything that is not a number becomes NULL."""
    c = _col(c)
    return F.when(is_number_text(c), c.try_cast(DECIMAL))


def parse_billing_timestamp(c: Column | str) -> Column:
    """Cleaned text to a wall-clock timestamp, or NULL when it does not match the export format.

    Built from the fixed-position fields, so the session time zone plays no part.
    """
    c = _col(c)
    parts = [F.substring(c, pos, n).cast("int") for pos, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]
    seconds = F.substring(c, 18, 6).cast("decimal(8,6)")
    return F.when(
        c.rlike(BILLING_TS_PATTERN),
        F.call_function("try_make_timestamp_ntz", *parts, seconds),
    )


def charge_day(c: Column | str) -> Column:
    """The date written in the first 10 characters of a charge period text.

    No time-zone shift: ``2025-01-05T23:00-08:00`` is 5 January.  NULL or blank
    text gives NULL; a prefix that is not a yyyy-MM-dd date raises an error,
    whatever the session's ANSI setting.
    """
    prefix = F.substring(clean(c), 1, 10)
    day = F.try_to_date(prefix, "yyyy-MM-dd")
    invalid = F.raise_error(F.concat(F.lit("charge period does not start with a yyyy-MM-dd date: "), prefix))
    return F.when(prefix.isNotNull() & day.isNull(), invalid).otherwise(day)


def utf8_bytes(c: Column | str) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_col(c))


def cap_utf8(c: Column | str, max_bytes: int) -> Column:
    """Longest prefix of whole characters whose UTF-8 encoding fits in ``max_bytes``.

    Cuts the encoded bytes and backs off at most three bytes to the previous
    character boundary; strings that already fit are returned untouched.
    """
    c = _col(c)
    encoded = F.encode(c, "UTF-8")
    candidates = []
    for back in range(4):
        prefix = F.substring(encoded, 1, max_bytes - back).cast("string")
        candidates.append(F.when(F.is_valid_utf8(prefix), prefix))
    return F.when(utf8_bytes(c) <= max_bytes, c).otherwise(F.coalesce(*candidates))


def as_decimal(value: int | str = 0) -> Column:
    """A decimal(38,12) literal."""
    return F.lit(value).cast(DECIMAL)


def zero_if_null(c: Column | str) -> Column:
    """NULL measure as zero, keeping the decimal(38,12) type."""
    return F.coalesce(_col(c), as_decimal(0))


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of an instant, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def ntz_as_utc(ts: Column | str) -> Column:
    """Read a wall-clock timestamp as a UTC instant, independent of the session time zone."""
    ts = _col(ts)
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        F.date_part(F.lit("SECOND"), ts), F.lit("UTC"),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, as a double, for two instants."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def month_of(day: Column | str) -> Column:
    """First day of the month of a date; NULL stays NULL."""
    return F.trunc(_col(day), "month")
