"""Column expressions used across the jobs.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from costlake.functions.columns import (
    as_decimal,
    cap_utf8,
    charge_day,
    clean,
    is_number_text,
    month_of,
    ntz_as_utc,
    parse_billing_timestamp,
    parse_decimal,
    seconds_between,
    utc_date,
    utf8_bytes,
    zero_if_null,
)

__all__ = [
    "as_decimal", "cap_utf8", "charge_day", "clean", "is_number_text", "month_of",
    "ntz_as_utc", "parse_billing_timestamp", "parse_decimal", "seconds_between",
    "utc_date", "utf8_bytes", "zero_if_null",
]
