"""Time parsing for feed text.

Feed times are text.  The jobs accept exactly one form, whole seconds in UTC
with a literal ``Z`` (``yyyy-MM-ddTHH:mm:ssZ``); anything else (offsets,
fractional seconds, a space for ``T``, impossible dates) reads as NULL and
the row is kept.  Validation is looser and follows RFC 3339.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted form: four-digit year, literal T and Z, whole seconds.
STRICT_UTC_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"

# RFC 3339 date-time: fractional seconds and numeric offsets allowed, T or t.
RFC3339_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)\z")

# The strict form in DuckDB SQL, for reference answers written as SQL; ``{c}``
# is the text expression.
STRICT_UTC_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
    "THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END")

# Full date, yyyy-MM-dd.
DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_utc(text: Column | str) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of text in the exact strict form, else NULL."""
    t = _col(text)
    return F.when(t.rlike(STRICT_UTC_PATTERN), F.substring(t, 1, 19).try_cast("timestamp_ntz"))


def minutes_between(start: Column, end: Column) -> Column:
    """Signed whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end)


def is_rfc3339(text: Column | str) -> Column:
    """True when the text is an RFC 3339 date-time with a valid calendar date and clock."""
    t = _col(text)
    date_ok = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd").isNotNull()
    hh = F.substring(t, 12, 2).cast("int")
    mi = F.substring(t, 15, 2).cast("int")
    ss = F.substring(t, 18, 2).cast("int")
    clock_ok = (hh <= 23) & (mi <= 59) & (ss <= 60)
    return F.coalesce(t.rlike(RFC3339_PATTERN) & date_ok & clock_ok, F.lit(False))


def is_full_date(text: Column | str) -> Column:
    """True when the text is a valid ``yyyy-MM-dd`` calendar date."""
    t = _col(text)
    ok = t.rlike(DATE_PATTERN) & F.try_to_date(t, "yyyy-MM-dd").isNotNull()
    return F.coalesce(ok, F.lit(False))


def strict_utc_instant(text: Column | str) -> Column:
    """The strict-form text as an instant (``timestamp``), independent of the session zone."""
    t = _col(text)
    return F.when(t.rlike(STRICT_UTC_PATTERN), t.try_cast("timestamp"))


def whole_minutes_between_instants(start: Column, end: Column) -> Column:
    """Signed whole minutes between two instants, truncated toward zero (``bigint``)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    # Casting a fraction to bigint truncates toward zero.
    return (micros / F.lit(60_000_000)).cast("bigint")
