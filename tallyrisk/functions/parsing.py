"""Lenient parsing of text exports into typed values; bad values become null.

Times: ``yyyy-MM-dd HH:mm:ss`` or with ``T``, optional fractional seconds,
optional ``Z`` or ``+hh:mm`` / ``-hh:mm`` offset, or a date alone (midnight),
after trimming. The wall-clock time as written is kept and the offset is
ignored. Anything else is null.

Counters: a plain or scientific decimal whose value is a whole number that
fits BIGINT; anything else (fractions, thousands separators, words,
overflow) is null. Decimals: finite values only (NaN and infinities null).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = "^[\\s\\u00a0]+|[\\s\\u00a0]+$"
# Accepted time text: date, optional (space or T) time with optional fraction, optional zone.
TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:[0-5]\d)(\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})?)?$"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def clean_text(col: Column) -> Column:
    """Trim spaces (including no-break spaces) from both ends."""
    return F.regexp_replace(col, _WS, "")


def utc_time(value: dt.datetime | str | None) -> Column:
    """A TIMESTAMP_NTZ literal that holds ``value`` as written, whatever the session's time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def lenient_timestamp(col: Column) -> Column:
    """Parse one of the accepted time layouts into TIMESTAMP_NTZ, else null."""
    s = clean_text(col)
    ok = s.rlike(TIME_PATTERN)
    date = F.regexp_extract(s, TIME_PATTERN, 1)
    time = F.regexp_extract(s, TIME_PATTERN, 2)
    frac = F.regexp_extract(s, TIME_PATTERN, 3)
    hms = F.when(time == F.lit(""), F.lit("00:00:00")).otherwise(time)
    seconds = F.concat(F.substring(hms, 7, 2), F.when(frac == F.lit(""), F.lit("")).otherwise(F.substring(frac, 1, 7)))
    value = F.try_make_timestamp_ntz(
        years=F.substring(date, 1, 4).cast("int"),
        months=F.substring(date, 6, 2).cast("int"),
        days=F.substring(date, 9, 2).cast("int"),
        hours=F.substring(hms, 1, 2).cast("int"),
        mins=F.substring(hms, 4, 2).cast("int"),
        secs=seconds.cast("decimal(16,6)"),
    )
    return F.when(ok, value)


def lenient_bigint(col: Column) -> Column:
    """A whole-valued plain or scientific decimal within BIGINT, else null."""
    s = clean_text(col)
    d = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("decimal(38,18)"))
    # The cast rounds beyond 18 places, so the digits after the point are also judged as text.
    places = F.length(F.regexp_replace(F.regexp_extract(s, r"\.(\d*)", 1), "0+$", ""))
    exponent = F.coalesce(F.regexp_extract(s, r"[eE]([+-]?\d+)$", 1).try_cast("int"), F.lit(0))
    zeros = F.length(F.regexp_extract(s, r"(0*)(?:\.0*)?[eE]", 1))
    whole = (d == F.floor(d)) & (places <= F.greatest(exponent, F.lit(0))) & (
        (zeros >= -exponent) | s.rlike(r"^[+-]?[0.]+[eE]"))
    return F.when(whole, d).try_cast("long")


def lenient_double(col: Column) -> Column:
    """A finite decimal number, else null (NaN and infinities included)."""
    s = clean_text(col)
    d = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
