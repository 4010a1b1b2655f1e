"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# The six DOUBLE columns of a price candle, in table order.
PRICE_COLUMNS = ["open_usd", "high_usd", "low_usd", "close_usd", "volume_usd", "market_cap_usd"]

# Freshness limits of the raw tables, in seconds: warn after 25 h, error after 49 h.
WARN_AFTER_SECONDS = 25 * 3600
ERROR_AFTER_SECONDS = 49 * 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a string or a naive datetime, with no time-zone shift."""
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; a raw CSV load holds NaN where a value is missing."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round half away from zero (Spark's ``round``, not banker's ``bround``)."""
    return F.round(_col(c), scale)


def exact_mean(c: str | Column, window: WindowSpec | None = None, scale: int = 4) -> Column:
    """Mean of values already rounded to ``scale`` decimals, over ``window`` if one is given.

    Such a mean often lands exactly on a rounding tie; a sum of fractions can miss the tie by
    one ulp depending on summation order. Whole units of the last decimal add up exactly as
    doubles below 2^53, and larger values still count, with a double's precision.
    """
    unit = F.lit(10.0**scale)
    total, count = F.sum(F.rint(_col(c) * unit)), F.count(_col(c))
    if window is not None:
        total, count = total.over(window), count.over(window)
    return F.try_divide(total, count * unit)


def safe_divide(x: str | Column, y: str | Column) -> Column:
    """``x / y``, NULL when ``y`` is 0 or NULL (a bare ``/`` raises under ANSI mode)."""
    return F.try_divide(_col(x), _col(y))


def null_as_zero(c: str | Column) -> Column:
    """A missing value counted as 0."""
    return F.coalesce(_col(c), F.lit(0.0))


def log_growth(return_pct: str | Column) -> Column:
    """Percent return to log growth ``ln(1 + r / 100)``: minus infinity at a total loss, NULL below."""
    growth = F.lit(1.0) + _col(return_pct) / F.lit(100.0)
    return F.when(growth == 0, F.lit(float("-inf"))).otherwise(F.ln(growth))


def growth_to_pct(log_sum: str | Column) -> Column:
    """Summed log growth back to a percent return."""
    return (F.exp(_col(log_sum)) - F.lit(1.0)) * F.lit(100.0)


def intraday_range_usd(high: str | Column = "high_usd", low: str | Column = "low_usd") -> Column:
    """``high - low`` rounded to 6 decimals."""
    return round_half_up(_col(high) - _col(low), 6)


def intraday_range_pct(
    high: str | Column = "high_usd", low: str | Column = "low_usd", open_: str | Column = "open_usd"
) -> Column:
    """``(high - low) / open * 100`` rounded to 4 decimals; NULL when open is 0 or NULL."""
    return round_half_up(safe_divide(_col(high) - _col(low), _col(open_)) * F.lit(100.0), 4)


def truncate_description(en: str | Column, length: int = 500) -> Column:
    """The first ``length`` characters (code points); NULL when missing or empty."""
    return F.nullif(F.substring(_col(en), 1, length), F.lit(""))


def first_homepage(urls: str | Column) -> Column:
    """First element of an array of URLs; NULL when the array is NULL or empty or the URL is empty."""
    return F.nullif(F.get(_col(urls), 0), F.lit(""))


def pct_change(new: str | Column, old: str | Column, scale: int = 4) -> Column:
    """``(new - old) / old * 100`` rounded; NULL when ``old`` is 0 or NULL."""
    new, old = _col(new), _col(old)
    return F.round(safe_divide(new - old, old) * F.lit(100.0), scale)


def up_day_flag(close: str | Column, prev_close: str | Column) -> Column:
    """TRUE when the close rose, FALSE when it fell, NULL when flat or first."""
    close, prev_close = _col(close), _col(prev_close)
    return F.when(close > prev_close, F.lit(True)).when(close < prev_close, F.lit(False))


def title_case(c: str | Column) -> Column:
    """First letter of each space-separated word upper-cased, the rest lower-cased."""
    return F.initcap(_col(c))


def strip_html(c: str | Column) -> Column:
    """Remove every ``<...>`` tag; an unclosed ``<`` and entities stay."""
    return F.regexp_replace(_col(c), "<[^>]+>", "")


def epoch_ms_to_date(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(86400000)).try_cast("int"))


def cut_to_seconds(ts: str | Column) -> Column:
    """Drop the fractional seconds of a TIMESTAMP_NTZ without any time-zone shift."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


def age_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (TIMESTAMP_NTZ, no zone shift)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)).cast("bigint")


def freshness_status(
    age: str | Column,
    warn_after: int = WARN_AFTER_SECONDS,
    error_after: int = ERROR_AFTER_SECONDS,
) -> Column:
    """'error' above ``error_after`` seconds or when unknown, 'warn' above ``warn_after``, else 'pass'."""
    age = _col(age)
    return (
        F.when(age.isNull() | (age > error_after), F.lit("error"))
        .when(age > warn_after, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
