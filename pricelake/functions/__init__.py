"""Column expressions shared by the operators."""

from pricelake.functions.columns import (
    PRICE_COLUMNS,
    age_seconds,
    cut_to_seconds,
    epoch_ms_to_date,
    exact_mean,
    first_homepage,
    freshness_status,
    growth_to_pct,
    intraday_range_pct,
    intraday_range_usd,
    log_growth,
    nan_to_null,
    ntz_literal,
    null_as_zero,
    pct_change,
    round_half_up,
    safe_divide,
    strip_html,
    title_case,
    truncate_description,
    up_day_flag,
)

__all__ = [
    "PRICE_COLUMNS",
    "age_seconds",
    "cut_to_seconds",
    "epoch_ms_to_date",
    "exact_mean",
    "first_homepage",
    "freshness_status",
    "growth_to_pct",
    "intraday_range_pct",
    "intraday_range_usd",
    "log_growth",
    "nan_to_null",
    "ntz_literal",
    "null_as_zero",
    "pct_change",
    "round_half_up",
    "safe_divide",
    "strip_html",
    "title_case",
    "truncate_description",
    "up_day_flag",
]
