"""Per-coin series analytics and per-date cross-sections.

Per-coin work runs over ``Window.partitionBy(coin_id)`` on staged rows (one
row per coin and date, so a partition is bounded by the time span). Per-date
work either aggregates (partial, skew-safe) or ranks within the date; top-k
ranks are filtered right after the window so Spark can apply a per-task group
limit before the shuffle.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.columns import exact_mean, pct_change, round_half_up
from pricelake.operators.marts import mart_coin_summary
from pricelake.operators.series import (
    compounded_pct,
    growth_factor,
    int_daily_returns,
    running,
    series_window,
    trailing_rows,
    with_returns_only,
)


# ---------------------------------------------------------------- per-coin series


def max_drawdown(stg_prices: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the close, with peak and trough dates."""
    w_run = running()
    with_peak = stg_prices.select(
        "coin_id", "date", "close_usd", F.max("close_usd").over(w_run).alias("peak")
    ).withColumn("dd", (F.col("peak") - F.col("close_usd")) / F.col("peak") * F.lit(100.0))
    # The peak at a row is reached by the latest row up to it whose close equals it.
    w_peak_date = running()
    with_peak = with_peak.withColumn(
        "peak_date",
        F.max(F.when(F.col("close_usd") == F.col("peak"), F.col("date"))).over(w_peak_date),
    )
    # Largest drawdown, the earliest date among equal ones: a partial aggregate per coin.
    best = with_peak.groupBy("coin_id").agg(
        F.max(
            F.struct(
                F.col("dd"),
                F.negative(F.unix_date("date")).alias("neg_day"),
                F.col("peak_date"),
                F.col("peak").alias("peak_close_usd"),
                F.col("close_usd").alias("trough_close_usd"),
            )
        ).alias("t")
    )
    return best.select(
        "coin_id",
        round_half_up(F.col("t.dd"), 4).alias("max_drawdown_pct"),
        F.col("t.peak_date").alias("peak_date"),
        F.date_from_unix_date(F.negative(F.col("t.neg_day"))).alias("trough_date"),
        F.col("t.peak_close_usd").alias("peak_close_usd"),
        F.col("t.trough_close_usd").alias("trough_close_usd"),
    )



def rolling_sharpe_30(returns: DataFrame) -> DataFrame:
    """30-row mean return over its sample deviation, no risk-free rate."""
    kept = with_returns_only(returns)
    r = F.col("daily_return_pct")
    w = trailing_rows(30)
    stats = kept.select(
        "coin_id",
        "date",
        exact_mean(r, w).alias("m"),
        F.stddev_samp(r).over(w).alias("s"),
    )
    return stats.select(
        "coin_id",
        "date",
        round_half_up("m", 4).alias("rolling_30d_avg_return"),
        round_half_up("s", 4).alias("rolling_30d_volatility"),
        round_half_up(F.try_divide(F.col("m"), F.col("s")), 4).alias("sharpe_30"),
    )


def volatility_trend_flag(volatility: DataFrame) -> DataFrame:
    """'rising' / 'falling' / 'flat' comparing stored 7-row and 30-row volatility."""
    s, l = F.col("rolling_7d_volatility"), F.col("rolling_30d_volatility")
    trend = F.when(s > l, "rising").when(s < l, "falling").when(s == l, "flat")
    return volatility.select(
        "coin_id", "date", "rolling_7d_volatility", "rolling_30d_volatility", trend.alias("volatility_trend")
    )


def up_down_streaks(returns: DataFrame) -> DataFrame:
    """Longest and current runs of consecutive up rows and down rows per coin.

    Runs are numbered with a running count of flag changes (gaps-and-islands),
    then measured with aggregates; no per-coin list is collected.
    """
    w = series_window()
    flag = F.col("is_up_day")
    marked = returns.select(
        "coin_id",
        "date",
        flag.alias("flag"),
        F.when(
            F.lag(flag).over(w).isNull() | flag.isNull() | (F.lag(flag).over(w) != flag), 1
        ).otherwise(0).alias("starts"),
    ).withColumn("run_id", F.sum("starts").over(running()))
    runs = marked.groupBy("coin_id", "run_id").agg(
        F.first("flag").alias("flag"),
        F.count("*").alias("length"),
        F.min("date").alias("start"),
        F.max("date").alias("end"),
    )
    per_coin = runs.groupBy("coin_id").agg(
        F.max(F.when(F.col("flag"), F.struct(F.col("length"), F.negative(F.unix_date("start")).alias("neg"))))
        .alias("up"),
        F.max(F.when(~F.col("flag"), F.struct(F.col("length"), F.negative(F.unix_date("start")).alias("neg"))))
        .alias("down"),
        F.max_by(F.struct("flag", "length"), "end").alias("last"),
    )
    current = (
        F.when(F.col("last.flag").isNull(), F.lit(0))
        .when(F.col("last.flag"), F.col("last.length"))
        .otherwise(-F.col("last.length"))
    )
    return per_coin.select(
        "coin_id",
        F.coalesce(F.col("up.length"), F.lit(0)).cast("bigint").alias("longest_up_streak"),
        F.date_from_unix_date(F.negative(F.col("up.neg"))).alias("up_streak_start"),
        F.coalesce(F.col("down.length"), F.lit(0)).cast("bigint").alias("longest_down_streak"),
        F.date_from_unix_date(F.negative(F.col("down.neg"))).alias("down_streak_start"),
        current.cast("bigint").alias("current_streak"),
    )


def all_time_high_events(stg_prices: DataFrame) -> DataFrame:
    """Rows closing strictly above every earlier close of the coin."""
    prior = series_window().rowsBetween(Window.unboundedPreceding, -1)
    with_high = stg_prices.select(
        "coin_id", "date", "close_usd", F.max("close_usd").over(prior).alias("previous_high_close_usd")
    )
    return with_high.where(F.col("close_usd") > F.col("previous_high_close_usd"))


def volume_spike_events(returns: DataFrame, window_rows: int = 7, factor: float = 3.0) -> DataFrame:
    """Rows whose volume exceeds ``factor`` times the mean of the preceding rows' volumes."""
    prior = series_window().rowsBetween(-window_rows, -1)
    v = F.col("volume_usd")
    with_trailing = returns.select(
        "coin_id",
        "date",
        "volume_usd",
        F.avg(v).over(prior).alias("trailing_avg_volume_usd"),
        F.count(v).over(prior).alias("n"),
    )
    t = F.col("trailing_avg_volume_usd")
    events = with_trailing.where((F.col("n") >= 3) & v.isNotNull() & (t > 0) & (v > F.lit(factor) * t))
    return events.select(
        "coin_id",
        "date",
        "volume_usd",
        "trailing_avg_volume_usd",
        round_half_up(v / t, 4).alias("volume_ratio"),
    )


def calendar_filled_closes(stg_prices: DataFrame) -> DataFrame:
    """Gap-free daily closes per coin, carrying the last close over missing dates.

    Each row expands to the dates up to the coin's next row, so the work is
    proportional to the output and stays within the coin's own partition.
    """
    nxt = F.lead("date").over(series_window())
    spans = stg_prices.select("coin_id", "date", "close_usd", nxt.alias("next_date"))
    last_day = F.coalesce(F.date_sub("next_date", 1), F.col("date"))
    filled = spans.select(
        "coin_id",
        "close_usd",
        "date",
        F.explode(F.sequence(F.col("date"), last_day)).alias("day"),
    )
    return filled.select(
        "coin_id",
        F.col("day").alias("date"),
        "close_usd",
        (F.col("day") != F.col("date")).alias("is_filled"),
    )


def moving_average_crossover_backtest(returns: DataFrame, fast: int = 7, slow: int = 30) -> DataFrame:
    """Hold while the fast mean close is above the slow one; compare with buy-and-hold."""
    w = series_window()
    c = F.col("close_usd")
    n = F.row_number().over(w)
    sma_fast = F.when(n >= fast, F.avg(c).over(trailing_rows(fast)))
    sma_slow = F.when(n >= slow, F.avg(c).over(trailing_rows(slow)))
    pos = returns.select(
        "coin_id",
        "date",
        "daily_return_pct",
        F.when(sma_fast > sma_slow, 1).otherwise(0).alias("position"),
    )
    prev_pos = F.coalesce(F.lag("position").over(w), F.lit(0))
    steps = pos.select(
        "coin_id",
        growth_factor().alias("g"),
        (F.lit(1.0) + F.coalesce(F.col("daily_return_pct"), F.lit(0.0)) * prev_pos / F.lit(100.0)).alias("gs"),
        "position",
        prev_pos.alias("prev_position"),
    )
    return steps.groupBy("coin_id").agg(
        F.count("*").alias("row_count"),
        compounded_pct(F.product("gs")).alias("strategy_return_pct"),
        compounded_pct(F.product("g")).alias("buy_hold_return_pct"),
        F.count_if((F.col("position") == 1) & (F.col("prev_position") == 0)).alias("entries"),
        F.count_if(F.col("prev_position") == 1).alias("invested_rows"),
    )


def monthly_returns(returns: DataFrame) -> DataFrame:
    """Compounded return, range and last close per coin and calendar month."""
    month = F.trunc("date", "month").alias("month")
    return returns.groupBy("coin_id", month).agg(
        F.count("*").alias("trading_days"),
        compounded_pct(F.product(growth_factor())).alias("month_return_pct"),
        F.max("high_usd").alias("month_high_usd"),
        F.min("low_usd").alias("month_low_usd"),
        F.max_by("close_usd", "date").alias("last_close_usd"),
    )


def weekly_candles(stg_prices: DataFrame) -> DataFrame:
    """Monday-to-Sunday weekly candles; weeks without rows are absent."""
    # dayofweek is 1 for Sunday ... 7 for Saturday; step back to that week's Monday.
    week = F.date_sub("date", (F.dayofweek("date") + 5) % 7).alias("week_start")
    return stg_prices.groupBy("coin_id", week).agg(
        F.min_by("open_usd", "date").alias("open_usd"),
        F.max("high_usd").alias("high_usd"),
        F.min("low_usd").alias("low_usd"),
        F.max_by("close_usd", "date").alias("close_usd"),
        F.sum("volume_usd").alias("volume_usd"),
        F.count("*").alias("row_count"),
    )


def latest_market_snapshot(daily: DataFrame) -> DataFrame:
    """Latest row of each coin with its 7-row change, for a dashboard."""
    w = series_window()
    with_c7 = daily.withColumn("c7", F.lag("close_usd", 7).over(w))
    latest = with_c7.groupBy("coin_id").agg(
        F.max_by(
            F.struct(
                "name",
                "symbol",
                "market_cap_rank",
                "date",
                "close_usd",
                "market_cap_usd",
                "daily_return_pct",
                "cumulative_return_pct",
                "c7",
            ),
            "date",
        ).alias("r")
    )
    return latest.select(
        "coin_id",
        "r.name",
        "r.symbol",
        "r.market_cap_rank",
        F.col("r.date").alias("last_date"),
        "r.close_usd",
        "r.market_cap_usd",
        "r.daily_return_pct",
        "r.cumulative_return_pct",
        pct_change("r.close_usd", "r.c7").alias("return_7_rows_pct"),
    )


#: Rows after which the exponentially weighted variance is carried on afresh.
EWMA_BLOCK = 500


def ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility: v1 = r1^2, vn = decay * vn-1 + (1 - decay) * rn^2.

    Within a block of ``EWMA_BLOCK`` rows the recursion unrolls to decay^k times a running sum
    of ``w_j * r_j^2 * decay^-j`` (w = 1 for a coin's first row, else 1 - decay), whose powers
    stay far inside the range of a double. The variance at the end of each earlier block is
    carried on, so series may have any length.
    """
    kept = with_returns_only(returns)
    w = series_window()
    n = F.row_number().over(w)
    base = kept.select("coin_id", "date", "daily_return_pct", n.alias("n"))
    base = base.withColumn("block", F.floor((F.col("n") - 1) / EWMA_BLOCK)).withColumn(
        "k", F.col("n") - F.col("block") * EWMA_BLOCK
    )
    r2 = F.col("daily_return_pct") * F.col("daily_return_pct")
    weight = F.when(F.col("n") == 1, F.lit(1.0)).otherwise(F.lit(1.0 - decay))
    ln_d = math.log(decay)
    in_block = Window.partitionBy("coin_id", "block").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    faded = F.exp(F.col("k") * F.lit(ln_d))
    own = base.withColumn("own", F.sum(r2 * weight / faded).over(in_block) * faded)
    ends = F.collect_list(F.when(F.col("k") == EWMA_BLOCK, F.col("own")))
    before = series_window().rowsBetween(Window.unboundedPreceding, -1)
    carried = F.aggregate("ends", F.lit(0.0), lambda v, end: v * F.lit(decay**EWMA_BLOCK) + end)
    v = F.col("own") + carried * faded
    return own.withColumn("ends", ends.over(before)).select(
        "coin_id", "date", "daily_return_pct", round_half_up(F.sqrt(v), 4).alias("ewma_volatility")
    )


# ---------------------------------------------------------------- per-date cross-sections


def daily_market_breadth(returns: DataFrame) -> DataFrame:
    """Advancers, decliners, unchanged and first rows per date, and the mean return."""
    r, up = F.col("daily_return_pct"), F.col("is_up_day")
    return returns.groupBy("date").agg(
        F.count("*").alias("coins"),
        F.count_if(up).alias("advancers"),
        F.count_if(~up).alias("decliners"),
        F.count_if(r.isNotNull() & up.isNull()).alias("unchanged"),
        F.count_if(r.isNull()).alias("first_rows"),
        round_half_up(exact_mean(r), 4).alias("avg_daily_return_pct"),
    )


def date_part(parts: int = 64) -> F.Column:
    """Which of ``parts`` parts of a date's cross-section a coin belongs to."""
    return F.pmod(F.xxhash64("coin_id"), F.lit(parts))


def daily_top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """Per date, the ``k`` biggest gainers and losers, ties by coin id.

    Both rankings are made within parts of a date first, so that a date's task gets only the
    ``k`` best and worst of each part.
    """
    ranked = with_returns_only(returns).select("date", "coin_id", "daily_return_pct", date_part().alias("part"))
    for keys in (["date", "part"], ["date"]):
        w = Window.partitionBy(*keys)
        ranked = ranked.select(
            "date",
            "part",
            "coin_id",
            "daily_return_pct",
            F.row_number().over(w.orderBy(F.desc("daily_return_pct"), F.asc("coin_id"))).alias("up"),
            F.row_number().over(w.orderBy(F.asc("daily_return_pct"), F.asc("coin_id"))).alias("down"),
        ).where((F.col("up") <= k) | (F.col("down") <= k))
    sides = F.array(
        F.when(F.col("up") <= k, F.struct(F.lit("gainer").alias("side"), F.col("up").alias("position"))),
        F.when(F.col("down") <= k, F.struct(F.lit("loser").alias("side"), F.col("down").alias("position"))),
    )
    exploded = ranked.select("date", "coin_id", "daily_return_pct", F.explode(F.array_compact(sides)).alias("s"))
    return exploded.select(
        "date", "s.side", F.col("s.position").cast("int").alias("position"), "coin_id", "daily_return_pct"
    )


def daily_volume_leaders(stg_prices: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the ``k`` highest volumes and their share of the date's total volume.

    Each part of a date hands on its ``k`` highest volumes and, with the first of them, its
    total; the date's ranking and total are made of those.
    """
    vols = stg_prices.where(F.col("volume_usd").isNotNull()).select(
        "date", "coin_id", "volume_usd", date_part().alias("part"), F.col("volume_usd").alias("share_of_total")
    )
    ranked = vols
    for keys in (["date", "part"], ["date"]):
        w = Window.partitionBy(*keys)
        position = F.row_number().over(w.orderBy(F.desc("volume_usd"), F.asc("coin_id"))).cast("int")
        ranked = ranked.select(
            "date",
            "part",
            "coin_id",
            "volume_usd",
            position.alias("position"),
            F.sum("share_of_total").over(w).alias("total"),
        ).where(F.col("position") <= k)
        ranked = ranked.withColumn("share_of_total", F.when(F.col("position") == 1, F.col("total")))
    return ranked.select(
        "date",
        "position",
        "coin_id",
        "volume_usd",
        round_half_up(F.try_divide(F.col("volume_usd"), F.col("total")) * F.lit(100.0), 4).alias("share_pct"),
    )


def market_cap_dominance(stg_prices: DataFrame) -> DataFrame:
    """Per date, total market cap and the largest coin's share (ties by coin id).

    One partial aggregate per date: the top coin is the minimum of
    (-market cap, coin id), so no second pass or join is needed.
    """
    caps = stg_prices.where(F.col("market_cap_usd") > 0)
    agg = caps.groupBy("date").agg(
        F.count("*").alias("coins"),
        F.sum("market_cap_usd").alias("total_market_cap_usd"),
        F.min(F.struct(F.negative("market_cap_usd").alias("neg_cap"), F.col("coin_id"))).alias("top"),
    )
    return agg.select(
        "date",
        "coins",
        "total_market_cap_usd",
        F.col("top.coin_id").alias("top_coin_id"),
        round_half_up(
            F.negative("top.neg_cap") / F.col("total_market_cap_usd") * F.lit(100.0), 4
        ).alias("top_share_pct"),
    )


# ---------------------------------------------------------------- windows of the period


def trailing_summary(
    stg_prices: DataFrame, coins: DataFrame, as_of_date: date | str, days: int = 90
) -> DataFrame:
    """The whole-period summary restricted to the last ``days`` calendar days.

    Returns restart at each coin's first row inside the window.
    """
    end = F.lit(as_of_date).cast("date")
    start = F.date_sub(end, days - 1)
    window_rows = stg_prices.where((F.col("date") >= start) & (F.col("date") <= end))
    return mart_coin_summary(int_daily_returns(window_rows), coins)



def return_dispersion_daily(returns: DataFrame) -> DataFrame:
    """Per date: how many coins have a return and the cross-sectional spread of those returns.

    A partial aggregate per date; the spread is the sample deviation across
    coins (NULL with fewer than two), a market-wide stress gauge.
    """
    kept = with_returns_only(returns)
    r = F.col("daily_return_pct")
    return kept.groupBy("date").agg(
        F.count("*").alias("coins"),
        round_half_up(F.stddev_samp(r), 4).alias("return_dispersion_pct"),
        round_half_up(F.max(r) - F.min(r), 4).alias("return_range_pct"),
    )


def drawdown_recovery_days(stg_prices: DataFrame) -> DataFrame:
    """Days from each coin's deepest trough until the close first regains the prior peak.

    NULL when the close never regains it; 0 for a coin that never fell.
    """
    worst = max_drawdown(stg_prices).select("coin_id", "peak_close_usd", "trough_date", "max_drawdown_pct")
    after = stg_prices.select("coin_id", "date", "close_usd").join(worst, "coin_id")
    recovered = after.where((F.col("date") > F.col("trough_date")) & (F.col("close_usd") >= F.col("peak_close_usd")))
    first = recovered.groupBy("coin_id").agg(F.min("date").alias("recovery_date"))
    joined = worst.join(first, "coin_id", "left")
    days = F.when(F.col("max_drawdown_pct") == 0, F.lit(0)).otherwise(F.datediff("recovery_date", "trough_date"))
    return joined.select(
        "coin_id",
        "trough_date",
        "max_drawdown_pct",
        F.when(F.col("max_drawdown_pct") == 0, F.col("trough_date")).otherwise(F.col("recovery_date")).alias("recovery_date"),
        days.cast("bigint").alias("recovery_days"),
    )


def liquidity_gaps(stg_prices: DataFrame) -> DataFrame:
    """Per coin: runs of consecutive rows with zero or missing volume (illiquid periods).

    Runs are numbered with a running count of run starts (gaps and islands)
    and measured with aggregates; coins without such rows are absent.
    """
    w = series_window()
    illiquid = F.coalesce(F.col("volume_usd") == 0, F.lit(True))
    flagged = stg_prices.select("coin_id", "date", illiquid.alias("dry"))
    starts = flagged.withColumn(
        "start", F.col("dry") & ~F.coalesce(F.lag("dry").over(w), F.lit(False))
    ).withColumn("run_id", F.sum(F.col("start").cast("int")).over(running()))
    runs = starts.where("dry").groupBy("coin_id", "run_id").agg(
        F.count("*").alias("length"), F.min("date").alias("run_start")
    )
    longest = F.max(F.struct(F.col("length"), F.negative(F.unix_date("run_start")).alias("neg")))
    per_coin = runs.groupBy("coin_id").agg(
        F.sum("length").alias("illiquid_rows"), F.count("*").alias("illiquid_runs"), longest.alias("top")
    )
    return per_coin.select(
        "coin_id",
        F.col("illiquid_rows").cast("bigint").alias("illiquid_rows"),
        "illiquid_runs",
        F.col("top.length").alias("longest_illiquid_run"),
        F.date_from_unix_date(F.negative(F.col("top.neg"))).alias("longest_run_start"),
    )
