"""How coins move together: beta to a reference coin and pairwise correlation."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from pricelake.functions.columns import round_half_up
from pricelake.operators.series import with_returns_only

# The pandas functions below run in Python workers on the executors. Pickling
# this module by value ships their code with each task, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COMMON_DAYS = 20


def with_reference(returns: DataFrame, reference: str) -> DataFrame:
    """Rows of all other coins on dates on which ``reference`` has a return, with that return as ``ref_r``.

    One coin has a row per date at most, so its series is small enough for every executor, however
    many coins there are, and no task has to hold all coins of a date.
    """
    is_reference = F.col("coin_id") == reference
    series = returns.where(is_reference).select("date", F.col("daily_return_pct").alias("ref_r"))
    return returns.where(~is_reference).join(F.broadcast(series), "date")


def beta_to_reference(returns: DataFrame, reference: str, min_days: int = MIN_COMMON_DAYS) -> DataFrame:
    """Beta and correlation of each coin's returns against ``reference`` over common dates.

    A single aggregation per coin computes the moments.
    """
    kept = with_returns_only(returns).select("coin_id", "date", "daily_return_pct")
    paired = with_reference(kept, reference)
    r, rr = F.col("daily_return_pct"), F.col("ref_r")
    stats = paired.groupBy("coin_id").agg(
        F.count("*").alias("common_days"),
        F.covar_samp(r, rr).alias("cov"),
        F.var_samp(rr).alias("ref_var"),
        F.var_samp(r).alias("own_var"),
    )
    enough = F.col("common_days") >= min_days
    ref_moves = F.col("ref_var") > 0
    beta = F.when(enough & ref_moves, round_half_up(F.col("cov") / F.col("ref_var"), 4))
    # Spark's corr fails on a series that never moves, so the moments are divided only where both move.
    quotient = F.col("cov") / F.sqrt("own_var") / F.sqrt("ref_var")
    corr = F.when(enough & ref_moves & (F.col("own_var") > 0), round_half_up(quotient, 4))
    return stats.select("coin_id", "common_days", beta.alias("beta"), corr.alias("correlation"))


_PAIR_SUMS = StructType(
    [
        StructField("coin_a", StringType()),
        StructField("coin_b", StringType()),
        StructField("n", LongType()),
        StructField("sx", DoubleType()),
        StructField("sy", DoubleType()),
        StructField("sxx", DoubleType()),
        StructField("syy", DoubleType()),
        StructField("sxy", DoubleType()),
        StructField("min_x", DoubleType()),
        StructField("max_x", DoubleType()),
        StructField("min_y", DoubleType()),
        StructField("max_y", DoubleType()),
    ]
)


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Co-moment sums of every coin pair over the dates held by this task.

    The task's rows (whole dates) become a dates x coins matrix; the pair sums
    are matrix products, so per task the output is one row per pair, never one
    row per pair and date.
    """
    frame = pd.concat(list(batches), ignore_index=True) if batches else pd.DataFrame()
    if frame.empty:
        return
    wide = frame.pivot_table(index="date", columns="coin_id", values="daily_return_pct", aggfunc="first")
    wide = wide.reindex(sorted(wide.columns), axis=1)
    coins = list(wide.columns)
    x = wide.to_numpy(dtype="float64")
    m = ~np.isnan(x)
    x0 = np.where(m, x, 0.0)
    mf = m.astype("float64")
    n = mf.T @ mf
    sx = x0.T @ mf
    sxx = (x0 * x0).T @ mf
    sxy = x0.T @ x0
    rows = []
    for a in range(len(coins)):
        both = m[:, [a]] & m
        xa = np.where(both, x[:, [a]], np.nan)
        xb = np.where(both, x, np.nan)
        with np.errstate(all="ignore"):
            mins_a, maxs_a = np.nanmin(xa, axis=0), np.nanmax(xa, axis=0)
            mins_b, maxs_b = np.nanmin(xb, axis=0), np.nanmax(xb, axis=0)
        for b in range(a + 1, len(coins)):
            if n[a, b] == 0:
                continue
            rows.append(
                (
                    coins[a], coins[b], int(n[a, b]), sx[a, b], sx[b, a], sxx[a, b], sxx[b, a], sxy[a, b],
                    mins_a[b], maxs_a[b], mins_b[b], maxs_b[b],
                )
            )
    if rows:
        yield pd.DataFrame(rows, columns=_PAIR_SUMS.fieldNames())


def return_correlation_pairs(
    returns: DataFrame, coins: DataFrame, max_rank: int = 50, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Pearson correlation of daily returns for every pair of top-ranked coins.

    Rows are shuffled by date so that each task holds whole dates; each task
    reduces its dates to per-pair sums (one Gram-matrix product), and a final
    aggregation adds the tasks' sums. The number of coins is bounded by the
    rank filter.
    """
    top = coins.where(F.col("market_cap_rank") <= max_rank).select("coin_id")
    kept = with_returns_only(returns).join(top, "coin_id", "left_semi")
    by_date = kept.select("date", "coin_id", "daily_return_pct").repartition("date")
    sums = by_date.mapInPandas(_pair_sums, _PAIR_SUMS)
    total = sums.groupBy("coin_a", "coin_b").agg(
        F.sum("n").alias("common_days"),
        *[F.sum(c).alias(c) for c in ["sx", "sy", "sxx", "syy", "sxy"]],
        F.min("min_x").alias("min_x"),
        F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"),
        F.max("max_y").alias("max_y"),
    )
    n = F.col("common_days").cast("double")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    moving = (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))
    corr = F.when(
        (F.col("common_days") >= min_days) & moving, round_half_up(cov / F.sqrt(vx * vy), 4)
    )
    return total.select("coin_a", "coin_b", "common_days", corr.alias("correlation"))


def rolling_beta(
    returns: DataFrame, reference: str, rows: int = 90, min_rows: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Beta of each coin to ``reference`` over its trailing ``rows`` common dates.

    The moments are window aggregates over the coin's common-date rows, so
    regime changes show up as a moving beta.
    """
    kept = with_returns_only(returns).select("coin_id", "date", "daily_return_pct")
    paired = with_reference(kept, reference)
    w = Window.partitionBy("coin_id").orderBy("date").rowsBetween(-(rows - 1), Window.currentRow)
    r, rr = F.col("daily_return_pct"), F.col("ref_r")
    stats = paired.select(
        "coin_id",
        "date",
        F.count("*").over(w).alias("common_rows"),
        F.covar_samp(r, rr).over(w).alias("cov"),
        F.var_samp(rr).over(w).alias("ref_var"),
    )
    beta = F.when((F.col("common_rows") >= min_rows) & (F.col("ref_var") > 0), round_half_up(F.col("cov") / F.col("ref_var"), 4))
    return stats.select("coin_id", "date", "common_rows", beta.alias(f"rolling_beta_{rows}"))
