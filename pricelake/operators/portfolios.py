"""Portfolios over all coins: a market-cap weighted index and a monthly momentum rotation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.series import series_window
from pricelake.operators.sql import MONTHLY_RETURNS, with_layers


def market_cap_index(stg_prices: DataFrame) -> DataFrame:
    """Daily level of an index over all coins, weighted by the market cap of the day before.

    A coin is a member on a date if it also has a row on the calendar day before, with a market cap
    above 0. So a coin that enters, leaves or skips a day does not move the level by itself. The
    level is 100 on the first date and stays where a date has no members.

    Coins are summed up to one row per date; only those rows meet in one window.
    """
    before = series_window()
    weight = F.lag("market_cap_usd").over(before)
    next_day = F.date_add(F.lag("date").over(before), 1) == F.col("date")
    paired = stg_prices.select(
        "date",
        F.when(next_day & (weight > 0), weight).alias("weight"),
        (F.col("close_usd") / F.lag("close_usd").over(before) - 1).alias("change"),
    )
    daily = paired.groupBy("date").agg(
        F.count("weight").alias("members"),
        (F.sum(F.col("weight") * F.col("change")) / F.sum("weight") * 100).alias("index_return_pct"),
    )
    growth = 1 + F.coalesce("index_return_pct", F.lit(0.0)) / 100
    return daily.withColumn("index_level", 100 * F.product(growth).over(Window.orderBy("date")))


MARKET_CAP_INDEX = with_layers(
    """
WITH members AS (
  SELECT b.date, a.market_cap_usd AS weight, b.close_usd / a.close_usd - 1 AS change
  FROM stg_prices a JOIN stg_prices b ON b.coin_id = a.coin_id AND b.date = a.date + 1
  WHERE a.market_cap_usd > 0
), daily AS (
  SELECT d.date, count(weight) AS members, sum(weight * change) / sum(weight) * 100 AS index_return_pct
  FROM (SELECT DISTINCT date FROM stg_prices) d LEFT JOIN members USING (date) GROUP BY d.date
)
SELECT date, members, index_return_pct,
       100 * product(1 + coalesce(index_return_pct, 0) / 100) OVER (ORDER BY date) AS index_level
FROM daily
"""
)


def momentum_rotation_backtest(monthly: DataFrame) -> DataFrame:
    """Hold each month the best tenth of all coins by the return of the month before.

    ``monthly`` has coin_id, month and month_return_pct. Coins with a row in the month before are
    candidates; the first tenth of them, rounded up, is held in equal parts, ties by coin id. A coin
    without a row in the month returns 0 in it. One row per month that has rows and candidates.

    Ranks come from the number of coins per month and return, so no task gets all coins of a month;
    only coins with equal returns are put in order.
    """
    returns = monthly.select("coin_id", "month", "month_return_pct")
    candidates = returns.select(
        "coin_id", F.add_months("month", 1).alias("month"), F.col("month_return_pct").alias("signal")
    )
    per_month = Window.partitionBy("month")
    better = per_month.orderBy(F.desc("signal")).rowsBetween(Window.unboundedPreceding, -1)
    places = (
        candidates.groupBy("month", "signal")
        .agg(F.count("*").alias("n"))
        .select(
            "month",
            "signal",
            F.coalesce(F.sum("n").over(better), F.lit(0)).alias("before"),
            F.ceil(F.sum("n").over(per_month) / 10).alias("k"),
        )
    )
    equal = Window.partitionBy("month", "signal").orderBy("coin_id")
    ranked = (
        candidates.join(places, ["month", "signal"])
        .withColumn("held", F.col("before") + F.row_number().over(equal) <= F.col("k"))
        .select("coin_id", "month", "held")
    )
    own = series_window(order="month")
    stays = F.lag("held").over(own) & (F.add_months(F.lag("month").over(own), 1) == F.col("month"))
    outcome = (
        ranked.withColumn("stays", F.coalesce(stays, F.lit(False)))
        .join(returns, ["coin_id", "month"], "left")
        .withColumn("result", F.coalesce("month_return_pct", F.lit(0.0)))
    )
    months = (
        outcome.groupBy("month")
        .agg(
            F.count("*").alias("candidates"),
            F.count_if("held").alias("held"),
            F.avg(F.when(F.col("held"), F.col("result"))).alias("portfolio_return_pct"),
            F.avg("result").alias("market_return_pct"),
            (F.count_if(F.col("held") & ~F.col("stays")) / F.count_if("held") * 100).alias("turnover_pct"),
        )
        .join(returns.select("month").distinct(), "month", "left_semi")
    )
    growth = F.product(1 + F.col("portfolio_return_pct") / 100).over(Window.orderBy("month"))
    return months.withColumn("cumulative_return_pct", (growth - 1) * 100)


MOMENTUM_ROTATION_BACKTEST = f"""
WITH monthly AS (SELECT coin_id, month, month_return_pct FROM ({MONTHLY_RETURNS})),
ranked AS (
  SELECT coin_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month,
         row_number() OVER (PARTITION BY month ORDER BY month_return_pct DESC, coin_id)
           <= ceil(count(*) OVER (PARTITION BY month) / 10) AS held
  FROM monthly
), outcome AS (
  SELECT r.month, r.held, coalesce(m.month_return_pct, 0) AS result, coalesce(p.held, false) AS stays
  FROM ranked r
  LEFT JOIN monthly m ON m.coin_id = r.coin_id AND m.month = r.month
  LEFT JOIN ranked p ON p.coin_id = r.coin_id AND p.month + INTERVAL 1 MONTH = r.month
  WHERE r.month IN (SELECT month FROM monthly)
)
SELECT *, (product(1 + portfolio_return_pct / 100) OVER (ORDER BY month) - 1) * 100 AS cumulative_return_pct
FROM (
  SELECT month, count(*) AS candidates, count(*) FILTER (WHERE held) AS held,
         avg(result) FILTER (WHERE held) AS portfolio_return_pct, avg(result) AS market_return_pct,
         count(*) FILTER (WHERE held AND NOT stays) * 100.0 / count(*) FILTER (WHERE held) AS turnover_pct
  FROM outcome GROUP BY month
)
"""
