"""What the stored prices lack or get wrong: date ranges to fetch again, and pegs that slip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.series import running, series_window
from pricelake.operators.sql import with_layers
from pricelake.operators.staging import valid_candle
from pricelake.sources.payloads import norm_coin_id

#: Days that a coin without any valid candle needs.
FIRST_FETCH_DAYS = 90


def backfill_worklist(tracked: DataFrame, current_candles: DataFrame, as_of_date: str) -> DataFrame:
    """Date ranges for which tracked coins have no valid candle, so that they can be fetched.

    A coin needs a candle for each date from its first valid one to the day before ``as_of_date``,
    or the last 90 of these days if it has none. One row per coin and longest run of missing dates:
    from_date, to_date, missing_days, and rejected_days, on which a candle was fetched but is not
    valid. Coins with nothing missing are left out.

    Runs follow from neighbouring valid dates, so missing dates are never listed one by one.
    """
    end = F.lit(as_of_date).cast("date")
    recent = F.date_sub(end, FIRST_FETCH_DAYS)
    days = current_candles.groupBy(norm_coin_id("coin_id").alias("coin_id"), "date").agg(
        F.max(F.coalesce(valid_candle(), F.lit(False))).alias("valid")
    )
    rejected = ~F.col("valid") & (F.col("date") < end)
    runs = (
        days.withColumn("last_valid", F.max(F.when(F.col("valid"), F.col("date"))).over(running()))
        .groupBy("coin_id", "last_valid")
        .agg(
            F.count_if(rejected).alias("rejected"),
            F.count_if(rejected & (F.col("date") >= recent)).alias("rejected_of_late"),
        )
        .withColumn("next_valid", F.lead("last_valid").over(series_window(order="last_valid")))
    )
    coins = tracked.select(norm_coin_id("coin_id").alias("coin_id")).distinct()
    never = F.col("last_valid").isNull()
    ranges = coins.join(runs, "coin_id", "left").where(~never | F.col("next_valid").isNull())
    ranges = ranges.select(
        "coin_id",
        F.when(never, recent).otherwise(F.date_add("last_valid", 1)).alias("from_date"),
        F.date_sub(F.least("next_valid", end), 1).alias("to_date"),
        F.coalesce(F.when(never, F.col("rejected_of_late")).otherwise(F.col("rejected")), F.lit(0)).alias("rejected_days"),
    )
    missing = (F.date_diff("to_date", "from_date") + 1).cast("long").alias("missing_days")
    return ranges.where("from_date <= to_date").select("coin_id", "from_date", "to_date", missing, "rejected_days")


_ID = "lower(regexp_replace(coin_id, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'))"

BACKFILL_WORKLIST = with_layers(
    f"""
WITH valid AS (SELECT DISTINCT {_ID} AS coin_id, date FROM stg_prices),
landed AS (SELECT DISTINCT {_ID} AS coin_id, date FROM historical_prices),
needed AS (
  SELECT coin_id, CAST(unnest(generate_series(first_date, DATE '2026-07-04', INTERVAL 1 DAY)) AS DATE) AS date
  FROM (
    SELECT t.coin_id, coalesce(min(v.date), DATE '2026-07-05' - 90) AS first_date
    FROM (SELECT DISTINCT {_ID} AS coin_id FROM tracked_coins) t LEFT JOIN valid v USING (coin_id)
    GROUP BY t.coin_id
  )
), missing AS (
  SELECT n.coin_id, n.date, l.date IS NOT NULL AS rejected,
         n.date - CAST(row_number() OVER (PARTITION BY n.coin_id ORDER BY n.date) AS INTEGER) AS run
  FROM needed n ANTI JOIN valid v ON v.coin_id = n.coin_id AND v.date = n.date
  LEFT JOIN landed l ON l.coin_id = n.coin_id AND l.date = n.date
)
SELECT coin_id, min(date) AS from_date, max(date) AS to_date, count(*) AS missing_days,
       count(*) FILTER (WHERE rejected) AS rejected_days
FROM missing GROUP BY coin_id, run
"""
)


def peg_deviation(stg_prices: DataFrame, pegs: DataFrame, band: float = 0.005) -> DataFrame:
    """How far dollar-pegged coins close from 1 USD, and for how many rows they have been outside.

    A coin is pegged if some row of ``pegs`` says ``usd``. The band holds both its ends. A run of
    rows outside is neither ended nor lengthened by missing dates.
    """
    pegged = pegs.where(norm_coin_id("peg_currency") == "usd").select(norm_coin_id("coin_id").alias("peg_id")).distinct()
    rows = stg_prices.join(pegged, norm_coin_id("coin_id") == F.col("peg_id"), "left_semi")
    outside = ~F.col("close_usd").between(1 - band, 1 + band)
    inside_rows = F.count_if(~F.col("outside_band")).over(running())
    marked = rows.select(
        "coin_id", "date", "close_usd", ((F.col("close_usd") - 1) * 100).alias("deviation_pct"), outside.alias("outside_band")
    ).withColumn("run", inside_rows)
    run = Window.partitionBy("coin_id", "run").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.withColumn("days_outside", F.count_if("outside_band").over(run)).drop("run")


STABLECOIN_PEG_DEVIATION = with_layers(
    f"""
WITH rows_ AS (
  SELECT coin_id, date, close_usd, close_usd < 0.995 OR close_usd > 1.005 AS outside_band,
         row_number() OVER (PARTITION BY coin_id ORDER BY date) AS n
  FROM stg_prices
  WHERE {_ID} IN (
    SELECT {_ID} FROM coin_pegs
    WHERE lower(regexp_replace(peg_currency, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) = 'usd')
)
SELECT coin_id, date, close_usd, (close_usd - 1) * 100 AS deviation_pct, outside_band,
       n - coalesce(max(n) FILTER (WHERE NOT outside_band) OVER (PARTITION BY coin_id ORDER BY date), 0) AS days_outside
FROM rows_
"""
)
