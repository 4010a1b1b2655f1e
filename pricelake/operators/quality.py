"""Data-quality checks and data-health reports.

Each check is an aggregation that returns a small report DataFrame; a whole
table's columns are checked in one pass.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.columns import PRICE_COLUMNS, age_seconds, freshness_status, ntz_literal


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """Rows and NULL count per column, all columns in one scan (NaN and '' are values)."""
    columns = list(columns or df.columns)
    agg = df.agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    stacked = agg.select(
        "total_rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("c"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"), "c.column_name", "total_rows", "c.null_count"
    )


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every given table, one row per (table, column)."""
    return _union_all([null_counts(df, name) for name, df in tables.items()])


def duplicate_values(df: DataFrame, *key: str) -> DataFrame:
    """Non-NULL key values occurring in more than one row, with their count.

    Counting per key is a partial aggregate, so a hot key costs one row per
    map task in the shuffle.
    """
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
    counts = keyed.groupBy(*key).agg(F.count("*").alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


def check_unique(df: DataFrame, column: str = "coin_id") -> DataFrame:
    return duplicate_values(df, column)


def _check_rows(df: DataFrame, table_name: str, not_null: list[str], unique: list[str]) -> DataFrame:
    """Failures of the declared not-null and unique checks of one table, in one pass
    for the not-null checks and one aggregation per unique column."""
    frames = []
    if not_null:
        frames.append(
            null_counts(df, table_name, not_null).select(
                "table_name",
                "column_name",
                F.lit("not_null").alias("check_name"),
                F.col("null_count").alias("failures"),
            )
        )
    for c in unique:
        frames.append(
            duplicate_values(df, c).agg(F.count("*").alias("failures")).select(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit("unique").alias("check_name"),
                "failures",
            )
        )
    return _union_all(frames)


# The declared checks: table -> (not-null columns, unique columns).
DECLARED_CHECKS = {
    "coin_metadata": (["coin_id", "symbol", "name"], ["coin_id"]),
    "historical_prices": (["coin_id", "date", "close_usd"], []),
    "stg_coins": (["coin_id", "symbol", "name"], ["coin_id"]),
    "stg_prices": (["coin_id", "date", "close_usd"], []),
    "mart_coin_summary": (["coin_id", "trading_days"], ["coin_id"]),
    "mart_price_volatility": (["coin_id", "date"], []),
    "mart_daily_returns": (["coin_id", "date"], []),
}


def quality_report(tables: dict[str, DataFrame], checks: dict = DECLARED_CHECKS) -> DataFrame:
    """Evaluate the declared not-null and uniqueness checks; status 'pass' or 'fail'."""
    frames = [_check_rows(tables[name], name, nn, uq) for name, (nn, uq) in checks.items()]
    report = _union_all(frames)
    return report.select(
        "table_name",
        "column_name",
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def source_freshness(
    tables: dict[str, DataFrame], as_of: datetime | str, column: str = "extracted_at"
) -> DataFrame:
    """Grade the age of each table's newest load; an empty table is an error."""
    as_of_col = ntz_literal(as_of)
    frames = [
        df.agg(F.max(column).alias("max_loaded_at")).select(
            F.lit(name).alias("table_name"), "max_loaded_at"
        )
        for name, df in tables.items()
    ]
    newest = _union_all(frames).withColumn("age_seconds", age_seconds("max_loaded_at", as_of_col))
    return newest.withColumn("status", freshness_status("age_seconds"))


def stale_coins(prices: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per coin: newest candle date and load, and the freshness grade of that load."""
    as_of_col = ntz_literal(as_of)
    per_coin = prices.groupBy(F.lower("coin_id").alias("coin_id")).agg(
        F.max("date").alias("last_date"), F.max("extracted_at").alias("last_extracted_at")
    )
    aged = per_coin.withColumn("age_seconds", age_seconds("last_extracted_at", as_of_col))
    return aged.withColumn("status", freshness_status("age_seconds"))


def _version_key() -> F.Column:
    """The six price values with NaN and NULL each compared equal to themselves."""
    return F.struct(*[F.col(c) for c in PRICE_COLUMNS])


def duplicate_load_rows(prices: DataFrame) -> DataFrame:
    """Candles landed more than once by one load, and how many distinct copies there are.

    Distinct copies are counted in two aggregation steps (per exact row, then
    per group), both partial, instead of collecting a group's rows.
    """
    key = ["coin_id", "date", "extracted_at"]
    per_version = prices.groupBy(*key, _version_key().alias("v")).agg(F.count("*").alias("n"))
    per_group = per_version.groupBy(*key).agg(
        F.sum("n").alias("row_count"), F.count("*").alias("distinct_versions")
    )
    return per_group.where(F.col("row_count") > 1)


def late_revision_report(prices: DataFrame) -> DataFrame:
    """Per coin: candles, candles revised by later loads, late first arrivals, worst delay."""
    lowered = prices.withColumn("coin_id", F.lower("coin_id"))
    per_version = lowered.groupBy("coin_id", "date", _version_key().alias("v")).agg(
        F.min("extracted_at").alias("first_seen")
    )
    per_candle = per_version.groupBy("coin_id", "date").agg(
        F.count("*").alias("versions"), F.min("first_seen").alias("first_loaded_at")
    )
    delay = F.datediff(F.to_date("first_loaded_at"), F.col("date"))
    late = F.col("first_loaded_at") >= F.date_add("date", 3).cast("timestamp_ntz")
    return per_candle.groupBy("coin_id").agg(
        F.count("*").alias("candles"),
        F.count_if(F.col("versions") > 1).alias("revised_candles"),
        F.count_if(late).alias("late_candles"),
        F.max(delay).cast("bigint").alias("max_first_load_delay_days"),
    )


def referential_integrity_report(stg_prices: DataFrame, stg_coins: DataFrame) -> DataFrame:
    """Coins with validated prices but no metadata, and the reverse."""
    priced = stg_prices.select("coin_id").distinct().withColumn("priced", F.lit(True))
    described = stg_coins.select("coin_id").distinct().withColumn("described", F.lit(True))
    both = priced.join(described, "coin_id", "full_outer")
    issue = F.when(F.col("described").isNull(), "prices_without_metadata").when(
        F.col("priced").isNull(), "metadata_without_prices"
    )
    return both.select("coin_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def symbol_collisions(stg_coins: DataFrame) -> DataFrame:
    """Tickers held by two or more coins, with the coin ids in code-point order.

    A ticker's list is bounded by the coins sharing it, which is what the
    report returns; no list of rows per key is built for unique tickers.
    """
    return (
        stg_coins.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count("*").alias("coin_count"), F.sort_array(F.collect_list("coin_id")).alias("coin_ids"))
        .where(F.col("coin_count") > 1)
    )


def candle_anomaly_report(stg_prices: DataFrame) -> DataFrame:
    """Validated candles that still look wrong, one row per (candle, anomaly)."""
    o, h, lo, c, v = (F.col(x) for x in ["open_usd", "high_usd", "low_usd", "close_usd", "volume_usd"])
    checks = [
        ("open_missing", o.isNull()),
        ("open_not_positive", o <= 0),
        ("open_outside_range", (o > 0) & ((o > h) | (o < lo))),
        ("close_above_high", c > h),
        ("close_below_low", c < lo),
        ("zero_volume", v == 0),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    exploded = stg_prices.select("coin_id", "date", F.explode(F.array_compact(flags)).alias("anomaly"))
    return exploded


def date_gap_report(stg_prices: DataFrame) -> DataFrame:
    """Calendar coverage per coin: missing days and the longest gap between rows."""
    from pricelake.operators.series import series_window

    gaps = stg_prices.select(
        "coin_id", "date", F.datediff("date", F.lag("date").over(series_window())).alias("gap")
    )
    agg = gaps.groupBy("coin_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("row_count"),
        F.max("gap").cast("bigint").alias("max_gap_days"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return agg.select(
        "coin_id",
        "first_date",
        "last_date",
        "row_count",
        (span - F.col("row_count")).cast("bigint").alias("missing_days"),
        "max_gap_days",
    )
