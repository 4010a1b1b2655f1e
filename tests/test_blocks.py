"""Building-block jobs agree with the composite results they are part of."""

import re
from collections import Counter
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from pricelake.plans import blocks, jobs
from pricelake.sources.tables import RawTables


def _bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_summary_blocks_match_the_summary(spark, sf001):
    summary = jobs.mart_coin_summary(spark, sf001)
    for block, cols in [
        (blocks.period_coverage, ["first_date", "last_date", "trading_days"]),
        (blocks.period_price_stats, ["period_low_usd", "period_high_usd", "avg_close_usd"]),
        (blocks.period_return_stats, ["avg_daily_return_pct", "stddev_daily_return_pct", "best_day_return_pct",
                                      "worst_day_return_pct"]),
        (blocks.up_down_counts, ["up_days", "down_days"]),
        (blocks.period_volume_stats, ["avg_daily_volume_usd", "max_daily_volume_usd"]),
        (blocks.period_total_return, ["first_date", "last_date", "period_total_return_pct"]),
    ]:
        assert _bag(block(spark, sf001)) == _bag(summary.select("coin_id", *cols)), block.__name__


def test_endpoints_agree(spark, sf001):
    a = blocks.attach_endpoints(spark, sf001).select("coin_id", "first_close", "last_close")
    assert _bag(blocks.distinct_endpoints(spark, sf001)) == _bag(a)


def test_windows_and_filters_match_the_marts(spark, sf001):
    vol = jobs.mart_price_volatility(spark, sf001)
    assert _bag(blocks.volatility_rank(spark, sf001)) == _bag(
        vol.select("coin_id", "date", "intraday_range_pct", "daily_volatility_rank"))
    assert blocks.filter_has_return(spark, sf001).count() == vol.count()
    daily = jobs.mart_daily_returns(spark, sf001)
    assert _bag(blocks.cumulative_return(spark, sf001)) == _bag(
        daily.select("coin_id", "date", "daily_return_pct", "cumulative_return_pct"))
    assert blocks.filter_valid_candles(spark, sf001).count() == jobs.stg_prices(spark, sf001).count()
    assert _bag(blocks.raw_prices(spark, sf001)) == _bag(jobs.extract_historical_prices(spark, sf001))


def test_sources_and_sinks_round_trip(spark, sf0001):
    raw = RawTables(spark, sf0001).historical_prices
    assert _bag(blocks.load_raw_csv(spark, sf0001)) == _bag(raw)
    lines = [r["value"] for r in blocks.write_raw_csv(spark, sf0001).collect()]
    assert lines[0].startswith("coin_id,date,open_usd") or "coin_id,date,open_usd,high_usd" in lines
    assert blocks.scan_table(spark, sf0001).count() == raw.count()
    assert _bag(blocks.publish_table(spark, sf0001)) == _bag(jobs.mart_coin_summary(spark, sf0001))
    assert _bag(blocks.publish_view(spark, sf0001)) == _bag(jobs.stg_prices(spark, sf0001))
    dropped = raw.where(F.col("close_usd").isNull() | F.isnan("close_usd")).count()
    assert blocks.drop_null_close(spark, sf0001).count() == raw.count() - dropped


def test_log_growth_round_trip(spark, sf0001):
    for r in blocks.log_growth(spark, sf0001).collect():
        expected = r["daily_return_pct"] or 0.0
        if expected < -100:
            assert r["log_growth"] is None
        else:
            assert abs(r["return_again_pct"] - expected) <= 1e-9 * max(1.0, abs(expected))


def test_ingest_counts_total_the_runs(spark, sf001):
    runs = jobs.extraction_counts(spark, sf001).agg(F.sum("saved")).first()[0]
    assert blocks.ingest_counts(spark, sf001).first()["saved"] == runs


def test_text_blocks_by_value(spark, sf0001):
    for r in blocks.lower_id(spark, sf0001).collect():
        assert r["lower_id"] == (r["coin_id"] and r["coin_id"].lower())
    for r in blocks.upper_symbol(spark, sf0001).collect():
        assert r["upper_symbol"] == (r["symbol"] and r["symbol"].upper())
    for r in blocks.title_name(spark, sf0001).collect():
        words = (r["name"] or "").split(" ")
        assert (r["title_name"] or "") == " ".join(w[:1].upper() + w[1:].lower() for w in words)
    for r in blocks.strip_html(spark, sf0001).collect():
        assert r["stripped"] == (r["description"] and re.sub("<[^>]+>", "", r["description"]))


def test_number_and_time_blocks_by_value(spark, sf0001):
    for r in blocks.safe_divide(spark, sf0001).join(jobs.stg_prices(spark, sf0001), ["coin_id", "date", "open_usd"]).collect():
        expected = (r["high_usd"] - r["low_usd"]) / r["open_usd"] if r["open_usd"] else None
        assert r["range_over_open"] == expected
    for r in blocks.round_metric(spark, sf0001).collect():
        for n in (6, 4, 2, 0):
            step = Decimal(1).scaleb(-n)
            assert r[f"close_{n}dp"] == float(Decimal(repr(r["close_usd"])).quantize(step, ROUND_HALF_UP))
    for r in blocks.epoch_ms_to_date(spark, sf0001).collect():
        assert r["date"] == (datetime(1970, 1, 1) + timedelta(milliseconds=r["ts_ms"])).date()
    for r in blocks.stamp_extracted_at(spark, sf0001).collect():
        assert r["extracted_at"] == (r["fetched_at"] and r["fetched_at"].replace(microsecond=0))


def test_previous_rows_by_value(spark, sf0001):
    for block, value in [(blocks.lag_close, "close_usd"), (blocks.lag_volume, "volume_usd")]:
        rows = sorted(block(spark, sf0001).collect(), key=lambda r: (r["coin_id"], r["date"]))
        previous = next(name for name in rows[0].asDict() if name.startswith("prev"))
        for before, row in zip([None, *rows], rows):
            same_coin = before is not None and before["coin_id"] == row["coin_id"]
            assert row[previous] == (before[value] if same_coin else None)
