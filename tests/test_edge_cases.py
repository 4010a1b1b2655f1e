"""Semantics on small hand-built tables. All rows here are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricelake.operators import analytics, comovement, marts, quality, series, staging, versions
from pricelake.sources import payloads
from pricelake.sources.schemas import API_PAYLOADS, COIN_METADATA, HISTORICAL_PRICES

NAN = float("nan")
T0 = dt.datetime(2026, 7, 1, 0, 0, 0)


def D(s):
    return dt.date.fromisoformat(s)


def prices(spark, rows):
    """rows: (coin, date, open, high, low, close, volume, cap, extracted_at)."""
    return spark.createDataFrame(rows, HISTORICAL_PRICES)


def candle(coin, day, close, high=None, low=None, open_=None, volume=1.0, cap=1.0, at=T0):
    high = close if high is None else high
    low = close if low is None else low
    open_ = close if open_ is None else open_
    return (coin, D(day), open_, high, low, close, volume, cap, at)


def metadata(spark, rows):
    return spark.createDataFrame(rows, COIN_METADATA)


def returns_of(spark, rows):
    return series.int_daily_returns(staging.stg_prices(versions.current_candles(prices(spark, rows))))


def test_latest_load_wins_and_ties_pick_greatest_close(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [
        candle("Abc", "2026-01-01", 10.0, at=T0),
        candle("abc", "2026-01-01", 12.0, at=later),
        candle("ABC", "2026-01-01", 11.0, at=later),
        candle("abc", "2026-01-01", 11.0, at=later),
        candle("abc", "2026-01-02", NAN, at=T0),
        candle("abc", "2026-01-02", 5.0, at=T0),
    ]
    got = {r["date"]: r for r in versions.current_candles(prices(spark, rows)).collect()}
    assert got[D("2026-01-01")]["close_usd"] == 12.0
    assert got[D("2026-01-01")]["coin_id"] == "abc"
    # NaN counts as NULL, and NULL ranks lowest among ties.
    assert got[D("2026-01-02")]["close_usd"] == 5.0


def test_nan_is_null_in_output(spark):
    rows = [("x", D("2026-01-01"), NAN, 2.0, 1.0, 1.5, NAN, None, T0)]
    got = versions.current_candles(prices(spark, rows)).first()
    assert got["open_usd"] is None and got["volume_usd"] is None and got["market_cap_usd"] is None


def test_validation_is_narrow_and_rejections_have_reasons(spark):
    rows = [
        candle("c", "2026-01-01", 0.0),
        candle("c", "2026-01-02", -1.0),
        candle("c", "2026-01-03", None),
        candle("c", "2026-01-04", 5.0, high=4.0, low=6.0),
        ("c", D("2026-01-05"), 5.0, None, 4.0, 5.0, 1.0, 1.0, T0),
        candle("c", "2026-01-06", 5.0, open_=0.0, high=6.0, low=4.0),
        candle("c", "2026-01-07", 7.0, high=6.0, low=4.0, open_=-3.0),
    ]
    current = versions.current_candles(prices(spark, rows))
    kept = {r["date"]: r for r in staging.stg_prices(current).collect()}
    assert set(kept) == {D("2026-01-06"), D("2026-01-07")}
    assert kept[D("2026-01-06")]["intraday_range_pct"] is None
    assert kept[D("2026-01-07")]["intraday_range_pct"] == round((6.0 - 4.0) / -3.0 * 100, 4)
    reasons = {r["date"]: r["reason"] for r in staging.rejected_candles(current).collect()}
    assert reasons == {
        D("2026-01-01"): "close_not_positive",
        D("2026-01-02"): "close_not_positive",
        D("2026-01-03"): "null_close",
        D("2026-01-04"): "high_below_low",
        D("2026-01-05"): "null_high_or_low",
    }


def test_returns_bridge_gaps_flat_rows_and_compounding(spark):
    rows = [
        candle("a", "2026-01-01", 100.0),
        candle("a", "2026-01-05", 110.0),
        candle("a", "2026-01-06", 0.0),  # dropped by validation; the next return bridges it
        candle("a", "2026-01-09", 99.0),
        candle("a", "2026-01-10", 99.0),
    ]
    ret = returns_of(spark, rows)
    daily = {r["date"]: r for r in marts.mart_daily_returns(ret, metadata(spark, [])).collect()}
    assert [daily[D(d)]["cumulative_return_pct"] for d in ["2026-01-01", "2026-01-05", "2026-01-09"]] == [0.0, 10.0, -1.0]
    assert daily[D("2026-01-09")]["daily_return_pct"] == -10.0
    flat = daily[D("2026-01-10")]
    assert flat["daily_return_pct"] == 0.0 and flat["is_up_day"] is None
    summary = marts.mart_coin_summary(ret, metadata(spark, [])).first()
    assert summary["up_days"] == 1 and summary["down_days"] == 1 and summary["trading_days"] == 4
    assert summary["period_total_return_pct"] == -1.0


def test_cumulative_stays_at_minus_100_after_a_total_loss(spark):
    rows = [candle("z", "2026-01-01", 1e9), candle("z", "2026-01-02", 1e-3), candle("z", "2026-01-03", 2e-3)]
    daily = marts.mart_daily_returns(returns_of(spark, rows), metadata(spark, [])).orderBy("date").collect()
    assert [r["cumulative_return_pct"] for r in daily] == [0.0, -100.0, -100.0]


def test_one_row_coin(spark):
    ret = returns_of(spark, [candle("solo", "2026-01-01", 3.0)])
    s = marts.mart_coin_summary(ret, metadata(spark, [])).first()
    assert s["avg_daily_return_pct"] is None and s["stddev_daily_return_pct"] is None
    assert s["up_days"] == 0 and s["down_days"] == 0 and s["period_total_return_pct"] == 0.0
    assert marts.mart_price_volatility(ret).count() == 0


def test_volatility_rank_ties_leave_gaps_and_null_ranges_last(spark):
    rows = []
    for coin, rng in [("a", 2.0), ("b", 2.0), ("c", 1.0)]:
        rows += [candle(coin, "2026-01-01", 10.0), candle(coin, "2026-01-02", 10.0, high=10.0 + rng, low=10.0)]
    rows += [candle("d", "2026-01-01", 10.0), candle("d", "2026-01-02", 10.0, open_=0.0, high=99.0, low=1.0)]
    vol = {r["coin_id"]: r["daily_volatility_rank"] for r in marts.mart_price_volatility(returns_of(spark, rows)).collect()}
    assert vol == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_rolling_frames_count_rows_and_evict(spark):
    rows = [candle("r", (D("2026-01-01") + dt.timedelta(days=3 * i)).isoformat(), 100.0 + (i % 5)) for i in range(40)]
    ret = returns_of(spark, rows)
    vol = marts.mart_price_volatility(ret).orderBy("date").collect()
    returns = [r["daily_return_pct"] for r in ret.orderBy("date").collect()][1:]
    last = returns[-30:]
    mean = sum(last) / 30
    sd = math.sqrt(sum((x - mean) ** 2 for x in last) / 29)
    assert vol[-1]["rolling_30d_volatility"] == pytest.approx(round(sd, 4), abs=1e-4)
    assert vol[0]["rolling_7d_volatility"] is None


@pytest.mark.parametrize(
    "age,status",
    [(25 * 3600, "pass"), (25 * 3600 + 1, "warn"), (49 * 3600, "warn"), (49 * 3600 + 1, "error"), (-60, "pass")],
)
def test_freshness_boundaries(spark, age, status):
    as_of = dt.datetime(2026, 7, 5, 12, 0, 0)
    rows = [candle("f", "2026-07-01", 1.0, at=as_of - dt.timedelta(seconds=age))]
    got = quality.source_freshness({"historical_prices": prices(spark, rows)}, as_of).first()
    assert got["age_seconds"] == age and got["status"] == status


def test_freshness_of_empty_table_is_error(spark):
    got = quality.source_freshness({"coin_metadata": metadata(spark, [])}, "2026-07-05 12:00:00").first()
    assert got["max_loaded_at"] is None and got["status"] == "error"


def test_text_standardisation(spark):
    rows = [("USD-Coin", " abc", "ÉCOLE usd-coin  x", None, "<b>x</b>&nbsp;<a hre", None, None, None, T0)]
    got = staging.stg_coins(versions.latest_coin_metadata(metadata(spark, rows))).first()
    assert got["coin_id"] == "usd-coin"
    assert got["symbol"] == " ABC"
    assert got["name"] == "École Usd-coin  X"
    assert got["description"] == "x&nbsp;<a hre"


def test_utc_dates_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ms = int(dt.datetime(2026, 3, 8, 23, 59, 59, 999000, tzinfo=dt.timezone.utc).timestamp() * 1000)
        got = spark.range(1).select(payloads.epoch_ms_to_date(F.lit(ms)).alias("d")).first()["d"]
        assert got == D("2026-03-08")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _payload_rows(spark, rows):
    return spark.createDataFrame(
        [(i, 1, c, k, b, T0) for i, (c, k, b) in enumerate(rows)], API_PAYLOADS
    )


def test_malformed_payloads_are_quarantined_not_fatal(spark):
    # Made-up response bodies, some deliberately broken.
    rows = [
        ("a", "metadata", '{"symbol": "a", "name": "A", "description": {}, "links": {"homepage": []}}'),
        ("a", "ohlc", "[[1, 1, 2, 0.5, 1.5], [2, 1, 2, 0.5]]"),
        ("a", "ohlc", "[[1, 1, 2"),
        ("a", "market_chart", '{"total_volumes": [[1, 2]]}'),
        ("a", "ohlc", '{"not": "an array"}'),
        ("a", "ohlc", "[]"),
        ("a", "market_chart", '{"total_volumes": [[1, 2]], "market_caps": [["x", 3]]}'),
        ("a", "metadata", '{"id": "a", "symbol": "a", "name": "A", "description": {"en": ""}, "links": {"homepage": null}}'),
        ("a", "weird", "{}"),
    ]
    got = {r["payload_id"]: r["reason"] for r in payloads.payload_quarantine(_payload_rows(spark, rows)).collect()}
    assert got == {0: "missing_field", 1: "bad_shape", 2: "invalid_json", 3: "missing_field", 4: "invalid_json",
                   6: "bad_shape", 8: "unknown_kind"}


def test_chart_last_entry_wins_even_when_null(spark):
    day = 86400000 * 20000
    body = '{"total_volumes": [[%d, 5], [%d, null]], "market_caps": [[%d, 7], [%d, 8]]}' % (day, day + 5, day + 9, day + 1)
    pts = payloads.explode_market_chart(_payload_rows(spark, [("a", "market_chart", body)]))
    vals = {r["metric"]: (r["value"], r["points"]) for r in payloads.daily_chart_values(pts).collect()}
    assert vals == {"total_volumes": (None, 2), "market_caps": (8.0, 2)}


def test_drawdown_streaks_and_all_time_highs(spark):
    closes = [10, 12, 12, 9, 6, 8, 13, 13]
    rows = [candle("d", (D("2026-01-01") + dt.timedelta(days=i)).isoformat(), float(c)) for i, c in enumerate(closes)]
    staged = staging.stg_prices(versions.current_candles(prices(spark, rows)))
    dd = analytics.max_drawdown(staged).first()
    assert dd["max_drawdown_pct"] == 50.0
    assert dd["peak_date"] == D("2026-01-03") and dd["trough_date"] == D("2026-01-05")
    highs = [r["date"] for r in analytics.all_time_high_events(staged).orderBy("date").collect()]
    assert highs == [D("2026-01-02"), D("2026-01-07")]
    st = analytics.up_down_streaks(series.int_daily_returns(staged)).first()
    assert (st["longest_up_streak"], st["longest_down_streak"], st["current_streak"]) == (2, 2, 0)
    assert st["down_streak_start"] == D("2026-01-04")


def test_calendar_fill_carries_last_close(spark):
    rows = [candle("g", "2026-01-01", 1.0), candle("g", "2026-01-04", 2.0)]
    staged = staging.stg_prices(versions.current_candles(prices(spark, rows)))
    got = [(r["date"], r["close_usd"], r["is_filled"]) for r in analytics.calendar_filled_closes(staged).orderBy("date").collect()]
    assert got == [(D("2026-01-01"), 1.0, False), (D("2026-01-02"), 1.0, True), (D("2026-01-03"), 1.0, True),
                   (D("2026-01-04"), 2.0, False)]


def test_ewma_matches_recursion(spark):
    closes = [100, 101, 99, 103, 102, 108, 104]
    rows = [candle("e", (D("2026-01-01") + dt.timedelta(days=i)).isoformat(), float(c)) for i, c in enumerate(closes)]
    ret = returns_of(spark, rows)
    got = [r["ewma_volatility"] for r in analytics.ewma_volatility(ret).orderBy("date").collect()]
    rs = [r["daily_return_pct"] for r in ret.orderBy("date").collect()][1:]
    v, expected = None, []
    for r in rs:
        v = r * r if v is None else 0.94 * v + 0.06 * r * r
        expected.append(round(math.sqrt(v), 4))
    assert got == pytest.approx(expected, abs=1e-9)


def test_weekly_candles_run_monday_to_sunday(spark):
    rows = [candle("w", d, c, open_=o) for d, c, o in
            [("2026-01-04", 1.0, None), ("2026-01-05", 2.0, 1.5), ("2026-01-11", 3.0, 2.5), ("2026-01-12", 4.0, 3.5)]]
    rows[1] = ("w", D("2026-01-05"), None, 2.0, 2.0, 2.0, None, 1.0, T0)
    staged = staging.stg_prices(versions.current_candles(prices(spark, rows)))
    got = {r["week_start"]: (r["open_usd"], r["close_usd"], r["row_count"], r["volume_usd"])
           for r in analytics.weekly_candles(staged).collect()}
    assert got == {D("2025-12-29"): (1.0, 1.0, 1, 1.0), D("2026-01-05"): (None, 3.0, 2, 1.0),
                   D("2026-01-12"): (3.5, 4.0, 1, 1.0)}


def test_metadata_history_reopens_a_changed_back_value(spark):
    def load(h, name):
        return ("m", "M", name, 1, None, None, None, None, T0 + dt.timedelta(hours=h))

    hist = versions.coin_metadata_history(metadata(spark, [load(0, "A"), load(1, "A"), load(2, "B"), load(3, "A")]))
    got = [(r["name"], r["valid_from"].hour, r["is_current"]) for r in hist.orderBy("valid_from").collect()]
    assert got == [("A", 0, False), ("B", 2, False), ("A", 3, True)]


def test_a_coin_that_never_moves_has_a_beta_and_no_correlation(spark):
    days = [(D("2026-01-01") + dt.timedelta(days=i)).isoformat() for i in range(25)]
    rows = [candle("ref", day, 100.0 + i % 3) for i, day in enumerate(days)]
    rows += [candle("flat", day, 1.0) for day in days] + [candle("same", day, 10.0 + i % 3 / 10) for i, day in enumerate(days)]
    got = {r["coin_id"]: r[1:] for r in comovement.beta_to_reference(returns_of(spark, rows), "ref").collect()}
    assert got == {"flat": (24, 0.0, None), "same": (24, 1.0, 1.0)}
    others = comovement.beta_to_reference(returns_of(spark, rows), "flat").collect()
    assert {tuple(r) for r in others} == {("ref", 24, None, None), ("same", 24, None, None)}
