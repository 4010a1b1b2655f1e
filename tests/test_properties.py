"""Laws of the model chain on generated candle sets (made-up data)."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelake.operators import marts, series, staging, versions
from pricelake.sources.schemas import COIN_METADATA, HISTORICAL_PRICES

T0 = dt.datetime(2026, 7, 1)
DAY0 = dt.date(2026, 1, 1)

price = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-5, max_value=500))
candle = st.tuples(
    st.sampled_from(["aa", "Aa", "bb", "cc"]),
    st.integers(min_value=0, max_value=40),
    price,
    st.floats(min_value=0.5, max_value=500),
    st.floats(min_value=0.1, max_value=400),
    price,
    st.integers(min_value=0, max_value=3),
)


def _frame(spark, rows, partitions):
    data = [
        (c, DAY0 + dt.timedelta(days=d), o, h, lo, cl, 10.0, 1.0, T0 + dt.timedelta(hours=k))
        for c, d, o, h, lo, cl, k in rows
    ]
    return spark.createDataFrame(data, HISTORICAL_PRICES).repartition(partitions)


def _bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def _returns(prices):
    return series.int_daily_returns(staging.stg_prices(versions.current_candles(prices)))


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=st.lists(candle, min_size=1, max_size=40), seed=st.integers(1, 4))
def test_results_ignore_row_order_and_partitioning(spark, rows, seed):
    a = _returns(_frame(spark, rows, 1))
    b = _returns(_frame(spark, list(reversed(rows)), seed + 1))
    assert _bag(a) == _bag(b)


@SETTINGS
@given(rows=st.lists(candle, min_size=1, max_size=40))
def test_coins_do_not_affect_each_other(spark, rows):
    full = _returns(_frame(spark, rows, 2))
    alone = _returns(_frame(spark, [r for r in rows if r[0].lower() == "aa"], 2))
    assert _bag(full.where("coin_id = 'aa'")) == _bag(alone)


@SETTINGS
@given(rows=st.lists(candle, min_size=1, max_size=40))
def test_summary_and_volatility_laws(spark, rows):
    returns = _returns(_frame(spark, rows, 2))
    coins = spark.createDataFrame([], COIN_METADATA)
    for r in marts.mart_coin_summary(returns, coins).collect():
        assert r["up_days"] + r["down_days"] <= r["trading_days"] - 1
        if r["trading_days"] == 1:
            assert r["period_total_return_pct"] == 0.0 and r["avg_daily_return_pct"] is None
    daily = Counter(r["coin_id"] for r in marts.mart_daily_returns(returns, coins).collect())
    vol = Counter(r["coin_id"] for r in marts.mart_price_volatility(returns).collect())
    assert all(vol[c] == n - 1 for c, n in daily.items())
