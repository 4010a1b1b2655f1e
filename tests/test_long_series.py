"""Means and variances of made-up series with very large values or very many rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from pricelake.functions.columns import exact_mean
from pricelake.operators import analytics


def test_mean_counts_values_of_any_size(spark):
    rows = spark.createDataFrame([(1, 1e35), (1, 1.0), (2, 3e32), (3, 0.1), (3, 0.2), (3, None), (4, None)], "k int, r double")
    means = {r["k"]: r["m"] for r in rows.groupBy("k").agg(exact_mean(F.col("r")).alias("m")).collect()}
    assert means == {1: 5e34, 2: 3e32, 3: 0.15, 4: None}


def test_weighted_volatility_follows_the_recursion_in_a_long_series(spark):
    n = 15_000
    returns = np.round(np.random.default_rng(5).normal(0, 3, n), 4)
    returns[6_000:9_000] = 0.0
    day = dt.date(1980, 1, 1)
    rows = [("a", day + dt.timedelta(days=i), float(r)) for i, r in enumerate(returns)]
    frame = spark.createDataFrame(rows, "coin_id string, date date, daily_return_pct double")
    found = [r["ewma_volatility"] for r in analytics.ewma_volatility(frame).orderBy("date").collect()]
    v = returns[0] ** 2
    for i, r in enumerate(returns):
        v = v if i == 0 else 0.94 * v + 0.06 * r**2
        assert abs(found[i] - v**0.5) < 1e-4
