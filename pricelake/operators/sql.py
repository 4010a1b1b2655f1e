"""Independent SQL statements (DuckDB dialect) for the model chain and its reports.

Each constant states what one result holds, written independently of the
DataFrame code, over the raw tables registered as views under their own
names. Tests run both and compare. Rounding goes through the decimal text of
the double, which is how Spark rounds half away from zero.
"""

from __future__ import annotations


def r(expr: str, scale: int) -> str:
    """Round half away from zero on the shortest decimal text of a double."""
    return f"CAST(CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {scale}) AS VARCHAR) AS DOUBLE)"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


_PRICES = ["open_usd", "high_usd", "low_usd", "close_usd", "volume_usd", "market_cap_usd"]

CURRENT_CANDLES = f"""
SELECT coin_id, date, {", ".join(_PRICES)}, extracted_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY coin_id, date
    ORDER BY extracted_at DESC, close_usd DESC NULLS LAST, open_usd DESC NULLS LAST,
             high_usd DESC NULLS LAST, low_usd DESC NULLS LAST, volume_usd DESC NULLS LAST,
             market_cap_usd DESC NULLS LAST) AS rn
  FROM (SELECT lower(coin_id) AS coin_id, date, {", ".join(_nan(c) for c in _PRICES)}, extracted_at
        FROM historical_prices)
) WHERE rn = 1
"""

CURRENT_METADATA = """
SELECT coin_id, symbol, name, market_cap_rank, description, genesis_date, hashing_algorithm, homepage, extracted_at
FROM (
  SELECT lower(coin_id) AS coin_id, symbol, name, market_cap_rank, description, genesis_date,
         hashing_algorithm, homepage, extracted_at,
         row_number() OVER (
           PARTITION BY lower(coin_id)
           ORDER BY extracted_at DESC, symbol DESC NULLS LAST, name DESC NULLS LAST,
                    market_cap_rank DESC NULLS LAST, description DESC NULLS LAST,
                    genesis_date DESC NULLS LAST, hashing_algorithm DESC NULLS LAST,
                    homepage DESC NULLS LAST) AS rn
  FROM coin_metadata
) WHERE rn = 1
"""

_TITLE = (
    "CASE WHEN name IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(name), ' '), "
    "lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') END"
)

STG_COINS = f"""
SELECT coin_id, upper(symbol) AS symbol, {_TITLE} AS name, market_cap_rank,
       regexp_replace(description, '<[^>]+>', '', 'g') AS description,
       genesis_date, hashing_algorithm, homepage, extracted_at
FROM current_metadata
"""

STG_PRICES = f"""
SELECT coin_id, date, {", ".join(_PRICES)},
       {r("high_usd - low_usd", 6)} AS intraday_range_usd,
       {r("(high_usd - low_usd) / NULLIF(open_usd, 0) * 100", 4)} AS intraday_range_pct,
       extracted_at
FROM current_candles
WHERE close_usd > 0 AND high_usd >= low_usd
"""

REJECTED_CANDLES = """
SELECT coin_id, date, close_usd, high_usd, low_usd,
       CASE WHEN close_usd IS NULL THEN 'null_close'
            WHEN close_usd <= 0 THEN 'close_not_positive'
            WHEN high_usd IS NULL OR low_usd IS NULL THEN 'null_high_or_low'
            ELSE 'high_below_low' END AS reason
FROM current_candles
WHERE NOT coalesce(close_usd > 0 AND high_usd >= low_usd, false)
"""

INT_DAILY_RETURNS = f"""
SELECT coin_id, date, open_usd, high_usd, low_usd, close_usd, volume_usd, market_cap_usd, intraday_range_pct,
       prev_close_usd, prev_volume_usd,
       {r("(close_usd - prev_close_usd) / NULLIF(prev_close_usd, 0) * 100", 4)} AS daily_return_pct,
       CASE WHEN close_usd > prev_close_usd THEN true WHEN close_usd < prev_close_usd THEN false END AS is_up_day,
       {r("(volume_usd - prev_volume_usd) / NULLIF(prev_volume_usd, 0) * 100", 4)} AS volume_change_pct
FROM (
  SELECT *, lag(close_usd) OVER w AS prev_close_usd, lag(volume_usd) OVER w AS prev_volume_usd
  FROM stg_prices WINDOW w AS (PARTITION BY coin_id ORDER BY date)
)
"""

MART_COIN_SUMMARY = f"""
SELECT s.coin_id, c.name, c.symbol, c.market_cap_rank, c.genesis_date, first_date, last_date, trading_days,
       period_low_usd, period_high_usd, avg_close_usd, avg_daily_return_pct, stddev_daily_return_pct,
       best_day_return_pct, worst_day_return_pct, up_days, down_days, avg_daily_volume_usd,
       max_daily_volume_usd,
       {r("(last_close - first_close) / NULLIF(first_close, 0) * 100", 2)} AS period_total_return_pct
FROM (
  SELECT coin_id, min(date) AS first_date, max(date) AS last_date, count(*) AS trading_days,
         {r("min(low_usd)", 4)} AS period_low_usd, {r("max(high_usd)", 4)} AS period_high_usd,
         {r("avg(close_usd)", 4)} AS avg_close_usd,
         {r("avg(CAST(daily_return_pct AS DECIMAL(38,4)))", 4)} AS avg_daily_return_pct,
         {r("stddev_samp(daily_return_pct)", 4)} AS stddev_daily_return_pct,
         {r("max(daily_return_pct)", 4)} AS best_day_return_pct,
         {r("min(daily_return_pct)", 4)} AS worst_day_return_pct,
         count(*) FILTER (WHERE is_up_day) AS up_days,
         count(*) FILTER (WHERE NOT is_up_day) AS down_days,
         {r("avg(volume_usd)", 0)} AS avg_daily_volume_usd, {r("max(volume_usd)", 0)} AS max_daily_volume_usd,
         arg_min(close_usd, date) AS first_close, arg_max(close_usd, date) AS last_close
  FROM int_daily_returns GROUP BY coin_id
) s LEFT JOIN stg_coins c USING (coin_id)
"""

MART_DAILY_RETURNS = f"""
SELECT d.date, d.coin_id, c.name, c.symbol, c.market_cap_rank, open_usd, high_usd, low_usd, close_usd,
       volume_usd, market_cap_usd, intraday_range_pct, daily_return_pct, is_up_day, volume_change_pct,
       {r("(f - 1) * 100", 4)} AS cumulative_return_pct
FROM (
  SELECT *, product(1 + coalesce(daily_return_pct, 0) / 100) OVER (
      PARTITION BY coin_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM int_daily_returns
) d LEFT JOIN stg_coins c USING (coin_id)
"""

MART_PRICE_VOLATILITY = f"""
SELECT coin_id, date, close_usd, daily_return_pct, intraday_range_pct,
       {r("stddev_samp(daily_return_pct) OVER w7", 4)} AS rolling_7d_volatility,
       {r("stddev_samp(daily_return_pct) OVER w30", 4)} AS rolling_30d_volatility,
       {r("avg(CAST(daily_return_pct AS DECIMAL(38,4))) OVER w7", 4)} AS rolling_7d_avg_return,
       CAST(rank() OVER (PARTITION BY date ORDER BY intraday_range_pct DESC NULLS LAST) AS INTEGER)
         AS daily_volatility_rank
FROM int_daily_returns
WHERE daily_return_pct IS NOT NULL
WINDOW w7 AS (PARTITION BY coin_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY coin_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

# The layers in dependency order; a query names the ones it reads.
LAYERS = {
    "current_candles": CURRENT_CANDLES,
    "current_metadata": CURRENT_METADATA,
    "stg_coins": STG_COINS,
    "stg_prices": STG_PRICES,
    "int_daily_returns": INT_DAILY_RETURNS,
    "mart_coin_summary": MART_COIN_SUMMARY,
    "mart_daily_returns": MART_DAILY_RETURNS,
    "mart_price_volatility": MART_PRICE_VOLATILITY,
}


def with_layers(select: str) -> str:
    """A complete statement: every layer as a CTE, then ``select``."""
    ctes = ",\n".join(f"{name} AS ({body})" for name, body in LAYERS.items())
    stripped = select.lstrip()
    if stripped[:4].upper() == "WITH":
        return f"WITH {ctes},\n{stripped[4:]}"
    return f"WITH {ctes}\n{select}"


TOP_PERFORMERS = with_layers(
    """
SELECT CAST(row_number() OVER (ORDER BY period_total_return_pct DESC NULLS LAST, coin_id) AS INTEGER) AS position,
       coin_id, name, symbol, period_total_return_pct
FROM mart_coin_summary
ORDER BY period_total_return_pct DESC NULLS LAST, coin_id LIMIT 5
"""
)

RISK_VS_RETURN = with_layers(
    """
SELECT coin_id, name, avg_daily_return_pct, stddev_daily_return_pct, period_total_return_pct
FROM mart_coin_summary
"""
)

VOLATILITY_HISTORY = with_layers(
    """
SELECT coin_id, date, rolling_30d_volatility, rolling_7d_volatility
FROM mart_price_volatility
WHERE coin_id IN (SELECT coin_id FROM stg_coins WHERE symbol = 'QVX')
"""
)

CHECK_UNIQUE = """
SELECT coin_id, count(*) AS occurrences FROM coin_metadata
WHERE coin_id IS NOT NULL GROUP BY coin_id HAVING count(*) > 1
"""

_AS_OF = "TIMESTAMP '2026-07-05 12:00:00'"


def _grade(age: str) -> str:
    return f"CASE WHEN {age} IS NULL OR {age} > 176400 THEN 'error' WHEN {age} > 90000 THEN 'warn' ELSE 'pass' END"


SOURCE_FRESHNESS = f"""
SELECT table_name, max_loaded_at, age_seconds, {_grade("age_seconds")} AS status FROM (
  SELECT table_name, max_loaded_at, date_diff('second', max_loaded_at, {_AS_OF}) AS age_seconds FROM (
    SELECT 'coin_metadata' AS table_name, max(extracted_at) AS max_loaded_at FROM coin_metadata
    UNION ALL
    SELECT 'historical_prices', max(extracted_at) FROM historical_prices))
"""

STALE_COINS = f"""
SELECT coin_id, last_date, last_extracted_at, age_seconds, {_grade("age_seconds")} AS status FROM (
  SELECT lower(coin_id) AS coin_id, max(date) AS last_date, max(extracted_at) AS last_extracted_at,
         date_diff('second', max(extracted_at), {_AS_OF}) AS age_seconds
  FROM historical_prices GROUP BY lower(coin_id))
"""

DUPLICATE_LOAD_ROWS = """
SELECT coin_id, date, extracted_at, count(*) AS row_count,
       count(DISTINCT (open_usd, high_usd, low_usd, close_usd, volume_usd, market_cap_usd)) AS distinct_versions
FROM historical_prices GROUP BY coin_id, date, extracted_at HAVING count(*) > 1
"""

REFERENTIAL_INTEGRITY_REPORT = with_layers(
    """
SELECT DISTINCT coin_id, 'prices_without_metadata' AS issue FROM stg_prices
WHERE coin_id NOT IN (SELECT coin_id FROM stg_coins)
UNION ALL
SELECT DISTINCT coin_id, 'metadata_without_prices' FROM stg_coins
WHERE coin_id NOT IN (SELECT coin_id FROM stg_prices)
"""
)

DATE_GAP_REPORT = with_layers(
    """
SELECT coin_id, min(date) AS first_date, max(date) AS last_date, count(*) AS row_count,
       (date_diff('day', min(date), max(date)) + 1 - count(*)) AS missing_days,
       max(gap) AS max_gap_days
FROM (SELECT coin_id, date, date_diff('day', lag(date) OVER (PARTITION BY coin_id ORDER BY date), date) AS gap
      FROM stg_prices)
GROUP BY coin_id
"""
)

DAILY_MARKET_BREADTH = with_layers(
    f"""
SELECT date, count(*) AS coins,
       count(*) FILTER (WHERE is_up_day) AS advancers,
       count(*) FILTER (WHERE NOT is_up_day) AS decliners,
       count(*) FILTER (WHERE daily_return_pct IS NOT NULL AND is_up_day IS NULL) AS unchanged,
       count(*) FILTER (WHERE daily_return_pct IS NULL) AS first_rows,
       {r("avg(CAST(daily_return_pct AS DECIMAL(38,4)))", 4)} AS avg_daily_return_pct
FROM int_daily_returns GROUP BY date
"""
)

MONTHLY_RETURNS = with_layers(
    f"""
SELECT coin_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS trading_days,
       {r("(product(1 + coalesce(daily_return_pct, 0) / 100) - 1) * 100", 4)} AS month_return_pct,
       max(high_usd) AS month_high_usd, min(low_usd) AS month_low_usd,
       arg_max(close_usd, date) AS last_close_usd
FROM int_daily_returns GROUP BY coin_id, date_trunc('month', date)
"""
)

WEEKLY_CANDLES = with_layers(
    """
SELECT coin_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
       arg_min_null(open_usd, date) AS open_usd,
       max(high_usd) AS high_usd, min(low_usd) AS low_usd, arg_max(close_usd, date) AS close_usd,
       sum(volume_usd) AS volume_usd, count(*) AS row_count
FROM stg_prices GROUP BY coin_id, date_trunc('week', date)
"""
)

ALL_TIME_HIGH_EVENTS = with_layers(
    """
SELECT coin_id, date, close_usd, previous_high_close_usd FROM (
  SELECT coin_id, date, close_usd,
         max(close_usd) OVER (PARTITION BY coin_id ORDER BY date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_high_close_usd
  FROM stg_prices)
WHERE close_usd > previous_high_close_usd
"""
)

ROLLING_SHARPE_30 = with_layers(
    f"""
SELECT coin_id, date, {r("m", 4)} AS rolling_30d_avg_return, {r("s", 4)} AS rolling_30d_volatility,
       {r("m / NULLIF(s, 0)", 4)} AS sharpe_30
FROM (SELECT coin_id, date,
             CAST(avg(CAST(daily_return_pct AS DECIMAL(38,4))) OVER w AS DOUBLE) AS m, stddev_samp(daily_return_pct) OVER w AS s
      FROM int_daily_returns WHERE daily_return_pct IS NOT NULL
      WINDOW w AS (PARTITION BY coin_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
"""
)

MARKET_CAP_DOMINANCE = with_layers(
    f"""
SELECT date, count(*) AS coins, sum(market_cap_usd) AS total_market_cap_usd,
       arg_min(coin_id, (-market_cap_usd, coin_id)) AS top_coin_id,
       {r("max(market_cap_usd) / sum(market_cap_usd) * 100", 4)} AS top_share_pct
FROM stg_prices WHERE market_cap_usd > 0 GROUP BY date
"""
)

CALENDAR_FILLED_CLOSES = with_layers(
    """
SELECT coin_id, d AS date, close_usd, d <> date AS is_filled FROM (
  SELECT coin_id, date, close_usd,
         CAST(unnest(generate_series(date, coalesce(lead(date) OVER (PARTITION BY coin_id ORDER BY date) - 1, date),
                                     INTERVAL 1 DAY)) AS DATE) AS d
  FROM stg_prices)
"""
)

PRICES_AS_KNOWN_AT = CURRENT_CANDLES.replace(
    "FROM historical_prices)", "FROM historical_prices WHERE extracted_at <= TIMESTAMP '2025-12-31 23:59:59')"
)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t, cols in [
        ("historical_prices", ["coin_id", "date", *_PRICES, "extracted_at"]),
        ("coin_metadata", ["coin_id", "symbol", "name", "market_cap_rank", "description", "genesis_date",
                           "hashing_algorithm", "homepage", "extracted_at"]),
        ("api_payloads", ["payload_id", "run_id", "coin_id", "kind", "body", "fetched_at"]),
        ("tracked_coins", ["coin_id", "added_at"]),
    ]
    for c in cols
)


def _nn(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS check_name, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {table}")


def _uq(table: str, column: str) -> str:
    return (f"SELECT '{table}', '{column}', 'unique', count(*) FROM "
            f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)")


QUALITY_REPORT = with_layers(
    "SELECT table_name, column_name, check_name, failures, "
    "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ("
    + " UNION ALL ".join(
        [
            *[_nn("coin_metadata", c) for c in ("coin_id", "symbol", "name")], _uq("coin_metadata", "coin_id"),
            *[_nn("historical_prices", c) for c in ("coin_id", "date", "close_usd")],
            *[_nn("stg_coins", c) for c in ("coin_id", "symbol", "name")], _uq("stg_coins", "coin_id"),
            *[_nn("stg_prices", c) for c in ("coin_id", "date", "close_usd")],
            *[_nn("mart_coin_summary", c) for c in ("coin_id", "trading_days")], _uq("mart_coin_summary", "coin_id"),
            *[_nn("mart_price_volatility", c) for c in ("coin_id", "date")],
            *[_nn("mart_daily_returns", c) for c in ("coin_id", "date")],
        ]
    )
    + ")"
)

SYMBOL_COLLISIONS = with_layers(
    """
SELECT symbol, count(*) AS coin_count, list_sort(list(coin_id)) AS coin_ids
FROM stg_coins WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1
"""
)

CANDLE_ANOMALY_REPORT = with_layers(
    """
SELECT coin_id, date, anomaly FROM (
  SELECT coin_id, date, 'open_missing' AS anomaly FROM stg_prices WHERE open_usd IS NULL
  UNION ALL SELECT coin_id, date, 'open_not_positive' FROM stg_prices WHERE open_usd <= 0
  UNION ALL SELECT coin_id, date, 'open_outside_range' FROM stg_prices
            WHERE open_usd > 0 AND (open_usd > high_usd OR open_usd < low_usd)
  UNION ALL SELECT coin_id, date, 'close_above_high' FROM stg_prices WHERE close_usd > high_usd
  UNION ALL SELECT coin_id, date, 'close_below_low' FROM stg_prices WHERE close_usd < low_usd
  UNION ALL SELECT coin_id, date, 'zero_volume' FROM stg_prices WHERE volume_usd = 0)
"""
)

LATE_REVISION_REPORT = """
SELECT coin_id, count(*) AS candles, count(*) FILTER (WHERE versions > 1) AS revised_candles,
       count(*) FILTER (WHERE first_loaded_at >= CAST(date + 3 AS TIMESTAMP)) AS late_candles,
       max(date_diff('day', date, CAST(first_loaded_at AS DATE))) AS max_first_load_delay_days
FROM (SELECT lower(coin_id) AS coin_id, date,
             count(DISTINCT (open_usd, high_usd, low_usd, close_usd, volume_usd, market_cap_usd)) AS versions,
             min(extracted_at) AS first_loaded_at
      FROM historical_prices GROUP BY lower(coin_id), date)
GROUP BY coin_id
"""

RANK_MOVERS = """
SELECT coin_id, arg_min(market_cap_rank, extracted_at) AS first_rank,
       arg_max(market_cap_rank, extracted_at) AS latest_rank,
       CAST(arg_min(market_cap_rank, extracted_at) - arg_max(market_cap_rank, extracted_at) AS INTEGER) AS rank_change,
       count(*) AS ranked_loads
FROM (SELECT * FROM (
        SELECT lower(coin_id) AS coin_id, extracted_at, market_cap_rank,
               row_number() OVER (PARTITION BY lower(coin_id), extracted_at
                 ORDER BY symbol DESC NULLS LAST, name DESC NULLS LAST, market_cap_rank DESC NULLS LAST,
                          description DESC NULLS LAST, genesis_date DESC NULLS LAST,
                          hashing_algorithm DESC NULLS LAST, homepage DESC NULLS LAST) AS rn
        FROM coin_metadata WHERE market_cap_rank IS NOT NULL) WHERE rn = 1)
GROUP BY coin_id
"""

DAILY_TOP_MOVERS = with_layers(
    """
SELECT date, side, CAST(position AS INTEGER) AS position, coin_id, daily_return_pct FROM (
  SELECT date, 'gainer' AS side, row_number() OVER (PARTITION BY date ORDER BY daily_return_pct DESC, coin_id)
         AS position, coin_id, daily_return_pct FROM int_daily_returns WHERE daily_return_pct IS NOT NULL
  UNION ALL
  SELECT date, 'loser', row_number() OVER (PARTITION BY date ORDER BY daily_return_pct ASC, coin_id),
         coin_id, daily_return_pct FROM int_daily_returns WHERE daily_return_pct IS NOT NULL)
WHERE position <= 5
"""
)

DAILY_VOLUME_LEADERS = with_layers(
    f"""
SELECT date, CAST(position AS INTEGER) AS position, coin_id, volume_usd,
       {r("volume_usd / NULLIF(total, 0) * 100", 4)} AS share_pct FROM (
  SELECT date, coin_id, volume_usd, sum(volume_usd) OVER (PARTITION BY date) AS total,
         row_number() OVER (PARTITION BY date ORDER BY volume_usd DESC, coin_id) AS position
  FROM stg_prices WHERE volume_usd IS NOT NULL)
WHERE position <= 10
"""
)

VOLUME_SPIKE_EVENTS = with_layers(
    f"""
SELECT coin_id, date, volume_usd, tr AS trailing_avg_volume_usd, {r("volume_usd / tr", 4)} AS volume_ratio
FROM (SELECT coin_id, date, volume_usd,
             avg(volume_usd) OVER w AS tr, count(volume_usd) OVER w AS n
      FROM int_daily_returns
      WINDOW w AS (PARTITION BY coin_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
WHERE n >= 3 AND volume_usd IS NOT NULL AND tr > 0 AND volume_usd > 3 * tr
"""
)

LATEST_MARKET_SNAPSHOT = with_layers(
    f"""
SELECT coin_id, name, symbol, market_cap_rank, date AS last_date, close_usd, market_cap_usd, daily_return_pct,
       cumulative_return_pct, {r("(close_usd - c7) / NULLIF(c7, 0) * 100", 4)} AS return_7_rows_pct
FROM (SELECT *, lag(close_usd, 7) OVER (PARTITION BY coin_id ORDER BY date) AS c7,
             row_number() OVER (PARTITION BY coin_id ORDER BY date DESC) AS rn
      FROM mart_daily_returns)
WHERE rn = 1
"""
)

_MAX_DRAWDOWN_BODY = f"""
WITH p AS (
  SELECT coin_id, date, close_usd,
         max(close_usd) OVER (PARTITION BY coin_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak
  FROM stg_prices),
d AS (SELECT *, (peak - close_usd) / peak * 100 AS dd FROM p),
t AS (SELECT coin_id, arg_max(date, (dd, -epoch(date))) AS trough_date, max(dd) AS max_dd FROM d GROUP BY coin_id)
SELECT t.coin_id, {r("t.max_dd", 4)} AS max_drawdown_pct,
       (SELECT max(d2.date) FROM d d2 WHERE d2.coin_id = t.coin_id AND d2.date <= t.trough_date
          AND d2.close_usd = (SELECT peak FROM d d3 WHERE d3.coin_id = t.coin_id AND d3.date = t.trough_date))
         AS peak_date,
       t.trough_date,
       (SELECT peak FROM d d3 WHERE d3.coin_id = t.coin_id AND d3.date = t.trough_date) AS peak_close_usd,
       (SELECT close_usd FROM d d3 WHERE d3.coin_id = t.coin_id AND d3.date = t.trough_date) AS trough_close_usd
FROM t
"""

MAX_DRAWDOWN = with_layers(_MAX_DRAWDOWN_BODY)

BETA_TO_REFERENCE_COIN = with_layers(
    f"""
WITH r AS (SELECT coin_id, date, daily_return_pct AS x FROM int_daily_returns WHERE daily_return_pct IS NOT NULL),
ref AS (SELECT date, x AS y FROM r WHERE coin_id = 'quorvex'),
j AS (SELECT r.coin_id, r.x, ref.y FROM r JOIN ref USING (date) WHERE r.coin_id <> 'quorvex')
SELECT coin_id, count(*) AS common_days,
       CASE WHEN count(*) >= 20 AND var_samp(y) > 0 THEN {r("covar_samp(x, y) / var_samp(y)", 4)} END AS beta,
       CASE WHEN count(*) >= 20 AND var_samp(y) > 0 AND var_samp(x) > 0 THEN {r("corr(x, y)", 4)} END AS correlation
FROM j GROUP BY coin_id
"""
)

RETURN_CORRELATION_PAIRS = with_layers(
    f"""
WITH top AS (SELECT coin_id FROM stg_coins WHERE market_cap_rank <= 50),
r AS (SELECT coin_id, date, daily_return_pct AS x FROM int_daily_returns
      WHERE daily_return_pct IS NOT NULL AND coin_id IN (SELECT coin_id FROM top))
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS common_days,
       CASE WHEN count(*) >= 20 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x)
            THEN {r("corr(a.x, b.x)", 4)} END AS correlation
FROM r a JOIN r b ON a.date = b.date AND a.coin_id < b.coin_id
GROUP BY a.coin_id, b.coin_id
"""
)

UP_DOWN_STREAKS = with_layers(
    """
WITH f AS (
  SELECT coin_id, date, is_up_day AS flag,
         CASE WHEN lag(is_up_day) OVER w IS NULL OR is_up_day IS NULL OR lag(is_up_day) OVER w <> is_up_day
              THEN 1 ELSE 0 END AS starts
  FROM int_daily_returns WINDOW w AS (PARTITION BY coin_id ORDER BY date)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY coin_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM f),
runs AS (SELECT coin_id, run, any_value(flag) AS flag, count(*) AS len, min(date) AS start, max(date) AS fin
         FROM g GROUP BY coin_id, run),
last AS (SELECT coin_id, arg_max(CASE WHEN flag IS NULL THEN 0 WHEN flag THEN len ELSE -len END, fin) AS cur
         FROM runs GROUP BY coin_id)
SELECT l.coin_id,
       coalesce(max(len) FILTER (WHERE flag), 0) AS longest_up_streak,
       arg_max(start, (len, -epoch(start))) FILTER (WHERE flag) AS up_streak_start,
       coalesce(max(len) FILTER (WHERE NOT flag), 0) AS longest_down_streak,
       arg_max(start, (len, -epoch(start))) FILTER (WHERE NOT flag) AS down_streak_start,
       any_value(l.cur) AS current_streak
FROM last l JOIN runs USING (coin_id) GROUP BY l.coin_id
"""
)

MOVING_AVERAGE_CROSSOVER_BACKTEST = with_layers(
    f"""
WITH s AS (
  SELECT coin_id, date, daily_return_pct AS r,
         CASE WHEN row_number() OVER w >= 7 THEN avg(close_usd) OVER (w ROWS 6 PRECEDING) END AS f,
         CASE WHEN row_number() OVER w >= 30 THEN avg(close_usd) OVER (w ROWS 29 PRECEDING) END AS sl
  FROM int_daily_returns WINDOW w AS (PARTITION BY coin_id ORDER BY date)),
p AS (SELECT *, CASE WHEN f > sl THEN 1 ELSE 0 END AS pos FROM s),
q AS (SELECT *, coalesce(lag(pos) OVER (PARTITION BY coin_id ORDER BY date), 0) AS prev FROM p)
SELECT coin_id, count(*) AS row_count,
       {r("(product(1 + coalesce(r, 0) * prev / 100) - 1) * 100", 4)} AS strategy_return_pct,
       {r("(product(1 + coalesce(r, 0) / 100) - 1) * 100", 4)} AS buy_hold_return_pct,
       count(*) FILTER (WHERE pos = 1 AND prev = 0) AS entries,
       count(*) FILTER (WHERE prev = 1) AS invested_rows
FROM q GROUP BY coin_id
"""
)

COIN_METADATA_HISTORY = """
WITH loads AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT lower(coin_id) AS coin_id, extracted_at, symbol, name, market_cap_rank, description, genesis_date,
           hashing_algorithm, homepage,
           row_number() OVER (PARTITION BY lower(coin_id), extracted_at
             ORDER BY symbol DESC NULLS LAST, name DESC NULLS LAST, market_cap_rank DESC NULLS LAST,
                      description DESC NULLS LAST, genesis_date DESC NULLS LAST,
                      hashing_algorithm DESC NULLS LAST, homepage DESC NULLS LAST) AS rn
    FROM coin_metadata) WHERE rn = 1),
m AS (SELECT *, lag((symbol, name, market_cap_rank, description, genesis_date, hashing_algorithm, homepage))
                  OVER (PARTITION BY coin_id ORDER BY extracted_at) AS prev,
             row_number() OVER (PARTITION BY coin_id ORDER BY extracted_at) AS k
      FROM loads),
v AS (SELECT * FROM m
      WHERE k = 1 OR prev IS DISTINCT FROM (symbol, name, market_cap_rank, description, genesis_date,
                                             hashing_algorithm, homepage))
SELECT coin_id, extracted_at AS valid_from, symbol, name, market_cap_rank, description, genesis_date,
       hashing_algorithm, homepage, lead(extracted_at) OVER (PARTITION BY coin_id ORDER BY extracted_at) AS valid_to,
       lead(extracted_at) OVER (PARTITION BY coin_id ORDER BY extracted_at) IS NULL AS is_current
FROM v
"""

VOLATILITY_TREND_FLAG = with_layers(
    """
SELECT coin_id, date, rolling_7d_volatility, rolling_30d_volatility,
       CASE WHEN rolling_7d_volatility > rolling_30d_volatility THEN 'rising'
            WHEN rolling_7d_volatility < rolling_30d_volatility THEN 'falling'
            WHEN rolling_7d_volatility = rolling_30d_volatility THEN 'flat' END AS volatility_trend
FROM mart_price_volatility
"""
)

# The summary over the 90 days ending 2026-06-30, with returns restarting inside the window.
TRAILING_90D_SUMMARY = (
    with_layers("SELECT * FROM mart_coin_summary")
    .replace("FROM stg_prices WINDOW w AS", "FROM stg_prices WHERE date BETWEEN DATE '2026-04-02' AND DATE '2026-06-30' WINDOW w AS")
)

ROLLING_BETA_90 = with_layers(
    f"""
WITH r AS (SELECT coin_id, date, daily_return_pct AS x FROM int_daily_returns WHERE daily_return_pct IS NOT NULL),
ref AS (SELECT date, x AS y FROM r WHERE coin_id = 'quorvex'),
j AS (SELECT r.coin_id, r.date, r.x, ref.y FROM r JOIN ref USING (date) WHERE r.coin_id <> 'quorvex'),
m AS (SELECT coin_id, date, count(*) OVER w AS common_rows, covar_samp(x, y) OVER w AS c, var_samp(y) OVER w AS v
      FROM j WINDOW w AS (PARTITION BY coin_id ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW))
SELECT coin_id, date, common_rows, CASE WHEN common_rows >= 20 AND v > 0 THEN {r("c / v", 4)} END AS rolling_beta_90
FROM m
"""
)

RETURN_DISPERSION_DAILY = with_layers(
    f"""
SELECT date, count(*) AS coins, {r("stddev_samp(daily_return_pct)", 4)} AS return_dispersion_pct,
       {r("max(daily_return_pct) - min(daily_return_pct)", 4)} AS return_range_pct
FROM int_daily_returns WHERE daily_return_pct IS NOT NULL GROUP BY date
"""
)

DRAWDOWN_RECOVERY_DAYS = with_layers(
    "WITH dd AS (" + _MAX_DRAWDOWN_BODY + """)
SELECT dd.coin_id, dd.trough_date, dd.max_drawdown_pct,
       CASE WHEN dd.max_drawdown_pct = 0 THEN dd.trough_date
            ELSE (SELECT min(s.date) FROM stg_prices s WHERE s.coin_id = dd.coin_id AND s.date > dd.trough_date
                  AND s.close_usd >= dd.peak_close_usd) END AS recovery_date,
       CASE WHEN dd.max_drawdown_pct = 0 THEN 0
            ELSE date_diff('day', dd.trough_date, (SELECT min(s.date) FROM stg_prices s WHERE s.coin_id = dd.coin_id
                  AND s.date > dd.trough_date AND s.close_usd >= dd.peak_close_usd)) END AS recovery_days
FROM dd
"""
)

LIQUIDITY_GAPS = with_layers(
    """
WITH f AS (SELECT coin_id, date, coalesce(volume_usd = 0, true) AS dry FROM stg_prices),
s AS (SELECT *, CASE WHEN dry AND NOT coalesce(lag(dry) OVER w, false) THEN 1 ELSE 0 END AS st
      FROM f WINDOW w AS (PARTITION BY coin_id ORDER BY date)),
g AS (SELECT *, sum(st) OVER (PARTITION BY coin_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM s),
runs AS (SELECT coin_id, run, count(*) AS len, min(date) AS run_start FROM g WHERE dry GROUP BY coin_id, run)
SELECT coin_id, sum(len) AS illiquid_rows, count(*) AS illiquid_runs, max(len) AS longest_illiquid_run,
       arg_max(run_start, (len, -epoch(run_start))) AS longest_run_start
FROM runs GROUP BY coin_id
"""
)
