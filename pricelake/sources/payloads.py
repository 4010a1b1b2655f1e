"""Landed API responses: validation, flattening and candle extraction.

The extractor's per-coin HTTP loop becomes one scan over all landed
responses. Bodies are parsed on the executors: once as VARIANT to check their
shape (so a malformed response is quarantined with a reason instead of
stopping the job), and once with the declared body schema to extract values.
Joins between responses are on (run_id, coin), which a hot coin cannot skew:
each run fetches a coin once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.columns import cut_to_seconds, epoch_ms_to_date, first_homepage, truncate_description
from pricelake.operators.staging import valid_candle
from pricelake.sources.schemas import MARKET_CHART_BODY, METADATA_BODY, OHLC_BODY

KINDS = ("metadata", "ohlc", "market_chart")
CHART_METRICS = ("total_volumes", "market_caps")
PAYLOAD_COLUMNS = ["payload_id", "run_id", "coin_id", "kind", "fetched_at"]


def norm_coin_id(c: str | Column) -> Column:
    """Coin id compared across tables: surrounding white space removed, lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))


def distinct_payloads(payloads: DataFrame, kind: str | None = None) -> DataFrame:
    """Each landed response once, of one kind if given; one landed twice is an identical copy.

    Other kinds are dropped first, so their bodies are never shuffled.
    """
    if kind is not None:
        payloads = payloads.where(F.col("kind") == kind)
    return payloads.dropDuplicates(["payload_id"])


def of_tracked_coins(payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """Responses of the configured coins, copies included."""
    ids = tracked.select(norm_coin_id("coin_id").alias("tracked_id")).distinct()
    keyed = payloads.withColumn("tracked_id", norm_coin_id("coin_id"))
    return keyed.join(ids, "tracked_id", "left_semi").drop("tracked_id")


def select_universe(payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """Responses of the configured coins, each payload once (bodies kept)."""
    return distinct_payloads(of_tracked_coins(payloads, tracked))


# ---------------------------------------------------------------- validation


def _is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _points_ok(arr: Column, width: int) -> Column:
    """Every element is an array of exactly ``width`` items whose first is a number."""

    def bad(e: Column) -> Column:
        items = F.try_variant_get(e, "$", "array<variant>")
        ok = (F.size(items) == width) & _is_number(F.try_variant_get(e, "$[0]", "variant"))
        return ~F.coalesce(ok, F.lit(False))

    return ~F.coalesce(F.exists(arr, bad), F.lit(False))


def _array_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def quarantine_reason(kind: str | Column = "kind", body: str | Column = "body", parsed: str | Column | None = None) -> Column:
    """First reason a response is malformed, or NULL when it is well-formed.

    Order: invalid_json, missing_field, bad_shape, unknown_kind. ``parsed`` is
    the body already parsed as VARIANT (NULL when it is not valid JSON); pass
    it to parse each body once.
    """
    kind = F.col(kind) if isinstance(kind, str) else kind
    body = F.col(body) if isinstance(body, str) else body
    if parsed is None:
        v = F.try_parse_json(body)
    else:
        v = F.col(parsed) if isinstance(parsed, str) else parsed
    is_object = body.rlike(r"^\s*\{")
    is_array = body.rlike(r"^\s*\[")

    def present(path: str, typ: str = "string") -> Column:
        return F.try_variant_get(v, path, typ).isNotNull()

    meta_fields = (
        present("$.id")
        & present("$.symbol")
        & present("$.name")
        & present("$.description", "map<string,variant>")
        & present("$.links", "map<string,variant>")
        & present("$.links.homepage", "variant")
    )
    chart_fields = _array_at(v, "$.total_volumes").isNotNull() & _array_at(v, "$.market_caps").isNotNull()
    ohlc_shape = _points_ok(_array_at(v, "$"), 5)
    chart_shape = _points_ok(_array_at(v, "$.total_volumes"), 2) & _points_ok(_array_at(v, "$.market_caps"), 2)

    invalid = (
        v.isNull()
        | ((kind == "metadata") & ~is_object)
        | ((kind == "market_chart") & ~is_object)
        | ((kind == "ohlc") & ~is_array)
    )
    return (
        F.when(invalid, F.lit("invalid_json"))
        .when((kind == "metadata") & ~meta_fields, F.lit("missing_field"))
        .when((kind == "market_chart") & ~chart_fields, F.lit("missing_field"))
        .when((kind == "ohlc") & ~ohlc_shape, F.lit("bad_shape"))
        .when((kind == "market_chart") & ~chart_shape, F.lit("bad_shape"))
        .when(~kind.isin(*KINDS), F.lit("unknown_kind"))
    )


def with_reason(payloads: DataFrame) -> DataFrame:
    """Adds ``reason``; each body is parsed once and every check reads the parsed value."""
    parsed = payloads.withColumn("_parsed", F.try_parse_json("body"))
    return parsed.withColumn("reason", quarantine_reason(parsed="_parsed")).drop("_parsed")


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Every malformed response, once, with the first reason it fails.

    Bodies are judged where they are read; only their reasons are shuffled to remove copies.
    """
    malformed = with_reason(payloads).where(F.col("reason").isNotNull())
    return distinct_payloads(malformed.select("payload_id", "run_id", "coin_id", "kind", "reason"))


def well_formed(payloads: DataFrame, kind: str | None = None) -> DataFrame:
    """Responses that pass validation, optionally of one kind."""
    df = payloads if kind is None else payloads.where(F.col("kind") == kind)
    return with_reason(df).where(F.col("reason").isNull()).drop("reason")


# ---------------------------------------------------------------- flattening


def explode_candles(ohlc: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per candle of well-formed OHLC responses, with its UTC date.

    ``carry`` names extra response columns to keep on every candle row.
    """
    parsed = ohlc.select(
        "payload_id", "run_id", "coin_id", *carry,
        F.posexplode(F.from_json("body", OHLC_BODY)).alias("pos", "c"),
    )
    ts = F.get("c", 0).try_cast("bigint")
    return parsed.select(
        "payload_id",
        "run_id",
        "coin_id",
        F.col("pos").cast("int").alias("pos"),
        ts.alias("ts_ms"),
        epoch_ms_to_date(ts).alias("date"),
        F.get("c", 1).alias("open_usd"),
        F.get("c", 2).alias("high_usd"),
        F.get("c", 3).alias("low_usd"),
        F.get("c", 4).alias("close_usd"),
        *carry,
    )


def explode_market_chart(charts: DataFrame) -> DataFrame:
    """One row per volume or market-cap point; the two arrays are never paired."""
    parsed = charts.select("payload_id", "run_id", "coin_id", F.from_json("body", MARKET_CHART_BODY).alias("b"))
    per_metric = parsed.select(
        "payload_id",
        "run_id",
        "coin_id",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"b.{m}").alias("points")) for m in CHART_METRICS])
        ).alias("m"),
    )
    points = per_metric.select(
        "payload_id", "run_id", "coin_id", F.col("m.metric").alias("metric"),
        F.posexplode("m.points").alias("pos", "p"),
    )
    ts = F.get("p", 0).try_cast("bigint")
    return points.select(
        "payload_id",
        "run_id",
        "coin_id",
        "metric",
        F.col("pos").cast("int").alias("pos"),
        ts.alias("ts_ms"),
        epoch_ms_to_date(ts).alias("date"),
        F.get("p", 1).alias("value"),
    )


def daily_chart_values(points: DataFrame) -> DataFrame:
    """One value per (response, metric, UTC date): the last array entry wins, NULL included."""
    return points.groupBy("payload_id", "metric", "date", "run_id", "coin_id").agg(
        F.max_by("value", "pos").alias("value"), F.count("*").alias("points")
    ).select("payload_id", "metric", "date", "run_id", "coin_id", "value", "points")


def flatten_metadata(metadata: DataFrame) -> DataFrame:
    """Flat raw metadata rows from well-formed metadata responses."""
    b = F.from_json("body", METADATA_BODY)
    parsed = metadata.select(b.alias("b"), "fetched_at")
    en = F.col("b.description.en")
    return parsed.select(
        F.col("b.id").alias("coin_id"),
        F.upper("b.symbol").alias("symbol"),
        F.col("b.name").alias("name"),
        F.col("b.market_cap_rank").try_cast("int").alias("market_cap_rank"),
        truncate_description(en).alias("description"),
        F.try_to_date("b.genesis_date", "yyyy-MM-dd").alias("genesis_date"),
        F.col("b.hashing_algorithm").alias("hashing_algorithm"),
        first_homepage("b.links.homepage").alias("homepage"),
        cut_to_seconds("fetched_at").alias("extracted_at"),
    )


def extract_coin_metadata(payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """Raw coin_metadata rows from tracked, well-formed metadata responses."""
    return flatten_metadata(usable_payloads(payloads, tracked, "metadata"))


# ---------------------------------------------------------------- candles with volume


def usable_payloads(payloads: DataFrame, tracked: DataFrame, *kinds: str) -> DataFrame:
    """Tracked, well-formed responses of the given kinds, each once, with their body.

    Other kinds, other coins and malformed responses are dropped before copies are removed, so
    their bodies are never shuffled.
    """
    wanted = payloads.where(F.col("kind").isin(*kinds))
    return distinct_payloads(well_formed(of_tracked_coins(wanted, tracked)))


def chart_values_by_date(usable: DataFrame) -> DataFrame:
    """(chart response, date) -> last volume and market-cap point, and whether each exists."""
    daily = daily_chart_values(explode_market_chart(usable.where(F.col("kind") == "market_chart")))
    return daily.groupBy(F.col("payload_id").alias("chart_payload_id"), "date").agg(
        F.max_by("value", F.when(F.col("metric") == "total_volumes", F.lit(1))).alias("volume_usd"),
        F.max_by("value", F.when(F.col("metric") == "market_caps", F.lit(1))).alias("market_cap_usd"),
        F.max(F.col("metric") == "total_volumes").alias("has_volume"),
        F.max(F.col("metric") == "market_caps").alias("has_market_cap"),
    )


def _response_points() -> Column:
    """OHLC candles or chart points of a response, as one array of a common shape."""

    def candle(c: Column, i: Column) -> Column:
        return F.struct(
            F.lit(None).cast("string").alias("metric"), i.alias("pos"), F.get(c, 0).try_cast("bigint").alias("ts_ms"),
            F.get(c, 1).alias("open_usd"), F.get(c, 2).alias("high_usd"), F.get(c, 3).alias("low_usd"),
            F.get(c, 4).alias("close_usd"), F.lit(None).cast("double").alias("value"),
        )

    def point(metric: str):
        def make(p: Column, i: Column) -> Column:
            return F.struct(
                F.lit(metric).alias("metric"), i.alias("pos"), F.get(p, 0).try_cast("bigint").alias("ts_ms"),
                *[F.lit(None).cast("double").alias(c) for c in ("open_usd", "high_usd", "low_usd", "close_usd")],
                F.get(p, 1).alias("value"),
            )

        return make

    chart = F.from_json("body", MARKET_CHART_BODY)
    return (
        F.when(F.col("kind") == "ohlc", F.transform(F.from_json("body", OHLC_BODY), candle))
        .when(
            F.col("kind") == "market_chart",
            F.concat(
                *[F.coalesce(F.transform(chart[m], point(m)), F.array().cast(
                    "array<struct<metric:string,pos:int,ts_ms:bigint,open_usd:double,high_usd:double,"
                    "low_usd:double,close_usd:double,value:double>>")) for m in CHART_METRICS]
            ),
        )
    )


def aligned_candles(payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """Every candle of the usable OHLC responses with its chart values (before dropping).

    A response with an empty candle array keeps one row with NULL candle
    fields, so per-response reports still see it.

    One pass: candles and chart points of all usable responses are exploded
    into rows of one shape; a window over (run, coin) finds the run's chart
    response with the greatest id, and a window over (run, coin, date) -- the
    same partitioning, so no second exchange -- picks that response's last
    point of each metric on the candle's date. A (run, coin) partition holds
    only that run's few responses for the coin.
    """
    usable = usable_payloads(payloads, tracked, "ohlc", "market_chart")
    rows = usable.select(
        "payload_id", "run_id", "coin_id", "kind", "fetched_at",
        norm_coin_id("coin_id").alias("match_id"), F.explode_outer(_response_points()).alias("e"),
    ).select("*", epoch_ms_to_date("e.ts_ms").alias("date"))
    per_run = Window.partitionBy("run_id", "match_id")
    per_day = Window.partitionBy("run_id", "match_id", "date")
    is_chart = F.col("kind") == "market_chart"
    with_best = rows.withColumn("chart_payload_id", F.max(F.when(is_chart, F.col("payload_id"))).over(per_run))
    from_best = is_chart & (F.col("payload_id") == F.col("chart_payload_id"))

    def last_point(metric: str) -> Column:
        order = F.when(from_best & (F.col("e.metric") == metric), F.col("e.pos"))
        return F.max_by(F.struct(F.col("e.value").alias("value")), order).over(per_day)

    aligned = with_best.select(
        "*", last_point("total_volumes").alias("vol"), last_point("market_caps").alias("cap")
    ).where(F.col("kind") == "ohlc")
    return aligned.select(
        "payload_id", "run_id", "coin_id", F.col("e.pos").alias("pos"), "date",
        *[F.col(f"e.{c}").alias(c) for c in ("open_usd", "high_usd", "low_usd", "close_usd")],
        F.col("vol.value").alias("volume_usd"), F.col("cap.value").alias("market_cap_usd"),
        F.col("vol").isNotNull().alias("has_volume"), F.col("cap").isNotNull().alias("has_market_cap"),
        "chart_payload_id", "fetched_at",
    )


def extract_historical_prices(payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """Raw daily candles with volume and market cap; candles without a usable close are dropped."""
    aligned = aligned_candles(payloads, tracked)
    kept = aligned.where(F.col("close_usd").isNotNull() & valid_candle())
    return kept.select(
        "coin_id",
        "date",
        "open_usd",
        "high_usd",
        "low_usd",
        "close_usd",
        "volume_usd",
        "market_cap_usd",
        cut_to_seconds("fetched_at").alias("extracted_at"),
    )


def extraction_counts(payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per run: candles parsed, saved, dropped for a NULL close, dropped as invalid.

    Counted with array functions where each response is read, without exploding candles; only the
    counts are shuffled.
    """
    usable = well_formed(of_tracked_coins(payloads.where(F.col("kind") == "ohlc"), tracked))
    arr = F.from_json("body", OHLC_BODY)

    def close(c: Column) -> Column:
        return F.get(c, 4)

    def invalid(c: Column) -> Column:
        ok = (F.get(c, 4) > 0) & (F.get(c, 2) >= F.get(c, 3))
        return close(c).isNotNull() & ~F.coalesce(ok, F.lit(False))

    per_payload = usable.select(
        "payload_id",
        "run_id",
        F.size(arr).alias("n"),
        F.size(F.filter(arr, lambda c: close(c).isNull())).alias("null_close"),
        F.size(F.filter(arr, invalid)).alias("invalid"),
    )
    counts = distinct_payloads(per_payload).groupBy("run_id").agg(
        F.sum("n").alias("candles"),
        F.sum("null_close").alias("dropped_null_close"),
        F.sum("invalid").alias("dropped_invalid"),
    )
    return counts.select(
        "run_id",
        "candles",
        (F.col("candles") - F.col("dropped_null_close") - F.col("dropped_invalid")).alias("saved"),
        "dropped_null_close",
        "dropped_invalid",
    )


def chart_alignment_report(payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per usable OHLC response: candles without a volume or market-cap point on their date."""
    aligned = aligned_candles(payloads, tracked)
    is_candle = F.col("pos").isNotNull()
    return aligned.groupBy("payload_id", "run_id", "coin_id").agg(
        F.count_if(is_candle).alias("candles"),
        F.count_if(is_candle & ~F.col("has_volume")).alias("no_volume_point"),
        F.count_if(is_candle & ~F.col("has_market_cap")).alias("no_market_cap_point"),
    )


def run_completeness(payloads: DataFrame) -> DataFrame:
    """Per extraction run: coins, complete coins, responses, malformed ones and duration."""
    checked = distinct_payloads(with_reason(payloads).drop("body")).withColumn("cid", norm_coin_id("coin_id"))
    per_coin = checked.groupBy("run_id", "cid").agg(
        F.count("*").alias("payloads"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        *[F.max((F.col("kind") == k) & F.col("reason").isNull()).alias(f"ok_{k}") for k in KINDS],
    )
    complete = F.col("ok_metadata") & F.col("ok_ohlc") & F.col("ok_market_chart")
    per_run = per_coin.groupBy("run_id").agg(
        F.count("*").alias("coins"),
        F.count_if(complete).alias("complete_coins"),
        F.sum("payloads").alias("payloads"),
        F.sum("malformed").alias("malformed_payloads"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
    return per_run.withColumn(
        "duration_seconds", F.timestamp_diff("SECOND", "first_fetched_at", "last_fetched_at").cast("bigint")
    )


def payload_latency_report(payloads: DataFrame) -> DataFrame:
    """Per run and response kind: responses and seconds from the run's first fetch.

    The run's start is a window minimum over the run's responses (a run
    holds a few dozen), so slow extractions show up without a join.
    """
    distinct = distinct_payloads(payloads)
    start = F.min("fetched_at").over(Window.partitionBy("run_id"))
    delays = distinct.select(
        "run_id", "kind", F.timestamp_diff("SECOND", start, F.col("fetched_at")).alias("delay_seconds")
    )
    return delays.groupBy("run_id", "kind").agg(
        F.count("*").alias("responses"),
        F.round(F.avg("delay_seconds"), 1).alias("mean_delay_seconds"),
        F.max("delay_seconds").cast("bigint").alias("max_delay_seconds"),
    )
