"""Benchmark passages inside documents: item-sized windows compared by fingerprint, then exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.sources.workspace import checkpoint_root

SHINGLE = 5
#: Most shingles and fingerprint blocks of a benchmark that are sent to every executor (about 100 MB).
BROADCAST_ROWS = 2_000_000


def words(text: str) -> Column:
    """Lower-case runs of letters and digits; none for NULL."""
    spaced = F.lower(F.coalesce(F.col(text), F.lit("")))
    return F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingles(tokens: Column, size: Column | int) -> Column:
    """Hashes of all runs of ``size`` words; none if there are fewer words."""
    starts = F.sequence(F.lit(1), F.size(tokens) - size + 1)
    hashed = F.transform(starts, lambda start: F.xxhash64(F.slice(tokens, start, size)))
    return F.when(F.size(tokens) >= size, hashed).otherwise(F.array().cast("array<bigint>"))


def simhash(hashes: Column) -> Column:
    """64 bits, each set where most hashes have it set; repeated hashes count each time."""

    def vote(bit: Column) -> Column:
        return F.aggregate(
            hashes,
            F.lit(0),
            lambda total, value: total
            + F.when(F.call_function("shiftright", value, bit).bitwiseAND(F.lit(1)) == 1, 1).otherwise(-1),
        )

    def add(bits: Column, bit: Column) -> Column:
        one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        return bits.bitwiseOR(F.when(vote(bit) > 0, one).otherwise(F.lit(0).cast("long")))

    bits = F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)
    return F.coalesce(bits, F.lit(0).cast("long"))


def blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint cut into ``radius + 1`` numbered blocks of bits.

    Fingerprints that differ in at most ``radius`` bits agree in one block at least.
    """
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(
        *(
            F.struct(
                F.lit(number).alias("block"),
                F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"),
            )
            for number, (low, high) in enumerate(zip(edges, edges[1:]))
        )
    )


def weighted_similarity(left: Column, right: Column) -> Column:
    """Shingles that both sides have over those that either has, each as often as it occurs."""

    def times(hashes: Column, value: Column) -> Column:
        return F.size(F.filter(hashes, lambda other: other == value))

    def total(pick: object) -> Column:
        return F.aggregate(
            F.array_union(left, right),
            F.lit(0),
            lambda sum_, value: sum_ + pick(times(left, value), times(right, value)),
        )

    return total(F.least) / total(F.greatest)


def dense_starts(at: Column, last_start: Column, width: Column, least: Column) -> Column:
    """Starts from 0 to ``last_start`` of windows of ``width`` places that hold ``least`` of the sorted places ``at``."""

    def around(number: Column) -> Column:
        low = F.greatest(F.get(at, number + least - 1) - width + 1, F.lit(0))
        high = F.least(F.get(at, number), last_start)
        return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))

    runs = F.transform(F.sequence(F.lit(0), F.size(at) - least), around)
    return F.when(F.size(at) >= least, F.array_distinct(F.flatten(runs))).otherwise(F.array().cast("array<int>"))


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = 0.8,
    radius: int = 23,
) -> DataFrame:
    """Find windows of documents that are near copies of a benchmark item.

    ``benchmark`` has item_id and text. Returns, for every document and item that match,
    the best window: ``id_col``, item_id, first_word (from 0), n_words, distance (differing
    fingerprint bits) and similarity (weighted Jaccard of five-word shingles).

    A window is as long as an item, or the whole document if that is shorter. To reach
    ``similarity``, most of its shingles must be in the item, in whatever order; so all windows
    with that many shingles from items of their size are fingerprinted, and no others. Window
    and item are compared when their fingerprints agree in one of ``radius + 1`` blocks and
    differ in at most ``radius`` bits, and count as a match when their shingles reach
    ``similarity``.

    Items of fewer than five words are one shingle. Items and documents without a word,
    NULL included, match nothing. Repeated items match each under their own item_id; repeated
    rows of a document give one result. Empty inputs give no rows.
    """
    checkpoint_root(docs.sparkSession)
    size = F.least(F.size("item_words"), F.lit(SHINGLE))
    items = (
        benchmark.select("item_id", words("text").alias("item_words"))
        .where(F.size("item_words") > 0)
        .select("item_id", F.size("item_words").alias("n_words"), size.alias("size"), "item_words")
        .withColumn("item_shingles", shingles(F.col("item_words"), F.col("size")))
        .withColumn("item_fingerprint", simhash(F.col("item_shingles")))
        .withColumn("item", F.monotonically_increasing_id())
        .drop("item_words")
        .checkpoint()
    )
    n_sent = items.agg(F.sum(F.size("item_shingles") + radius + 1)).first()[0] or 0

    def sent(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if n_sent <= BROADCAST_ROWS else table

    places = items.select("n_words", "size", F.explode("item_shingles").alias("shingle")).distinct()
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect()) or [SHINGLE]

    tokens = F.col("words")
    located = F.concat(
        *(
            F.transform(shingles(tokens, n), lambda value, at: F.struct(value.alias("shingle"), at.alias("at")))
            for n in sizes
        )
    )
    # Ids may be NULL or repeated, so a text is known by its id and a hash of its content.
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"), F.col(text_col).alias("text"))
    # The outer form of explode and inline adds no filter that computes the array again.
    found = (
        texts.select("id", "content", words("text").alias("words"))
        .withColumn("located", located)
        .select("id", "content", F.size("words").alias("doc_words"), F.explode_outer("located").alias("place"))
        .select("id", "content", "doc_words", "place.shingle", "place.at")
    )
    window_words = F.least("doc_words", "n_words")
    width = window_words - F.col("size") + 1
    both = width + F.col("n_words") - F.col("size") + 1
    # The small allowance keeps rounding from asking for one more.
    least = F.greatest(F.ceil(both * (similarity / (1 + similarity)) - 1e-6).cast("int"), F.lit(1))
    dense = (
        found.join(sent(places), "shingle")
        .groupBy("id", "content", "doc_words", "n_words", "size")
        .agg(F.sort_array(F.collect_set("at")).alias("at"))
        .withColumn("least", least)
        .where(F.size("at") >= F.col("least"))
        .withColumn("starts", dense_starts(F.col("at"), F.col("doc_words") - window_words, width, F.col("least")))
        .select(F.col("id").alias("dense_id"), F.col("content").alias("dense_content"), "n_words", "size", width.alias("width"), "starts")
        .checkpoint()
        .where(F.size("starts") > 0)
    )
    n_dense = dense.agg(F.sum(F.size("starts"))).first()[0] or 0
    same_text = F.col("id").eqNullSafe(F.col("dense_id")) & (F.col("content") == F.col("dense_content"))
    cut = F.transform(
        "starts", lambda start: F.struct(start.alias("first_word"), F.slice("hashes", start + 1, F.col("width")).alias("shingles"))
    )
    windows = (
        texts.join(F.broadcast(dense) if n_dense <= BROADCAST_ROWS else dense, same_text)
        .select("id", "n_words", "size", "width", "starts", words("text").alias("words"))
        .withColumn("hashes", shingles(tokens, F.col("size")))
        .select("id", "n_words", F.inline_outer(cut))
        .withColumn("fingerprint", simhash(F.col("shingles")))
        .select("id", "n_words", "first_word", "shingles", "fingerprint", F.inline_outer(blocks(F.col("fingerprint"), radius)))
    )
    item_blocks = items.select("item", "n_words", "item_fingerprint", F.inline_outer(blocks(F.col("item_fingerprint"), radius)))
    difference = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    # A pair may agree in several blocks; it is taken where it does so first.
    agreeing = F.filter(blocks(difference, radius), lambda block: block["bits"] == 0)
    first_block = F.get(agreeing, F.lit(0))["block"]
    pairs = (
        windows.join(sent(item_blocks), ["n_words", "block", "bits"])
        .withColumn("distance", F.bit_count(difference))
        .where((F.col("distance") <= radius) & (F.col("block") == first_block))
        .join(sent(items.select("item", "item_id", "item_shingles")), "item")
        .withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles")))
        .where(F.col("similarity") >= similarity)
    )
    best = F.max_by(
        F.struct("first_word", "n_words", "distance", "similarity"), F.struct("similarity", -F.col("first_word"))
    )
    return pairs.groupBy(F.col("id").alias(id_col), "item_id").agg(best.alias("best")).select(id_col, "item_id", "best.*")
