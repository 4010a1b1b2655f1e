"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import decontamination, exact_dedup, jaccard_join, quality, sentencepiece_fst
from pricelake.llm.jobs import tokenizer_file
from pricelake.sources.tables import read_table
from pricelake.sources.workspace import checkpoint_root, fresh_dir


#: Most ids that are sent to every executor to leave out their documents (about 100 MB).
BROADCAST_ROWS = 2_000_000


def row_key() -> Column:
    """What decisions about a row refer to, since doc_id may be NULL or repeated.

    It follows from the row alone, so it is the same whenever the row is read again, and only
    rows equal in id and text share it. In ascending order, rows without an id come last.
    """
    missing = F.when(F.col("doc_id").isNull(), 1).otherwise(0)
    return F.struct(missing.alias("missing"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))


def keyed(docs: DataFrame) -> DataFrame:
    """Key and text of each row."""
    return docs.select(row_key().alias("key"), "text")


def stored_keys(keys: DataFrame) -> DataFrame:
    """The distinct keys, sent to every executor if they are few, which spares the texts a shuffle."""
    checkpoint_root(keys.sparkSession)
    keys = keys.select("key").distinct().checkpoint()
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose key is in ``dropped``."""
    keys = stored_keys(dropped)
    return docs.join(keys, row_key() == keys["key"], "left_anti")


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    rows = docs.select("text", F.struct(*docs.columns).alias("document"))
    return quality.quality_scores(rows, model).where("quality_score >= 0.5").select("document.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first of each group of documents that are equal up to white space."""
    checkpoint_root(spark)
    groups = exact_dedup.exact_duplicates(keyed(docs), "key").where("group_size > 1").select("key", "keep_id").checkpoint()
    # Rows that are equal in id and text share a key, so one of them is picked by itself.
    again = stored_keys(groups.where("key = keep_id").groupBy("key").count().where("count > 1"))
    copies = docs.join(again, row_key() == again["key"], "left_semi")
    picked = copies.groupBy(row_key().alias("key")).agg(F.first(F.struct(*docs.columns)).alias("document"))
    others = without(docs, groups.where("key != keep_id").select("key").union(again))
    return others.union(picked.select("document.*"))


def one_of_each_kind(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first of each group of documents linked by near equality."""
    return without(docs, jaccard_join.near_duplicates(keyed(docs), "key").where("key != component_id"))


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a near copy of a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return without(docs, decontamination.benchmark_matches(keyed(docs), benchmark, "key"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    model = tokenizer_file("piece_bpe_32k.model")
    # The workers serve all stages, so the last one leaves them most of their memory.
    texts = docs.select("doc_id", "text")
    return sentencepiece_fst.encode_texts(texts, model, known_units=100_000).select("doc_id", "token_ids")


#: Each stage takes the session, the documents that the one before kept, and the data folder.
STAGES = [
    ("quality classifier", good_texts),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", one_of_each_kind),
    ("benchmark decontamination", uncontaminated),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored before the next reads it."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
