"""Corpus jobs over a data folder: each reads whole tables and returns one row per result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import (
    alignment,
    decontamination,
    exact_dedup,
    jaccard_join,
    language,
    licenses,
    packing,
    quality,
    sentencepiece_fst,
    suffix_dedup,
    token_counts,
    toxicity,
)
from pricelake.llm.samples import crc_fold
from pricelake.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = crc_fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = toxicity.toxic_documents(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.n_toxic").alias("toxic_sentences"),
        F.when(F.col("toxicity.worst_score") >= 0.5, F.col("toxicity.worst_sentence")).alias("sentence"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one up to white space, and which row stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.exact_duplicates(docs, hash_all=True).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("full_hash").alias("text_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = crc_fold("doc_id", 4) == 2
    labelled = language.learn_languages(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), labelled)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = crc_fold("doc_id", 3) == 1
    model = quality.fit_quality(docs, labels.where(~held_out))
    return quality.quality_scores(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_file: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Token ids of every whole document, and whether decoding them gives its text back."""
    docs, model = read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file(model_file)
    decoded = sentencepiece_fst.decode_ids(sentencepiece_fst.encode_texts(docs, model), model)
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "token_ids", restored.alias("restored"))


def document_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str = "byte_bpe_50k.json", limit: int = 1024
) -> DataFrame:
    """Tokens of every whole document, and whether they exceed a context of ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.token_counts(docs, tokenizer_file(vocabulary).decode())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.license_notices(docs, licenses.fit_licenses(docs))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a near copy of a benchmark item, with the item and the place."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return decontamination.benchmark_matches(docs, benchmark)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.near_duplicates(docs, words=3, percent=90)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand elsewhere too."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = suffix_dedup.without_passages(docs, suffix_dedup.repeated_passages(docs))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return kept.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str = "word_bpe_49k.json") -> DataFrame:
    """Where every piece of every document stands in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(vocabulary).decode())
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        (F.octet_length("token_ids") / packing.ID_BYTES).cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def aligned_tokenizers(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = "byte_bpe_50k.json",
    model_file: str = "piece_bpe_32k.model",
) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common their pairings are."""
    docs = read_table(spark, data_dir, "documents")
    aligned = alignment.align_tokens(docs, tokenizer_file(vocabulary).decode(), tokenizer_file(model_file))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    weighed = alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return weighed.select(
        "doc_id",
        F.col("n_left").alias("n_a"),
        F.col("n_right").alias("n_b"),
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
