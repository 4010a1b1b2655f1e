"""The corpus pipeline on a table with odd rows and columns whose names clash with its own."""

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from pricelake.llm import quality


def test_stages_keep_columns_and_only_drop_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").dropDuplicates(["doc_id"])
    docs = docs.withColumn("quality_score", F.lit("mine")).withColumn("node", F.lit(1)).withColumn("id", F.lit(2))
    *stages, (_, last) = corpus_pipeline.STAGES
    for _, stage in stages:
        kept = stage(spark, docs, odd_dir).checkpoint()
        assert kept.columns == docs.columns
        assert kept.join(docs, "doc_id", "left_semi").count() == kept.count() <= docs.count()
        docs = kept
    encoded = last(spark, docs, odd_dir)
    assert encoded.count() == docs.count() > 500


def test_repeated_and_missing_ids(spark, tmp_path):
    def text(name):
        return " ".join(f"{name}{i * i}" for i in range(80))

    item = text("item")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, text("a")), (1, text("a")), (1, text("b")), (None, text("a")), (None, text("a").replace(" ", "  "))]
    rows += [(None, text("c")), (None, text("c")), (None, text("c") + " end"), (None, text("d") + " end"), (2, text("d"))]
    rows += [(3, text("e")), (3, f"{text('f')} {item}"), (None, f"{text('g')} {item}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).checkpoint()
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    found = sorted((r["text"][0], r["doc_id"]) for r in docs.collect())
    assert found == [("a", 1), ("b", 1), ("c", None), ("d", 2), ("e", 3)]


def test_quality_is_scored_a_few_texts_at_a_time(spark):
    class Counting:
        def probability(self, texts):
            found = [float(text) for text in texts]
            return np.array(found) + len(found) / 1000

    docs = spark.range(1000, numPartitions=1).select(F.col("id").cast("string").alias("text"))
    for row in quality.quality_scores(docs, Counting()).collect():
        assert row["quality_score"] == int(row["text"]) + 0.25
