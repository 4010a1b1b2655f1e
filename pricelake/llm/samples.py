"""Bounded samples of labelled texts, and the gradient steps the trained operators share."""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def crc_fold(column: str, folds: int) -> F.Column:
    """The fold of a row: CRC-32 of the id's text, modulo the number of folds."""
    return F.crc32(F.col(column).cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """(label, text) of at most ``per_label`` labelled documents of each label value.

    ``docs`` has doc_id and text, ``labels`` has doc_id and the label column. Rows are
    taken in the order of a hash of their id, so the choice is the same in every run and
    does not depend on the order of the input. NULL labels are left out, NULL texts count
    as empty. Labels are counted first, so that only ids with hashes low enough to be chosen,
    about four times as many as are wanted, travel to be ranked. The chosen ids are few
    enough to be broadcast, whatever the size of the corpus.
    """
    ids = labels.select("doc_id", F.col(label).alias("label")).where("label IS NOT NULL AND doc_id IS NOT NULL")
    counts = ids.groupBy("label").count().collect()
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    low = [(F.col("label") == r["label"]) & (place <= 4 * per_label / r["count"]) for r in counts]
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        ids.where(reduce(or_, low, F.lit(False)))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_label)
        .select("doc_id", "label")
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("label", "text")


class Adam:
    """Adam steps for one parameter vector."""

    def __init__(self, size: int, rate: float):
        self.rate, self.steps = rate, 0
        self.mean, self.square = np.zeros(size), np.zeros(size)

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient**2
        mean = self.mean / (1 - 0.9**self.steps)
        square = self.square / (1 - 0.999**self.steps)
        return self.rate * mean / (np.sqrt(square) + 1e-8)
