"""Toxic sentences found by a model that learns from labels of whole documents."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.samples import Adam, labelled_texts
from pricelake.llm.workers import ship_package

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Log-odds of a sentence without any telling word.
REST = -10.0
STEMS = (4, 5, 6)


def word_features(word: str) -> list[str]:
    """A word and its beginnings, so that inflected forms share what is learned."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


class WordWeights(dict):
    """Summed weight of a word's features, computed on first sight; at most ``limit`` kept."""

    def __init__(self, weights: dict[str, float], limit: int = 500_000):
        super().__init__()
        self.weights, self.limit = weights, limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        self[word] = total = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return total


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the words and word beginnings that raise a sentence's score."""

    weights: dict[str, float]

    def sentences(self, text: str, words: WordWeights) -> Iterator[tuple[str, float]]:
        """Each sentence with its probability of being toxic."""
        for sentence in SENTENCE.findall(text):
            total = sum(map(words.__getitem__, WORD.findall(sentence.lower())))
            yield sentence, 1 / (1 + exp(-min(REST + total, 500.0)))


def noisy_or(probabilities: list[float]) -> float:
    """The probability that at least one of independent causes is present."""
    return 1 - exp(sum(log1p(-min(p, 1 - 1e-12)) for p in probabilities))


def fit_sentences(texts: list[str], toxic: list[int], steps: int = 300, rate: float = 0.2) -> ToxicityModel:
    """Fit sentence scores so that their noisy-or matches the documents' labels.

    Only word features seen in two toxic documents or more, and there at least three times
    as often as in clean ones, can carry weight. With no such feature every sentence scores
    next to zero.
    """
    seen = {0: Counter(), 1: Counter()}
    bags = []
    for text, label in zip(texts, toxic, strict=True):
        bags.append([Counter(WORD.findall(s)) for s in SENTENCE.findall(text.lower())])
        words = {w for bag in bags[-1] for w in bag}
        seen[label].update({f for w in words for f in word_features(w)})
    n_toxic, n_clean = max(1, sum(toxic)), max(1, len(toxic) - sum(toxic))
    telling = [f for f, n in seen[1].items() if n >= 2 and n / n_toxic > 3 * (seen[0][f] + 0.5) / n_clean]
    number = {f: i for i, f in enumerate(telling)}

    owner, rows, columns, counts = [], [], [], []
    for document, bag_list in enumerate(bags):
        for bag in bag_list:
            found = [(number[f], n) for w, n in bag.items() for f in word_features(w) if f in number]
            rows += [len(owner)] * len(found)
            columns += [i for i, _ in found]
            counts += [n for _, n in found]
            owner.append(document)
    owner, rows, columns = (np.array(x, np.intp) for x in (owner, rows, columns))
    counts, labels = np.array(counts, float), np.array(toxic, float)
    weight = np.where(labels > 0, 0.5 / n_toxic, 0.5 / n_clean)

    theta, adam = np.zeros(len(telling)), Adam(len(telling), rate)
    for _ in range(steps if len(telling) else 0):
        z = REST + np.bincount(rows, counts * theta[columns], len(owner))
        total = np.bincount(owner, np.logaddexp(0, z), len(labels))
        # d loss / d total: 1 for clean documents, -1 / (e^total - 1) for toxic ones
        slope = weight * np.where(labels > 0, -1 / np.expm1(np.clip(total, 1e-9, 500)), 1.0)
        by_sentence = slope[owner] / (1 + np.exp(-z.clip(-500, 500)))
        gradient = np.bincount(columns, counts * by_sentence[rows], len(theta)) + 1e-5
        theta = np.maximum(theta - adam.step(gradient), 0)
    return ToxicityModel({f: float(w) for f, w in zip(telling, theta, strict=True) if w > 0.05})


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 3000
) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents of either label (0 and 1)."""
    rows = labelled_texts(docs, labels.where(F.col(label).isin(0, 1)), label, sample).collect()
    return fit_sentences([r["text"] for r in rows], [r["label"] for r in rows])


def toxic_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text and locate its worst sentence.

    Adds to the columns of ``docs`` the struct ``toxicity``: ``score`` (noisy-or of the
    sentence scores), ``n_toxic`` (sentences that score 0.5 or more), ``worst_sentence`` and
    ``worst_score`` (the first of equals). A text without any sentence, NULL included, scores
    0 and has no worst sentence.
    """
    ship_package(docs.sparkSession)
    fields = "score double, n_toxic int, worst_sentence string, worst_score double"

    @F.pandas_udf(fields)
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordWeights(model.weights)
        for batch in texts:
            rows = []
            for text in batch:
                found = list(model.sentences(text, words))
                scores = [p for _, p in found]
                worst = max(found, key=lambda x: x[1], default=(None, 0.0))
                rows.append((noisy_or(scores), sum(p >= 0.5 for p in scores), *worst))
            yield pd.DataFrame(rows, columns=["score", "n_toxic", "worst_sentence", "worst_score"])

    return docs.withColumn("toxicity", judge(F.coalesce("text", F.lit(""))))
