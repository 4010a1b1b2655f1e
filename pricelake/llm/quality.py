"""Text quality learned from trusted good texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.samples import Adam, labelled_texts
from pricelake.llm.workers import portions, ship_package

#: Byte classes whose pairs describe the look of a text; all other bytes are class 0.
BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
    b".", b",;:", b"!?", b"|/\\_", b"#$%&*+=<>@^~", b"'\"`()[]{}-", bytes(range(128, 256)),
]
N_CLASSES = len(BYTE_CLASSES) + 1
CLASS_OF = np.zeros(256, np.uint8)
for number, members in enumerate(BYTE_CLASSES, 1):
    CLASS_OF[list(members)] = number


def look(text: str) -> np.ndarray:
    """Frequencies of byte-class pairs, repetition of words and lines, and length."""
    classes = CLASS_OF[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    pairs = np.zeros(N_CLASSES**2)
    for start in range(0, len(classes), 1 << 20):
        block = classes[start : start + (1 << 20) + 1].astype(np.intp)
        pairs += np.bincount(block[:-1] * N_CLASSES + block[1:], minlength=N_CLASSES**2)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    repeats = [
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(words)) / n,
        1 - len(set(lines)) / len(lines),
        np.log1p(n) / 10,
    ]
    return np.concatenate([np.sqrt(pairs / max(1, len(classes))), np.sqrt(repeats)])


@dataclass(frozen=True)
class QualityModel:
    """A linear score on standardised features of a text's look."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, texts: Iterable[str]) -> np.ndarray:
        features = np.array([look(text) for text in texts])
        if not len(features):
            return np.zeros(0)
        logits = ((features - self.mean) / self.scale).clip(-8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-logits.clip(-500, 500)))


def fit_positive_unlabelled(
    positive: list[str], unlabelled: list[str], prior: float, steps: int = 600, decay: float = 1e-3
) -> QualityModel:
    """Minimise the non-negative unbiased risk of a linear classifier.

    The risk of calling good texts bad is measured on ``positive``. The risk of calling bad
    texts good is that of all unlabelled texts less the part that good ones contribute,
    ``prior`` times their own; where this estimate falls below zero the model has begun to
    fit single texts, and the step goes back instead. With no text on either side, every
    text scores the prior.
    """
    size = N_CLASSES**2 + 4
    prior = min(max(prior, 0.01), 0.99)
    if not positive or not unlabelled:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), np.log(prior / (1 - prior)))
    good = np.array([look(text) for text in positive])
    mixed = np.array([look(text) for text in unlabelled])
    mean, scale = mixed.mean(0), mixed.std(0) + 0.02
    good = np.c_[((good - mean) / scale).clip(-8, 8), np.ones(len(good))]
    mixed = np.c_[((mixed - mean) / scale).clip(-8, 8), np.ones(len(mixed))]
    theta, adam = np.zeros(size + 1), Adam(size + 1, 0.02)
    for _ in range(steps):
        p_good, p_mixed = (1 / (1 + np.exp(-(x @ theta).clip(-500, 500))) for x in (good, mixed))
        negative_risk = np.logaddexp(0, mixed @ theta).mean() - prior * np.logaddexp(0, good @ theta).mean()
        negative_step = mixed.T @ p_mixed / len(mixed) - prior * (good.T @ p_good) / len(good)
        if negative_risk >= 0:
            step = negative_step - prior * (good.T @ (1 - p_good)) / len(good)
            step[:-1] += decay * theta[:-1]
        else:
            step = -negative_step
        theta -= adam.step(step)
    return QualityModel(mean, scale, theta[:-1], float(theta[-1]))


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 6000
) -> QualityModel:
    """Learn quality from at most ``sample`` trusted and ``sample`` unlabelled texts.

    ``labels`` (doc_id and a 0/1 label) serves for two things: rows labelled 1 are the
    trusted texts, and the share of 1 among all labelled rows estimates the class prior.
    The unlabelled texts are drawn from ``docs`` without regard to labels. NULL texts count
    as empty; without labelled rows the prior is one half and every text scores it.
    """
    prior = labels.agg(F.avg(F.col(label).cast("double"))).first()[0]
    kinds = labels.where(F.col(label) == 1).select("doc_id", F.lit(1).alias("kind"))
    trusted = labelled_texts(docs, kinds, "kind", sample).collect()
    anyone = docs.select("doc_id", F.lit(0).alias("kind"))
    unlabelled = labelled_texts(docs, anyone, "kind", sample).collect()
    return fit_positive_unlabelled(
        [r["text"] for r in trusted], [r["text"] for r in unlabelled], 0.5 if prior is None else prior
    )


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, from 0 to 1, of every whole text.

    NULL and empty texts are scored as empty texts; equal texts score equal.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in portions(batches):
            yield pa.array(model.probability(text.as_py() for text in texts), pa.float64())

    return docs.withColumn("quality_score", score(F.coalesce("text", F.lit(""))))
