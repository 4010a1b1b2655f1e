"""Language identification by cross-parsing: how few phrases of a language spell a text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.samples import labelled_texts
from pricelake.llm.workers import ship_package

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
#: Characters added to the size of each labelled text in the cost of a phrase, so that phrases
#: of a language known by a few words are not nearly free.
UNSEEN = 500


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for letter in text:
        state, at = len(moves), last
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = state
            at = link[at]
        if at >= 0:
            target = moves[at][letter]
            if length[target] > length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(letter) == target:
                    moves[at][letter] = copy
                    at = link[at]
                link[target] = target = copy
            link[state] = target
        last = state
    return moves


#: Bits that hold one language's phrase count, so that one sum adds those of all languages.
FIELD = 40


class PhraseCounts(dict):
    """By word, how many longest matches with each labelled text spell it, packed in one number."""

    def __init__(self, texts: list[str], limit: int = 800_000):
        super().__init__()
        self.automata, self.limit = [suffix_automaton(text) for text in texts], limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        packed = 0
        for number, moves in enumerate(self.automata):
            phrases, at = 0, {}
            for letter in f" {word} ":
                if (state := at.get(letter)) is None:
                    phrases += 1
                    state = moves[0].get(letter, 0)
                at = moves[state] if state else {}
            packed |= phrases << FIELD * number
        self[word] = packed
        return packed


class LanguageModel:
    """One automaton per language, over labelled texts of any size."""

    def __init__(self, texts: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in texts]
        self.phrases = PhraseCounts([text for _, text in texts])
        self.bits = [log2(len(text) + UNSEEN) for _, text in texts]

    def predict(self, text: str) -> tuple[str, float]:
        """The language that needs the fewest bits of phrases, and its lead over the next.

        Each phrase costs the logarithm of the size of the text that it points into. So a
        language of which more is known needs fewer phrases, but pays more for each. The
        score is the square root of 1 - best / second best, 1 when there is only one
        language. Equal costs go to the language that comes first by name.
        """
        words = WORD.findall(text.lower())
        # Signs such as ½ match like letters.
        if not self.languages or not any(letter.isalpha() for word in words for letter in word):
            return UNDETERMINED, 0.0
        packed = sum(map(self.phrases.__getitem__, words))
        counts = [packed >> FIELD * n & (1 << FIELD) - 1 for n in range(len(self.languages))]
        costs = sorted(
            (count * bits, language)
            for count, bits, language in zip(counts, self.bits, self.languages, strict=True)
        )
        lead = 1 - costs[0][0] / costs[1][0] if len(costs) > 1 else 1.0
        return costs[0][1], lead**0.5


@lru_cache(maxsize=2)
def language_model(texts: tuple[tuple[str, str], ...]) -> LanguageModel:
    return LanguageModel(texts)


def distinct_words(texts: Iterable[str], chars: int) -> str:
    """Distinct lower-case words of the texts in order, up to ``chars`` characters."""
    words = dict.fromkeys(word for text in texts for word in WORD.findall(text.lower()))
    joined = f" {' '.join(words)} "
    return joined if len(joined) <= chars else joined[: joined.rindex(" ", 0, chars) + 1]


def learn_languages(
    docs: DataFrame, lang_col: str = "lang", sample: int = 300, chars: int = 40_000
) -> tuple[tuple[str, str], ...]:
    """(language, labelled text) from at most ``sample`` documents of each language.

    Distinct words are enough, since no phrase reaches over a word's end. Each language keeps
    up to ``chars`` characters, however little there is of others; the cost of a phrase makes
    up for the difference. Languages without a word are left out.
    """
    rows = labelled_texts(docs, docs, lang_col, sample).collect()
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["label"], []).append(row["text"])
    known = {language: distinct_words(found, chars) for language, found in sorted(texts.items())}
    return tuple((language, text) for language, text in known.items() if text.strip())


def identify_language(docs: DataFrame, labelled: tuple[tuple[str, str], ...]) -> DataFrame:
    """Add the struct ``language`` (``lang``, ``score`` from 0 to 1) of every whole text.

    Texts that are NULL or have no letter get ``und`` and score 0.
    """

    ship_package(docs.sparkSession)
    @F.pandas_udf("lang string, score double")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = language_model(labelled)
        for batch in texts:
            yield pd.DataFrame(list(map(model.predict, batch)), columns=["lang", "score"])

    return docs.withColumn("language", identify(F.coalesce("text", F.lit(""))))
