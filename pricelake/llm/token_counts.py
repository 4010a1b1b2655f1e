"""Token counts of whole texts from a tokenizer's piece count per distinct pre-token."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm.workers import ship_package

#: Texts of these characters only are split here; the tokenizer itself splits all others.
OTHER = re.compile("[^\t\n\r\x20-\x7E\xA1-ȳ]")
LETTERS, NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ȳ", "0-9²³¹¼-¾"
PRE_TOKEN = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^\s{LETTERS}{NUMBERS}]+|\s+(?!\S)|\s+"
)


class PieceCounts(dict):
    """Number of pieces by pre-token, counted on first sight; at most ``limit`` are kept."""

    def __init__(self, tokenizer: Tokenizer, limit: int = 1_000_000):
        super().__init__()
        self.model, self.limit = tokenizer.model, limit
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: 256 + i for i, b in enumerate(others)}

    def __missing__(self, token: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        as_letters = token.encode().decode("latin-1").translate(self.letters)
        self[token] = n = len(self.model.tokenize(as_letters))
        return n


class TokenCounter:
    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.pieces = PieceCounts(self.tokenizer)
        added = [re.escape(t["content"]) for t in json.loads(tokenizer_json)["added_tokens"]]
        self.added = re.compile("|".join(sorted(added, key=len, reverse=True)) or r"(?!)")

    def pre_tokens(self, text: str) -> list[str]:
        if not OTHER.search(text):
            return PRE_TOKEN.findall(text)
        spans = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in spans]

    def count(self, text: str) -> int:
        parts = self.added.split(text)
        frequencies: Counter[str] = Counter()
        for part in parts:
            frequencies.update(self.pre_tokens(part))
        pieces = map(self.pieces.__getitem__, frequencies)
        return len(parts) - 1 + sum(map(mul, frequencies.values(), pieces))


@lru_cache(maxsize=2)
def token_counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def token_counts(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(``id_col``, n_bytes, n_tokens) of every whole text under a byte-level BPE tokenizer.

    ``tokenizer_json`` is the content of a ``tokenizer.json`` file. A text is split into
    pre-tokens as the tokenizer does; each distinct pre-token is run through the merges
    once per worker and its piece count is joined to the document's pre-token frequencies.
    No token ids are built, and nothing is shuffled. Added tokens that stand in a text
    count as one token each. NULL and empty texts have 0 bytes and 0 tokens; repeated rows
    are counted each; an empty input gives no rows.
    """
    ship_package(docs.sparkSession)
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(source.value)
        for batch in batches:
            tokens = [counter.count(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_bytes"], pa.array(tokens, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
