"""Documents packed into training sequences of a fixed length, by best fit with a bounded number of open sequences."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm.parts import Parts, RecentValues, slices
from pricelake.llm.workers import ship_package

#: Bytes of a token id in a packed sequence.
ID_BYTES = 4
#: Pieces that leave a task in one batch.
BATCH_PIECES = 4096
#: How tokenizers of lower-case words without white space split a text.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same for lower-case texts of Latin characters; the tokenizer itself splits all others.
OTHER = r"[^\x{20}-\x{7E}\x{A1}-\x{233}]"
LETTERS, NUMBERS = "a-zªµºß-öø-ȳ", "0-9²³¹¼-¾"
WORD = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{LETTERS}]+|[{NUMBERS}]|[^\s{LETTERS}{NUMBERS}]+|\n")


def splits_words(tokenizer: dict) -> bool:
    """Whether a tokenizer lowers its input and splits it by WORD_PATTERN into byte-level words."""
    normaliser, splitter = tokenizer["normalizer"] or {}, tokenizer["pre_tokenizer"] or {}
    steps = [step["type"] for step in normaliser.get("normalizers", [])]
    first, *others = splitter.get("pretokenizers", [{}])
    pattern = first.get("pattern", {}).get("Regex")
    return (steps, pattern, [step["type"] for step in others]) == (
        ["NFC", "Replace", "Lowercase"],
        WORD_PATTERN,
        ["ByteLevel"],
    )


class IdEncoder:
    """Token ids of texts as packed little-endian 32-bit integers.

    A tokenizer that drops white space treats the parts between as texts of their own, so each
    distinct part is encoded once and kept, and where it splits parts into words, so is each
    distinct word. Any other tokenizer gets whole texts.
    """

    def __init__(self, tokenizer_json: str, limit: int = 300_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        drops_space = not self.tokenizer.encode("a \t\n\r a", add_special_tokens=False).ids[1:-1]
        self.by_part = drops_space and not any(re.search(r"\s", token) for token in self.added)
        self.by_word = splits_words(json.loads(tokenizer_json))
        self.odd = "|".join([OTHER, *map(re.escape, self.added)])
        self.parts = RecentValues(self.part_ids, limit)
        self.words = RecentValues(self.word_ids, limit)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}

    def part_ids(self, texts: list[str]) -> list[bytes]:
        encode = self.tokenizer.encode
        return [array("I", encode(text, add_special_tokens=False).ids).tobytes() for text in texts]

    def word_ids(self, words: list[str]) -> list[bytes]:
        tokenize, found = self.tokenizer.model.tokenize, []
        for word in words:
            as_letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in tokenize(as_letters)] if word != "\n" else []
            found.append(array("I", ids).tobytes())
        return found

    def ids_by_word(self, parts: list[str]) -> list[bytes]:
        """The ids of parts of Latin characters, from those of their distinct words."""
        words = pa.array(WORD.findall("\n".join(parts).lower() + "\n"), pa.string())
        ends = np.flatnonzero(pc.equal(words, "\n").to_numpy(zero_copy_only=False)) + 1
        split = Parts(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), words))
        ids, ends = split.joined(self.words.of(split.distinct), np.uint32)
        packed, ends = ids.tobytes(), (ends * ID_BYTES).tolist()
        return [packed[begin:end] for begin, end in zip(ends, ends[1:])]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where those of each text end, from 0."""
        if not self.by_part:
            whole = Parts(pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts))
            return whole.joined(self.parts.of(whole.distinct), np.uint32)
        parts = Parts(pc.ascii_split_whitespace(texts))
        if not self.by_word:
            return parts.joined(self.parts.of(parts.distinct), np.uint32)
        odd = pc.match_substring_regex(pa.array(parts.distinct, pa.string()), self.odd)
        rows = list(zip(parts.distinct, odd.to_numpy(zero_copy_only=False).tolist(), strict=True))
        latin = iter(self.ids_by_word([part for part, is_odd in rows if not is_odd]))
        others = iter(self.parts.of([part for part, is_odd in rows if is_odd]))
        return parts.joined([next(others if is_odd else latin) for _, is_odd in rows], np.uint32)


@lru_cache(maxsize=2)
def id_encoder(tokenizer_json: str) -> IdEncoder:
    return IdEncoder(tokenizer_json)


class OpenSequences:
    """At most ``most_open`` unfinished sequences, found by their free space.

    Bit ``f`` of an integer says whether some open sequence has ``f`` tokens free, so the best
    fit for a piece is the lowest bit from its length on. If a new sequence would be one too
    many, the fullest is closed.
    """

    def __init__(self, length: int, most_open: int, first_id: int):
        self.length, self.most_open, self.next_id = length, most_open, first_id
        self.free = 0
        self.by_free: list[list[int]] = [[] for _ in range(length + 1)]
        self.n_open = 0

    def take(self, free: int) -> int:
        """Remove and return an open sequence with ``free`` tokens free."""
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``size`` tokens."""
        fitting = self.free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self.take(free)
        else:
            free, sequence = self.length, self.next_id
            self.next_id += 1
        if left := free - size:
            if self.n_open == self.most_open:
                self.take((self.free & -self.free).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.n_open += 1
        return sequence, self.length - free


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    end_id: int = 0,
    most_open: int = 4096,
) -> DataFrame:
    """Put the token ids of all documents into as few sequences of ``length`` tokens as possible.

    ``tokenizer_json`` is the content of a ``tokenizer.json`` file. Each document is its ids
    followed by ``end_id``. Only documents longer than a sequence are cut, into full pieces and a
    rest. Returns one row per piece: ``id_col``, piece (from 0), start (the document's tokens
    before it), token_ids (packed little-endian 32-bit integers), sequence_id and offset, the
    place in that sequence; the pieces of a sequence follow each other without gaps.

    Each task packs its own documents as they arrive, the longest of each batch first, into a
    fixed number of open sequences, so its memory does not grow with its input. At its end some
    sequences stay partly filled, at most one or two in practice. A retried task gives the same
    rows with the same ids.

    NULL and empty texts are one piece that holds ``end_id`` alone. Repeated rows are packed each.
    An empty input gives no rows. Other columns of ``docs`` are not read.
    """
    if length < 1 or most_open < 1:
        raise ValueError("length and most_open must be at least 1")
    ship_package(docs.sparkSession)
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_col].dataType.simpleString()
    end, cut = end_id.to_bytes(ID_BYTES, "little"), length * ID_BYTES

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(source.value)
        sequences = OpenSequences(length, most_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            pieces: list[tuple[int, int, bytes]] = []
            for first, part in slices(batch, "text"):
                ids, ends = encoder.encode(part["text"])
                ids, ends = ids.astype("<u4").tobytes(), (ends * ID_BYTES).tolist()
                for row, (begin, stop) in enumerate(zip(ends, ends[1:]), first):
                    document = ids[begin:stop] + end
                    pieces += [(row, start, document[start : start + cut]) for start in range(0, len(document), cut)]
            pieces.sort(key=lambda piece: -len(piece[2]))
            for first in range(0, len(pieces), BATCH_PIECES):
                rows, starts, ids = zip(*pieces[first : first + BATCH_PIECES], strict=True)
                places, offsets = zip(*(sequences.place(len(i) // ID_BYTES) for i in ids), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array(rows)),
                        pa.array([start // cut for start in starts], pa.int32()),
                        pa.array([start // ID_BYTES for start in starts], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(places, pa.int64()),
                        pa.array(offsets, pa.int64()),
                    ],
                    ["id", "piece", "start", "token_ids", "sequence_id", "offset"],
                )

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    columns = f"id {id_type}, piece int, start long, token_ids binary, sequence_id long, offset long"
    return texts.mapInArrow(pack, columns).withColumnRenamed("id", id_col)
