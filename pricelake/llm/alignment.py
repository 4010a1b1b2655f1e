"""Which tokens of two tokenizers cover the same bytes of a text, and how common each pairing is."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricelake.llm.parts import Parts, RecentValues, slices
from pricelake.llm.workers import ship_package
from pricelake.sources.workspace import fresh_dir

#: Texts in which a space does not simply part two words: there the tokenizers may join what it parts.
ODD_SPACE = r"[\s\x{B}\x{1C}-\x{1F}\x{85}\p{Z}] |^ | $|^$"
#: Links that a task counts at once.
COUNT_LINKS = 2_000_000
#: Most id pairs whose counts are sent to every executor (about 70 MB).
BROADCAST_PAIRS = 4_000_000


#: Units that are tokenized together.
JOINED_UNITS = 1000


class Side:
    """What the tokens of one tokenizer spell."""

    def __init__(self, spelled: list[bytes]):
        self.spelled, self.lengths = spelled, np.array([len(token) for token in spelled])

    def tokens(
        self, data: bytes, stops: np.ndarray, ids: list[int], spans: list[tuple[int, int]], shift: int
    ) -> list[bytes] | None:
        """For joined texts that end at the bytes ``stops``, the tokens of each; None if they do not spell ``data``.

        A token is packed as a 64-bit integer of its id and the number of bytes it covers. Spans
        count characters, ``shift`` of them left out. A token ends inside a character if its span is
        empty or the next one starts in the same character; then the bytes of the tokens up to
        there say where.
        """
        if data != b"".join([self.spelled[i] for i in ids]):
            return None
        first, last = np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans)).reshape(-1, 2).T + shift
        inside = (first == last) | np.append(first[1:] < last[:-1], False)
        byte_at = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        ids = np.array(ids, np.int64)
        ends = np.where(inside, np.cumsum(self.lengths[ids]), byte_at[last])
        packed = (ids << 32 | np.diff(ends, prepend=0)).tobytes()
        cuts = [0, *(8 * np.searchsorted(ends, stops, "right")).tolist()]
        return [packed[start:stop] for start, stop in zip(cuts, cuts[1:])]


class Aligner:
    """Aligns a byte-level tokenizer (left) with a SentencePiece model (right).

    Both tokenizers part a text before a space that follows other than white space, so texts are
    cut there into units, and frequent units are tokenized once.
    """

    def __init__(self, tokenizer_json: str, model_file: bytes, limit: int = 300_000):
        self.left = Tokenizer.from_str(tokenizer_json)
        self.left.encode_special_tokens = True  # their strings in a text are plain text
        self.right = SentencePieceProcessor(model_proto=model_file)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        left = [self.left.id_to_token(i) or "" for i in range(self.left.get_vocab_size())]
        self.left_side = Side([
            bytes(map(letters.__getitem__, token)) if letters.keys() >= set(token) else token.encode() for token in left
        ])
        pieces = [self.right.id_to_piece(i) for i in range(self.right.vocab_size())]
        self.right_side = Side([
            bytes([int(piece[3:5], 16)]) if self.right.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ])
        self.known = RecentValues(self.tokenize, limit)
        self.by_unit = not any(re.search("[^▁]▁", piece) for piece in pieces)
        self.written = pa.array(
            [f"{i}{mark}" for i in range(len(left)) for mark in ",|"]
            + [f"{i}{mark}" for i in range(len(pieces)) for mark in ",;"]
        )

    def tokenize(self, units: list[str]) -> list[tuple[bytes, bytes] | None]:
        """The tokens of both sides for each unit; None if they do not spell it.

        Units are given without their first space, which the model puts before its input itself.
        Those that end in white space are tokenized alone, all others many at a time.
        """
        found, together = [], []
        for unit in units:
            alone = not self.by_unit or not unit or unit[-1].isspace()
            if together and (alone or len(together) == JOINED_UNITS):
                found += self.tokenize_joined(together)
                together = []
            if alone:
                found += self.tokenize_joined([unit])
            else:
                together.append(unit)
        return found + self.tokenize_joined(together) if together else found

    def tokenize_joined(self, units: list[str]) -> list[tuple[bytes, bytes] | None]:
        rest = " ".join(units)
        data, stops = f" {rest}".encode(), np.cumsum([1 + len(unit.encode()) for unit in units])
        encoded = self.left.encode(f" {rest}", add_special_tokens=False)
        left = self.left_side.tokens(data, stops, encoded.ids, encoded.offsets, 0)
        mapped = self.right.encode(rest, return_type="offset_mapping")
        right = self.right_side.tokens(data, stops, mapped["ids"], mapped["offsets"], 1)
        if left is not None and right is not None:
            return list(zip(left, right, strict=True))
        return [self.tokenize_joined([unit])[0] for unit in units] if len(units) > 1 else [None]

    def units(self, text: str) -> list[str]:
        """Any text cut before spaces where both tokenizers part it, each unit without its first space."""
        if not text or not self.by_unit:
            return [text] if text else []
        units, joined = [], None
        for word in text.split(" "):
            joined = word if joined is None else f"{joined} {word}"
            if joined and not joined[-1].isspace():
                units.append(joined)
                joined = None
        if joined is None:
            return units
        # The model adds no space to an empty text, so a last space stays with the word before.
        return [*units, joined] if joined or not units else [*units[:-1], f"{units[-1]} "]

    def parts(self, texts: pa.StringArray) -> Parts:
        odd = pc.match_substring_regex(texts, ODD_SPACE)
        if self.by_unit and not pc.any(odd).as_py():
            return Parts(pc.split_pattern(texts, " "))
        return Parts(pa.array([self.units(text) for text in texts.to_pylist()], pa.list_(pa.string())))

    def align(self, texts: pa.StringArray) -> dict[str, pa.Array]:
        """The columns of ``align_tokens`` for texts that are not NULL."""
        parts = self.parts(texts)
        known = self.known.of(parts.distinct)
        if None in known:
            spelled = parts.sums(np.array([tokens is None for tokens in known], np.int64)) == 0
            return self.align(pc.if_else(pa.array(spelled), texts, ""))
        (left, left_stops), (right, right_stops) = (
            parts.joined([tokens[side] for tokens in known], np.int64) for side in (0, 1)
        )
        left, left_cuts = left >> 32, np.cumsum(left & 0xFFFFFFFF)
        right, right_cuts = right >> 32, np.cumsum(right & 0xFFFFFFFF)

        # Between two neighbouring cuts lie the bytes that one token of each side shares: one link.
        marks = np.zeros(1 + (left_cuts[-1] if len(left) else 0), np.uint8)
        marks[left_cuts] = 1
        marks[right_cuts] += 2
        cuts = np.flatnonzero(marks)
        cut = marks[cuts]
        left_of, right_of = (np.cumsum(cut & side > 0) - (cut & side > 0) for side in (1, 2))
        pairs = left[left_of] << 32 | right[right_of]
        link_stops = np.searchsorted(cuts, np.append(0, left_cuts)[left_stops], "right")
        group_stops = np.append(0, np.cumsum(cut == 3))[link_stops]
        links = [packed_links(pairs[start:stop]) for start, stop in zip(link_stops, link_stops[1:])]

        # Ids are written group by group, those of the left side first.
        left_last, right_last = marks[left_cuts] == 3, marks[right_cuts] == 3
        left_before, right_before = (np.append(0, np.flatnonzero(last) + 1) for last in (left_last, right_last))
        ids = np.empty(len(left) + len(right), np.int64)
        ids[np.arange(len(left)) + right_before[np.cumsum(left_last) - left_last]] = 2 * left + left_last
        ids[np.arange(len(right)) + left_before[np.cumsum(right_last) - right_last + 1]] = (
            2 * (right + len(self.left_side.spelled)) + right_last
        )
        written = pa.ListArray.from_arrays((left_stops + right_stops).astype(np.int32), self.written.take(pa.array(ids)))
        return {
            "n_left": pa.array(np.diff(left_stops)),
            "n_right": pa.array(np.diff(right_stops)),
            "n_groups": pa.array(np.diff(group_stops)),
            "n_links": pa.array(np.diff(link_stops)),
            "groups": pc.utf8_rtrim(pc.binary_join(written, ""), ";"),
            "links": pa.array(links, pa.binary()),
        }


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, model_file: bytes) -> Aligner:
    return Aligner(tokenizer_json, model_file)


def packed_links(pairs: np.ndarray) -> bytes:
    """Id pairs in ascending order, as differences, compressed."""
    return pa.compress(np.diff(np.sort(pairs), prepend=0).tobytes(), codec="zstd", asbytes=True)


def unpacked_links(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The id pairs of each row of a batch with n_links and links."""
    for size, links in zip(batch["n_links"].to_pylist(), batch["links"], strict=True):
        data = pa.decompress(links.as_buffer(), decompressed_size=8 * size, codec="zstd") if size else b""
        yield np.cumsum(np.frombuffer(data, np.int64))


def align_tokens(
    docs: DataFrame,
    tokenizer_json: str,
    model_file: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Align the tokens of two tokenizers in every whole text.

    ``tokenizer_json`` is the content of a byte-level ``tokenizer.json``, ``model_file`` that of a
    SentencePiece ``.model`` which puts a space before a text; the first tokenizer gets that space
    too. Tokens are linked where they share a byte, and bytes at which tokens of both end cut them
    into groups.

    Returns one row per input row: ``id_col``, n_left and n_right (tokens), n_groups, n_links, groups
    (as ``left ids|right ids``, ids parted by commas and groups by semicolons) and links (for
    ``weigh_links``). Texts that are NULL or empty, or that either tokenizer does not give back byte
    by byte, have no tokens: zeros, no groups and no links. Repeated rows are aligned each; an empty
    input gives no rows. Other columns of ``docs`` are not read.
    """
    ship_package(docs.sparkSession)
    tokenizers = docs.sparkSession.sparkContext.broadcast((tokenizer_json, model_file))
    id_type = docs.schema[id_col].dataType.simpleString()

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(*tokenizers.value)
        for batch in batches:
            for _, part in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"id": part["id"], **known.align(part["text"])})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    columns = f"id {id_type}, n_left long, n_right long, n_groups long, n_links long, groups string, links binary"
    return texts.mapInArrow(align, columns).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, documents, best): in how many rows each id pair is linked, and whether no other
    partner of its left id is linked in more.

    Tasks count the pairs of their own rows first, so a frequent pair costs one row for every
    COUNT_LINKS links of a task. There is one highest count for each entry of the left vocabulary.
    """

    def counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
        pairs, documents = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_pydict({"pair": pairs, "documents": documents})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for pairs in unpacked_links(batch):
                waiting.append(np.unique(pairs))
                size += len(waiting[-1])
                if size >= COUNT_LINKS:
                    yield counted(waiting)
                    waiting, size = [], 0
        if waiting:
            yield counted(waiting)

    parts = aligned.select("n_links", "links").mapInArrow(count, "pair long, documents long")
    counts = parts.groupBy("pair").agg(F.sum("documents").alias("documents")).checkpoint()
    left = F.shiftright("pair", 32)
    highest = counts.groupBy(left.alias("left")).agg(F.max("documents").alias("highest"))
    return counts.join(highest, left == F.col("left")).select(
        "pair", "documents", (F.col("documents") == F.col("highest")).alias("best")
    )


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by what the whole corpus says about them: n_best and count_sum.

    ``aligned`` is what ``align_tokens`` returns, with any other columns; they are kept. The count of
    an id pair is the number of rows in which it is linked. n_best are the links whose count no other partner of the same left id
    exceeds, count_sum adds the counts of all links. Rows without links have zeros; an empty input
    gives no rows.

    The rows are stored once in the session's checkpoint folder and read twice. Counts reach them as
    a broadcast up to BROADCAST_PAIRS pairs, and in a join beyond that.
    """
    spark = aligned.sparkSession
    ship_package(spark)
    folder = fresh_dir(spark, "alignment")
    numbered = aligned.withColumn("link_row", F.monotonically_increasing_id())
    numbered.write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(numbered.schema).parquet(folder)
    counts = pair_counts(stored).checkpoint()
    if counts.count() <= BROADCAST_PAIRS:
        return weighed_by_table(stored, counts).drop("links", "link_row")

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in zip(batch["link_row"].to_pylist(), unpacked_links(batch), strict=True):
                pairs, times = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_pydict({"link_row": np.full(len(pairs), row), "pair": pairs, "times": times})

    linked = stored.select("link_row", "n_links", "links").mapInArrow(explode, "link_row long, pair long, times long")
    sums = (
        linked.join(counts, "pair")
        .groupBy("link_row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
        )
    )
    return stored.join(sums, "link_row", "left").na.fill(0, ("n_best", "count_sum")).drop("links", "link_row")


def weighed_by_table(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """The three sums from a table of all counts that every executor holds."""
    table = counts.orderBy("pair").toArrow()
    known = stored.sparkSession.sparkContext.broadcast(
        tuple(table[name].to_numpy() for name in ("pair", "documents", "best"))
    )

    @F.arrow_udf("struct<n_best:long,count_sum:long>")
    def weigh(n_links: pa.Array, links: pa.Array) -> pa.Array:
        pairs, documents, best = known.value
        sums = [(0, 0)] * len(links)
        for row, found in enumerate(unpacked_links(pa.RecordBatch.from_arrays([n_links, links], ["n_links", "links"]))):
            places = np.searchsorted(pairs, found)
            sums[row] = int(best[places].sum()), int(documents[places].sum())
        n_best, count_sum = zip(*sums, strict=True) if sums else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())], ["n_best", "count_sum"]
        )

    return stored.withColumn("sums", weigh("n_links", "links")).select("*", "sums.*").drop("sums")
