"""SentencePiece encoding as a shortest path through a weighted transducer, and decoding."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as pb

from pricelake.llm.workers import portions, ship_package

SPACE = "▁"
#: Parts of a text that are segmented one by one: up to the start of a run of spaces, or up to
#: the end of a run of letters where no piece of the model goes on with anything else.
SPACED = re.compile(r"▁*[^▁]+|▁+")
LETTERS = re.compile(r"▁*(?:[^\w▁]|[\d_²])*[^\W\d_²]+|▁*(?:[^\w▁]|[\d_²])+|▁+")
LETTER_THEN_OTHER = re.compile(r"[^\W\d_²][\W\d_²]")
NORMAL, BYTE = 1, 6
#: Words whose ids a Python worker keeps.
KNOWN_UNITS = 300_000


class Transducer(dict):
    """Normaliser, pieces and byte fallback of a byte-pair SentencePiece model.

    States are positions in a normalised unit together with the piece that led there; arcs
    are pieces of weight 1, and an arc may follow another only if the model's merges keep
    the two apart. In a byte-pair vocabulary exactly one path has neighbours that all agree
    in this way: the segmentation that merging the whole unit gives. So the first complete
    path found is the lightest one.
    """

    def __init__(self, model_file: bytes, limit: int = KNOWN_UNITS):
        super().__init__()
        model = pb.ModelProto()
        model.ParseFromString(model_file)
        normaliser = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or normaliser.precompiled_charsmap:
            raise ValueError("only byte-pair models without a character map are supported")
        if normaliser.remove_extra_whitespaces or not normaliser.escape_whitespaces:
            raise ValueError("only models that keep white space as it is are supported")
        self.prefix = SPACE if normaliser.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.unknown = model.trainer_spec.unk_id
        self.spelled = [p.piece.encode() if p.type == NORMAL else b"" for p in model.pieces]
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes([byte])
        self.pieces = {piece: piece for piece in self.ids}  # so that what is kept refers to one string a piece
        lengths: dict[str, set[int]] = {}
        self.shorter: dict[str, str] = {}  # longest piece that a piece starts with
        for piece in self.ids:
            lengths.setdefault(piece[:3], {2}).add(len(piece))
            starts = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            self.shorter[piece] = next((self.pieces[start] for start in starts if start in self.ids), piece[0])
        # Lengths of the pieces by their first three characters, the longest first.
        self.lengths = {start: tuple(sorted(found, reverse=True)) for start, found in lengths.items()}
        mixed = any(map(LETTER_THEN_OTHER.search, self.ids))
        self.split = (SPACED if mixed else LETTERS).findall
        self.agree: dict[tuple[str, str], bool] = {}
        self.edges: dict[str, tuple[list[tuple[str, float]], list[tuple[str, float]]]] = {}
        self.limit = limit

    def merge_edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What stood at the left and at the right edge while the piece was merged.

        Each with the score of the merge that used it up; the piece itself is never used up.
        """
        if known := self.edges.get(piece):
            return known
        parts, left, right = list(piece), [], []
        while len(parts) > 1:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            at = joined.index(score := max(joined))
            if at == 0:
                left.append((parts[0], score))
            if at == len(parts) - 2:
                right.append((parts[-1], score))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        known = self.edges[piece] = [*left, (piece, -np.inf)], [*right, (piece, -np.inf)]
        return known

    def follows(self, before: str, after: str) -> bool:
        """Whether no merge joins the edges of two pieces before each is complete."""
        key = before, after
        if (known := self.agree.get(key)) is None:
            if len(self.agree) >= self.limit:
                self.agree.clear()
            known = self.agree[key] = not any(
                (score := self.scores.get(a + b)) is not None and score > end_a and score >= end_b
                for a, end_a in self.merge_edges(before)[1]
                for b, end_b in self.merge_edges(after)[0]
            )
        return known

    def longest_arc(self, unit: str, start: int) -> str:
        """The longest piece that starts here, or else the single character."""
        pieces = self.pieces
        for length in self.lengths.get(unit[start : start + 3], (2,)):
            if piece := pieces.get(unit[start : start + length]):
                return piece
        return pieces.get(unit[start], unit[start])

    def shortest_path(self, unit: str) -> list[str]:
        """The pieces on the accepted path, trying the longest arc of each state first."""
        path, at, end, dead = [], 0, len(unit), set()
        piece = self.longest_arc(unit, 0)
        while True:
            ahead = at + len(piece), piece
            if (not path or self.follows(path[-1], piece)) and ahead not in dead:
                path.append(piece)
                at = ahead[0]
                if at == end:
                    return path
                piece = self.longest_arc(unit, at)
                continue
            while len(piece) == 1:  # no arc is left here: go back
                piece = path.pop()
                dead.add((at, piece))
                at -= len(piece)
            piece = self.shorter[piece]

    def __missing__(self, unit: str) -> bytes:
        """Ids of a unit as packed 32-bit integers, kept for the next time."""
        if len(self) >= self.limit:
            self.clear()
        ids: list[int] = []
        for piece in self.shortest_path(unit):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode()]
            else:
                ids.append(self.unknown)
        self[unit] = packed = array("i", ids).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.split(self.prefix + text.replace(" ", SPACE))))

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(self.prefix).replace(SPACE, " ")


@lru_cache(maxsize=2)
def transducer(model_file: bytes, limit: int) -> Transducer:
    return Transducer(model_file, limit)


def encode_texts(
    docs: DataFrame, model_file: bytes, text_col: str = "text", known_units: int = KNOWN_UNITS
) -> DataFrame:
    """Add ``token_ids`` (array of int), the encoding of every whole text, to ``docs``.

    ``model_file`` is the content of a byte-pair ``.model`` file. NULL and empty texts have
    no ids; equal texts have equal ids; an empty input gives no rows. Each Python worker keeps the ids
    of up to ``known_units`` words, about 0.5 MB a thousand, also after the job.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(model_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = transducer(model.value, known_units)
        for batch in portions(batches):
            packed = [encoder.encode(text.as_py()) for text in batch]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
            ids = np.frombuffer(b"".join(packed), np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))

    return docs.withColumn("token_ids", encode(F.coalesce(F.col(text_col), F.lit(""))))


def decode_ids(rows: DataFrame, model_file: bytes, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for.

    Decoding an encoded text gives the text back, but for the model's own space mark, which
    comes back as a space. NULL ids give NULL. Bytes that are no UTF-8 become U+FFFD.
    """
    ship_package(rows.sparkSession)
    model = rows.sparkSession.sparkContext.broadcast(model_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = transducer(model.value, KNOWN_UNITS)
        for batch in portions(batches):
            ids, ends = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_pylist()
            rows = zip(batch.is_valid().to_pylist(), ends, ends[1:])
            texts = [decoder.decode(ids[start:end].tolist()) if valid else None for valid, start, end in rows]
            yield pa.array(texts, pa.string())

    return rows.withColumn("decoded", decode(ids_col))
