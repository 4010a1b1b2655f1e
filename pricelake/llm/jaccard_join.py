"""Near-duplicate documents: an exact Jaccard join of word n-gram sets, verified in prefix trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.llm.hashing import RangeHashes, mixed
from pricelake.llm.workers import portions, ship_package
from pricelake.sources.workspace import checkpoint_root

#: Most documents whose ids are sent to every executor to pick their texts (about 100 MB).
BROADCAST_ROWS = 2_000_000
#: How far the sizes of sets that share a partitioning reach.
CLASS_RATIO = 1.25
#: Signatures that are brought together in one group.
GROUP_SIGNATURES = 2_000_000
#: Length of a sketch in 64-bit words. Unrelated sets differ in about half its bits, so it tells them
#: from similar ones up to some 4,000 tokens at 80 per cent and 9,000 at 90.
SKETCH_WORDS = 32
#: Pairs whose sketches are compared at once.
COMPARED_PAIRS = 100_000
#: Texts whose sets are dealt out together, and pairs whose texts are compared together.
DEALT_TEXTS, CHECKED_PAIRS = 2_500, 1_000
#: Sets are compared with one centre a part as long as that links one in so many of those still open.
OPEN_A_LINK = 10
#: Tokens that a node of the prefix tree holds.
BLOCK = 16


def ngram_set(text: str, size: int) -> np.ndarray:
    """Hashes of the distinct word n-grams, in ascending order, which is the global order.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer
    words is one n-gram; a text without a word has none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    size = min(size, len(words))
    return np.unique(RangeHashes(data).of(starts[: len(starts) - size + 1], ends[size - 1 :]))


@dataclass(frozen=True)
class Partitioning:
    """Which parts of two sets must agree for their Jaccard similarity to reach percent / 100.

    Such sets differ in at most (a + b) * (100 - percent) / (100 + percent) tokens. If tokens
    are dealt to one part more than that, some part is the same in both. How many parts there
    are depends on the size, so sets are put into classes of sizes; a set also takes part in
    the next class if a set there may still be similar to it.
    """

    percent: int

    def first_size(self, number: int) -> int:
        return ceil(CLASS_RATIO**number)

    def classes(self, size: int) -> list[int]:
        number = 0
        while self.first_size(number + 1) <= size:
            number += 1
        return [number, number + 1] if 100 * size >= self.percent * self.first_size(number + 1) else [number]

    def parts(self, number: int) -> int:
        largest = self.first_size(number + 1) - 1
        return 2 * largest * (100 - self.percent) // (100 + self.percent) + 1

    def signatures(self, tokens: np.ndarray) -> np.ndarray:
        """One hash for each part of the set, different for each class and part.

        Empty parts are left out where there are more than 16: similar sets then agree in
        several parts, which are never all empty.
        """
        found = []
        for number in self.classes(len(tokens)) if len(tokens) else []:
            parts = self.parts(number)
            part = (tokens >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            sums = np.append(np.uint64(0), np.cumsum(mixed(tokens), dtype=np.uint64))[edges]
            names = np.arange(parts, dtype=np.uint64) + np.uint64(number << 32)
            content = mixed(mixed(np.diff(sums)) + names)
            found.append(content[np.diff(edges) > 0] if parts > 16 else content)
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """SKETCH_WORDS * 64 bits, each the parity of the tokens dealt to it: sets differ in no fewer tokens."""
    size = 64 * SKETCH_WORDS
    bits = np.bincount((tokens % np.uint64(size)).astype(np.intp), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def set_name(tokens: np.ndarray) -> int:
    """A 64-bit name of a whole set."""
    return int(mixed(mixed(tokens).sum(keepdims=True)).view(np.int64)[0])


def signature_runs(sets: dict[int, np.ndarray], deal: Partitioning, groups: int) -> dict[str, list]:
    """The signatures of many sets, sorted and cut by the group that each belongs to.

    A group takes an equal share of all signatures, so 32 bits are enough to tell those of one
    group apart; the few that meet by chance are sorted out by the exact comparison.
    """
    names = np.array(list(sets), np.int64)
    found = [deal.signatures(tokens) for tokens in sets.values()]
    owners = np.repeat(np.arange(len(sets)), [len(f) for f in found])
    signatures = np.concatenate(found)
    place = (signatures >> np.uint64(32)) % np.uint64(groups)
    order = np.argsort(place, kind="stable")
    edges = np.searchsorted(place[order], np.arange(groups + 1, dtype=np.uint64))
    rows: dict[str, list] = {"place": [], "signatures": [], "owners": [], "nodes": []}
    for number in np.flatnonzero(np.diff(edges)):
        part = order[edges[number] : edges[number + 1]]
        present, owner = np.unique(owners[part], return_inverse=True)
        rows["place"].append(int(number))
        rows["signatures"].append(signatures[part].astype(np.uint32).tobytes())
        rows["owners"].append(owner.astype(np.uint16 if len(sets) <= 1 << 16 else np.uint32).tobytes())
        rows["nodes"].append(names[present].tobytes())
    return rows


def shared_parts(runs: pd.DataFrame) -> pd.DataFrame:
    """(part, node, members) for every signature of a group that belongs to more than one set.

    ``members`` is how many sets share the part.
    Near copies share many parts. Parts with the same nodes say the same, so one of them stays.
    """
    signatures, nodes = [], []
    for run in runs.itertuples():
        found = np.frombuffer(run.signatures, np.uint32)
        width = np.uint16 if len(run.owners) == 2 * len(found) else np.uint32
        signatures.append(found)
        nodes.append(np.frombuffer(run.nodes, np.int64)[np.frombuffer(run.owners, width)])
    signatures, nodes = np.concatenate(signatures), np.concatenate(nodes)
    order = np.argsort(signatures, kind="stable")
    signatures, nodes = signatures[order], nodes[order]
    same = np.append(False, signatures[1:] == signatures[:-1])
    shared = same | np.append(same[1:], False)
    found = pd.DataFrame({"part": signatures[shared].astype(np.int64), "node": nodes[shared]}).drop_duplicates()
    found = found[found.duplicated("part", keep=False)]
    if len(found):
        starts = np.flatnonzero(np.diff(found["part"], prepend=-1))
        together = np.add.reduceat(mixed(found["node"].to_numpy().view(np.uint64)), starts)
        _, kept = np.unique(together, return_index=True)
        found = found[found["part"].isin(found["part"].to_numpy()[starts[kept]])]
    members = found.groupby("part")["node"].transform("size")
    return found.assign(part=found["part"] + (int(runs["place"].iloc[0]) << 32), members=members)


@dataclass
class Node:
    """A node of a prefix tree: tokens, the sets that end here, and the sizes below."""

    tokens: np.ndarray
    depth: int
    ends: list[int] = field(default_factory=list)
    children: dict[bytes, Node] = field(default_factory=dict)
    smallest: int = 1 << 62
    largest: int = 0


def prefix_tree(sets: list[np.ndarray]) -> Node:
    """A tree in which sets share the nodes of their common beginnings."""
    root = Node(np.zeros(0, np.uint64), 0)
    for number, tokens in enumerate(sets):
        node = root
        for start in range(0, len(tokens), BLOCK):
            block = tokens[start : start + BLOCK]
            node = node.children.setdefault(block.tobytes(), Node(block, start + len(block)))
            node.smallest, node.largest = min(node.smallest, len(tokens)), max(node.largest, len(tokens))
        node.ends.append(number)
    return root


def similar(probe: np.ndarray, root: Node, percent: int) -> list[int]:
    """Sets of the tree whose Jaccard similarity with ``probe`` is at least percent / 100.

    What a beginning has in common with the probe is counted once for all sets that share it.
    A subtree is left out if even a full match of all that remains could not be enough.
    """
    found, open_nodes = [], [(root, 0)]
    while open_nodes:
        node, common = open_nodes.pop()
        if len(node.tokens):
            places = np.searchsorted(probe, node.tokens)
            inside = places < len(probe)
            common += int((probe[places[inside]] == node.tokens[inside]).sum())
            left = min(node.largest - node.depth, len(probe) - int(places[-1]))
            if (100 + percent) * (common + left) < percent * (len(probe) + node.smallest):
                continue
            if (100 + percent) * common >= percent * (len(probe) + node.depth):
                found += node.ends
        open_nodes += [(child, common) for child in node.children.values()]
    return found


def pairs_across(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs (left, right) of sets of one part but different components that size and sketch do not rule out.

    The rows (part, node, component, size, sketch) come in the order of their parts.
    """

    def compared(rows: list[np.ndarray]) -> pa.RecordBatch:
        part, node, component, size, sketch = rows
        starts = np.append(np.flatnonzero(np.diff(part, prepend=part[0] - 1)), len(part))
        found = [np.zeros((0, 2), np.int64)]
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            step = max(1, COMPARED_PAIRS // int(end - start))
            for first in range(start, end - 1, step):
                ones = np.arange(first, min(first + step, end))[:, None]
                twos = np.arange(first + 1, end)[None]
                close = 100 * np.minimum(size[ones], size[twos]) >= percent * np.maximum(size[ones], size[twos])
                one, two = np.nonzero((ones < twos) & (component[ones] != component[twos]) & close)
                one, two = one + first, two + first + 1
                bits = np.zeros(len(one), np.int64)
                # Most pairs are ruled out by the first words of their sketches.
                for word in range(0, SKETCH_WORDS, 8):
                    words = slice(word, word + 8)
                    bits += np.bitwise_count(sketch[one, words] ^ sketch[two, words]).sum(axis=1, dtype=np.int64)
                    kept = (100 + percent) * bits <= (100 - percent) * (size[one] + size[two])
                    one, two, bits = one[kept], two[kept], bits[kept]
                found.append(np.sort(np.stack([node[one], node[two]], axis=1), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.RecordBatch.from_pydict({"left": pairs[:, 0], "right": pairs[:, 1]})

    waiting: list[list[np.ndarray]] = []
    for batch in batches:
        if not len(batch):
            continue
        rows = [batch[name].to_numpy() for name in ("part", "node", "component", "size")]
        rows.append(batch["sketch"].flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS))
        waiting.append(rows)
        # The last part of a batch may go on in the next one.
        last = int(np.searchsorted(rows[0], rows[0][-1]))
        if last or waiting[0][0][0] != rows[0][0]:
            held = [np.concatenate(columns) for columns in zip(*waiting, strict=True)]
            edge = len(held[0]) - (len(rows[0]) - last)
            yield compared([column[:edge] for column in held])
            waiting = [[column[edge:] for column in held]]
    if waiting:
        yield compared([np.concatenate(columns) for columns in zip(*waiting, strict=True)])


def verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (left, right) of sets that are similar. ``texts`` has node and text.

    Texts take less than half the room of their sets, so they are what is sent to the pairs.
    """

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, CHECKED_PAIRS):
            rows = zip(*(batch[name].to_pylist() for name in ("left", "right", "probe", "text")), strict=True)
            left, right = [], []
            for node, group in groupby(rows, key=lambda row: row[0]):
                group = list(group)
                tree = prefix_tree([ngram_set(row[3], words) for row in group])
                linked = similar(ngram_set(group[0][2], words), tree, percent)
                left += [node] * len(linked)
                right += [group[i][1] for i in linked]
            yield pa.RecordBatch.from_pydict(
                {"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())}
            )

    # Both joins read the texts from one exchange.
    texts = texts.repartition("node")
    return (
        pairs.join(texts.withColumnRenamed("node", "right"), "right")
        .join(texts.select(F.col("node").alias("left"), F.col("text").alias("probe")), "left")
        .mapInArrow(check, "left long, right long")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents linked by Jaccard similarity of their word n-grams, directly or in chains.

    Returns one row per input row: ``id_col``, n_shingles (size of its set) and component_id,
    the smallest id of its group. Two documents are linked when their sets share at least
    ``percent`` per cent of their union. Documents without a word, NULL included, are alone.

    Equal sets are one node from the start. Sets that agree in a part (see Partitioning) are
    candidates. Each is first compared with one centre of its part only: the set that shares most
    parts with others, so the most typical of a family of near copies. That is done again with
    other centres while it links many, each time in linear time. Then all pairs of a part that are
    still in different components are compared. Every time, pairs whose sketches differ in more bits
    than similar sets have different tokens are dropped unseen, and the rest is checked exactly.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    deal = Partitioning(percent)
    id_type = docs.schema[id_col].dataType.simpleString()

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = [ngram_set(text.as_py(), words) for text in batch["text"]]
            nodes = [set_name(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "node": pa.array(nodes, pa.int64()),
                    "sketch": pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64())),
                    "signatures": pa.array([len(deal.signatures(s)) for s in sets], pa.int64()),
                }
            )

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    described = texts.mapInArrow(
        describe, f"id {id_type}, n_shingles long, node long, sketch array<long>, signatures long"
    ).checkpoint()
    nodes = (
        described.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    )

    total = described.agg(F.sum("signatures")).first()[0] or 0
    groups = 1 + total // GROUP_SIGNATURES

    def deal_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, DEALT_TEXTS):
            sets = {set_name(s): s for s in (ngram_set(text.as_py(), words) for text in batch["text"]) if len(s)}
            if sets:
                yield pa.RecordBatch.from_pydict(signature_runs(sets, deal, groups))

    runs = texts.mapInArrow(deal_out, "place long, signatures binary, owners binary, nodes binary")
    members = runs.groupBy("place").applyInPandas(shared_parts, "part long, node long, members long").checkpoint()
    weights = members.groupBy("node").agg(F.sum("members").alias("weight")).checkpoint()
    known = nodes.join(weights.select("node"), "node").checkpoint()

    def similar_pairs(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar indeed; only the texts of their documents are read again."""
        pairs = pairs.checkpoint()
        ends = pairs.select(F.col("left").alias("node")).union(pairs.select("right")).distinct()
        wanted = known.join(ends, "node").select("id", "node").checkpoint()
        if wanted.count() <= BROADCAST_ROWS:
            wanted = F.broadcast(wanted)
        return verified(pairs, texts.join(wanted, "id").select("node", "text"), words, percent)

    def possible(pairs: DataFrame) -> DataFrame:
        """Pairs that sizes and sketches do not rule out."""
        left = known.select(F.col("node").alias("left"), F.col("size").alias("a"), F.col("sketch").alias("s"))
        right = known.select(F.col("node").alias("right"), F.col("size").alias("b"), F.col("sketch").alias("t"))
        return pairs.join(left, "left").join(right, "right").where(may_link("a", "b", "s", "t")).select("left", "right")

    def may_link(a: str, b: str, s: str, t: str) -> F.Column:
        bits = sum(F.bit_count(F.get(s, F.lit(i)).bitwiseXOR(F.get(t, F.lit(i)))) for i in range(SKETCH_WORDS))
        sizes = 100 * F.least(a, b) >= percent * F.greatest(a, b)
        return sizes & ((100 + percent) * bits <= (100 - percent) * (F.col(a) + F.col(b)))

    def still_open(members: DataFrame, labels: DataFrame) -> DataFrame:
        """Members of the parts that hold several components; ``alone`` are those without a link."""
        labelled = members.select("part", "node", "weight").join(labels, "node", "left")
        labelled = labelled.withColumn("alone", F.isnull("component"))
        labelled = labelled.withColumn("component", F.coalesce("component", "node"))
        apart = labelled.groupBy("part").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return labelled.join(apart.where("low != high"), "part", "left_semi").checkpoint()

    links = spark.createDataFrame([], "left long, right long")
    rest = members.join(weights, "node").select(
        "part", "node", "weight", F.col("node").alias("component"), F.lit(True).alias("alone")
    )
    while True:
        # Sets without a link come first, so that each family in a part gets a centre of its own.
        centre = F.max(F.struct("alone", "weight", "node", "component")).alias("centre")
        rest = rest.join(rest.groupBy("part").agg(centre), "part").where("node != centre.node")
        stars = rest.where("component != centre.component")
        stars = stars.select(F.col("centre.node").alias("left"), F.col("node").alias("right"))
        found = similar_pairs(possible(stars.distinct())).checkpoint()
        links = links.union(found)
        labels = connected_components(links)
        rest = still_open(rest, labels)
        still = rest.select("node").distinct().count()
        if not still or OPEN_A_LINK * found.count() <= still:
            break

    rest = rest.join(known.select("node", "size", "sketch"), "node")
    by_part = rest.select("part", "node", "component", "size", "sketch").repartition("part").sortWithinPartitions("part")
    across = by_part.mapInArrow(lambda batches: pairs_across(batches, percent), "left long, right long")
    more = similar_pairs(across.distinct()).checkpoint()
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    placed = described.select("id", "n_shingles", "node").join(labels, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
