"""Passages that occur more than once anywhere in a corpus, found with suffix arrays and removed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pricelake.llm.hashing import RangeHashes
from pricelake.llm.workers import ship_package
from pricelake.sources.workspace import checkpoint_root

#: Length of the byte strings whose smallest hash names the shard of a window.
GRAM = 32
#: Bytes that one suffix array holds, and most stretches of one name in a single shard.
SHARD_BYTES, SHARD_STRETCHES = 2_000_000, 3_000
#: Windows in one bucket when the shards of a frequent name are merged.
BUCKET_WINDOWS = 1_000_000
#: Most stretches that are sent to every executor (about 100 MB).
BROADCAST_ROWS = 1_000_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of ``length`` bytes into stretches of one name each.

    A window's name is the smallest hash of the short strings in it, so equal windows have
    equal names wherever they stand. Returns, by stretch: the name, the first window's start,
    the number of windows, a hash of all bytes covered, and whether the string behind the name
    occurs twice there (only then can two windows of one stretch be equal).
    """
    hashes = RangeHashes(data)
    grams = hashes.windows(GRAM)
    span = length - GRAM + 1
    names = sliding_minimum(grams, span)
    starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    counts = np.diff(np.append(starts, len(names)))
    content = hashes.of(starts, starts + counts + length - 1)
    twice = [np.count_nonzero(grams[s : s + n + span - 1] == names[s]) > 1 for s, n in zip(starts, counts)]
    return names[starts], starts, counts, content, np.array(twice, bool)


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in the order of their first ``depth`` bytes, eight at least.

    Suffixes are sorted by eight bytes; then those still tied are refined by the rank of a
    suffix that follows. That doubles the bytes compared each time; the last time the two
    parts overlap, so that exactly ``depth`` bytes count. Also returns for each suffix in order
    whether it differs from the one before in these bytes.
    """
    n = len(data)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : n + i]
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    first = np.append(True, ordered[1:] != ordered[:-1])
    rank = np.zeros(n + 1, np.int64)
    places = np.arange(n)
    rank[order] = np.maximum.accumulate(np.where(first, places, 0)) + 1
    reach = 8
    while reach < depth:
        tied = ~(first & np.append(first[1:], True))
        places = np.flatnonzero(tied)
        if not len(places):
            break
        step = min(reach, depth - reach)
        suffixes = order[places]
        following = rank[np.minimum(suffixes + step, n)]
        again = np.lexsort((following, rank[suffixes]))
        suffixes, following = suffixes[again], following[again]
        group = rank[suffixes]
        order[places] = suffixes
        new = np.append(True, (group[1:] != group[:-1]) | (following[1:] != following[:-1]))
        first[places] = new
        rank[suffixes] = np.maximum.accumulate(np.where(new, places, 0)) + 1
        reach += step
    return order, first


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, where strings of ``length`` bytes start that also start elsewhere in them."""
    data = b"".join(texts)
    ends = np.cumsum([len(text) for text in texts])
    order, first = suffix_array(np.frombuffer(data, np.uint8), length)
    group = np.cumsum(first)
    owner = np.searchsorted(ends, order, "right")
    whole = order + length <= ends[owner]
    order, group = order[whole], group[whole]
    counts = np.bincount(group, minlength=1)
    starts = np.sort(order[counts[group] > 1])
    cuts = np.searchsorted(starts, ends)
    begin = np.append(0, ends[:-1])
    return [part - start for part, start in zip(np.split(starts, cuts[:-1]), begin, strict=True)]


def covered(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes under strings of ``length`` bytes with these sorted starts."""
    if not len(starts):
        return starts, starts
    gap = np.flatnonzero(np.diff(starts) > length)
    return starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)] + length


def united_spans(spans: list[dict]) -> list[dict]:
    """Overlapping and touching spans made one, in order."""
    united: list[dict] = []
    for span in sorted(spans, key=lambda x: x["start"]):
        if united and span["start"] <= united[-1]["end"]:
            united[-1]["end"] = max(united[-1]["end"], span["end"])
        else:
            united.append(dict(span))
    return united


def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows sorted by name in shards of about SHARD_BYTES that never split a name."""
    shard, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size >= SHARD_BYTES and row["name"] != shard[-1]["name"]:
                yield shard
                shard, size = [], 0
            shard.append(row)
            size += len(row["bytes"])
    if shard:
        yield shard


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400
) -> DataFrame:
    """(``id_col``, spans) of the documents that hold repeated strings of ``length`` bytes.

    ``spans`` are the maximal runs of UTF-8 bytes (start, end) covered by a string of that
    length which also starts anywhere else, in the same document or another. NULL texts count
    as empty. Ids must be unique; an empty input gives no rows.

    Windows that could be equal share a name (see ``stretches``), so only names that occur
    again are looked at. Stretches that are equal as a whole need no comparison. The different
    stretches of one name meet in one shard, whose suffix array shows the windows they share.
    Where a name has too many for one shard, each task sorts the hashes of the windows it has
    and sends them on by range, so that the sorted runs of all tasks are merged range by range.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    kind = to_arrow_type(docs.schema[id_col].dataType)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    span_type = f"id {id_type}, start long, end long"

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[] for _ in range(6)]
            for key, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                data = np.frombuffer(text.as_py().encode("utf-8", "replace"), np.uint8)
                if len(data) >= length:
                    found = stretches(data, length)
                    columns[0] += [key] * len(found[0])
                    for column, values in zip(columns[1:], found, strict=True):
                        column.append(values.view(np.int64) if values.dtype == np.uint64 else values)
            merged = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch["id"].type), *map(pa.array, merged[:4]), pa.array(merged[4].astype(bool))],
                ["id", "name", "start", "windows", "content", "twice"],
            )

    pieces = texts.mapInArrow(
        cut, f"id {id_type}, name long, start long, windows long, content long, twice boolean"
    ).checkpoint()
    contents = pieces.groupBy("name", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start")).alias("first"), F.max("twice").alias("twice")
    )
    names = (
        contents.groupBy("name")
        .agg(F.count("*").alias("variants"), F.sum("copies").alias("total"), F.max("twice").alias("any_twice"))
        .where("total > 1 OR any_twice")
        .select("name", "variants", "any_twice")
    )
    shared = contents.join(names, "name").checkpoint()

    copied = shared.where("copies > 1").select("name", "content")
    whole = pieces.join(copied, ["name", "content"], "left_semi").select(
        "id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end")
    )

    # One of each different stretch is compared with the others of its name.
    compared = shared.where("variants > 1 OR any_twice").select("name", "content", "first", "variants")
    chosen = (
        pieces.join(compared, ["name", "content"])
        .where((F.col("id") == F.col("first.id")) & (F.col("start") == F.col("first.start")))
        .groupBy("id")
        .agg(F.collect_list(F.struct("name", "start", "windows", "variants")).alias("stretches"))
        .checkpoint()
    )
    size = chosen.agg(F.sum(F.size("stretches"))).first()[0] or 0

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, found in zip(*(batch[c].to_pylist() for c in ("id", "text", "stretches")), strict=True):
                data = text.encode("utf-8", "replace")
                for s in found:
                    part = data[s["start"] : s["start"] + s["windows"] + length - 1]
                    rows.append((s["name"], s["variants"], key, s["start"], part))
            for start in range(0, len(rows), 20_000):
                names_, variants, keys, starts, parts = zip(*rows[start : start + 20_000], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names_, pa.int64()),
                        pa.array(variants, pa.int64()),
                        pa.array(keys, batch["id"].type),
                        pa.array(starts, pa.int64()),
                        pa.array(parts, pa.binary()),
                    ],
                    ["name", "variants", "id", "start", "bytes"],
                )

    with_text = texts.join(F.broadcast(chosen) if size <= BROADCAST_ROWS else chosen, "id")
    parts = with_text.mapInArrow(read, f"name long, variants long, id {id_type}, start long, bytes binary")

    def spans_of(rows: list[tuple]) -> pa.RecordBatch:
        keys, starts, ends = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, kind), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["id", "start", "end"]
        )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            rows = []
            for row, starts in zip(shard, repeated_starts([r["bytes"] for r in shard], length), strict=True):
                rows += [(row["id"], row["start"] + a, row["start"] + b) for a, b in zip(*covered(starts, length))]
            yield spans_of(rows)

    few = parts.where(F.col("variants") <= SHARD_STRETCHES)
    local = few.repartition("name").sortWithinPartitions("name").mapInArrow(compare, span_type)

    frequent = shared.where(F.col("variants") > SHARD_STRETCHES).count() * length
    buckets = max(1, frequent // BUCKET_WINDOWS)

    def sort_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            if not rows:
                continue
            hashes = [RangeHashes(np.frombuffer(r["bytes"], np.uint8)).windows(length) for r in rows]
            owner = np.repeat(np.arange(len(rows)), [len(h) for h in hashes])
            start = np.concatenate([r["start"] + np.arange(len(h)) for r, h in zip(rows, hashes, strict=True)])
            hashes = np.concatenate(hashes)
            order = np.argsort(hashes)
            bucket = (hashes[order] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
            keys = np.array([r["id"] for r in rows])
            out = []
            for number, (a, b) in enumerate(zip(edges, edges[1:])):
                part = order[a:b]
                if len(part):
                    out.append((number, hashes[part].view(np.int64), keys[owner[part]].tolist(), start[part]))
            numbers, values, owners, places = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(numbers, pa.int64()),
                    pa.array(values, pa.list_(pa.int64())),
                    pa.array(owners, pa.list_(kind)),
                    pa.array(places, pa.list_(pa.int64())),
                ],
                ["bucket", "hashes", "ids", "starts"],
            )

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate(runs["hashes"].to_list())
        ordered = np.sort(hashes)
        again = np.searchsorted(ordered, hashes, "right") - np.searchsorted(ordered, hashes, "left") > 1
        found = pd.DataFrame(
            {
                "id": np.concatenate(runs["ids"].to_list())[again],
                "start": np.concatenate(runs["starts"].to_list())[again],
            }
        ).sort_values(["id", "start"])
        apart = (found["id"] != found["id"].shift()) | (found["start"] - found["start"].shift() > length)
        spans = found.groupby(apart.cumsum()).agg(id=("id", "first"), start=("start", "min"), end=("start", "max"))
        return spans.assign(end=spans["end"] + length)

    many = parts.where(F.col("variants") > SHARD_STRETCHES)
    runs = many.mapInArrow(sort_windows, f"bucket long, hashes array<long>, ids array<{id_type}>, starts array<long>")
    spans = whole.union(local)
    if frequent:
        spans = spans.union(runs.groupBy("bucket").applyInPandas(merge, span_type))

    def unite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            united = [united_spans(found) for found in batch["spans"].to_pylist()]
            pairs = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "spans": pa.array(united, pa.list_(pairs))})

    return (
        spans.groupBy("id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .mapInArrow(unite, f"id {id_type}, spans array<struct<start:long,end:long>>")
        .withColumnRenamed("id", id_col)
    )


def without_passages(
    docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All columns of ``docs``, ``spans`` (never NULL) and ``kept``: the other bytes, joined.

    ``passages`` is what ``repeated_passages`` returns. ``kept`` is binary, since a span may
    begin or end inside a character.
    """

    @F.arrow_udf("binary")
    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for text, found in zip(texts, spans.to_pylist(), strict=True):
            data, parts, at = text.as_py().encode("utf-8", "replace"), [], 0
            for span in found:
                parts.append(data[at : span["start"]])
                at = span["end"]
            kept.append(b"".join([*parts, data[at:]]))
        return pa.array(kept, pa.binary())

    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    joined = docs.join(passages, id_col, "left").withColumn("spans", F.coalesce("spans", none))
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = F.when(F.size("spans") > 0, keep(text, F.col("spans")))
    return joined.withColumn("kept", F.coalesce(cut, F.encode(text, "UTF-8")))
