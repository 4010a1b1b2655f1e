"""Exact duplicates by progressive refinement: length, then a prefix, then the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.sources.workspace import checkpoint_root

#: A group with more than one in so many rows is large, so there are fewer large groups than this.
LARGE_GROUPS = 1000
SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: str) -> Column:
    """The text with every run of white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, " ")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = 256,
    slots: int = 1 << 20,
    hash_all: bool = False,
) -> DataFrame:
    """Group documents whose texts are equal up to white space.

    Returns one row per input row: ``id_col``, ``keep_id`` (smallest id of its group),
    ``group_size``, ``full_hash`` (SHA-256 of the normalised text; NULL where length and
    prefix already prove the text unique, unless ``hash_all`` asks for every digest).

    Documents are first counted by (length, hash of the prefix); a length that one document
    has alone is also a pair that it has alone, so one count settles both steps. Only
    documents whose pair is shared have their whole text hashed and grouped. Which pairs
    are shared reaches the second scan as a set of at most ``slots`` hash slots, so its size
    does not depend on the corpus; two unequal pairs in one slot cost a hash, never a result.
    With many more documents than ``slots``, most slots are shared and most texts hashed.

    The digests are stored once, without texts. Rows of the few large groups meet their group
    in a broadcast and are not shuffled, so no task gets all copies of one text.

    NULL texts are empty texts and so equal to each other. Rows with a NULL id take part;
    their group keeps the smallest id that is not NULL. An empty input gives no rows.
    """
    text = normalised(text_col)
    slot = F.pmod(F.xxhash64(F.length("text"), F.substring("text", 1, prefix_chars)), F.lit(slots))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("slot", slot)
    shared = keyed.groupBy("slot").count().where("count > 1").select("slot", F.lit(True).alias("shared"))
    hashed = keyed.join(F.broadcast(shared), "slot", "left").select(
        "id", "shared", F.when(F.col("shared") | F.lit(hash_all), F.sha2("text", 256)).alias("full_hash")
    )
    checkpoint_root(docs.sparkSession)
    hashed = hashed.checkpoint()
    groups = (
        hashed.where("shared")
        .groupBy("full_hash")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("size"))
        .where("size > 1")
        .checkpoint()
    )
    large = F.col("size") > hashed.count() / LARGE_GROUPS
    marked = hashed.join(F.broadcast(groups.where(large)), "full_hash", "left")
    unsettled = F.coalesce("shared", F.lit(False)) & F.col("size").isNull()
    others = marked.where(unsettled).drop("first_id", "size").join(groups.where(~large), "full_hash", "left")
    return (
        marked.where(~unsettled)
        .unionByName(others)
        .select(
            F.col("id").alias(id_col),
            F.coalesce("first_id", "id").alias("keep_id"),
            F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
            "full_hash",
        )
    )
