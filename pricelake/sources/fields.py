"""Which fields landed JSON responses have, of which type, and since when."""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Executors get this module's functions with the tasks and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TYPES = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def fields_of(body: str) -> list[dict[str, str]] | None:
    """(field, json_type) of all members of an object and of the objects in it; None for anything else.

    Names are joined by dots from the top down. Arrays are not entered.
    """
    try:
        top = json.loads(body, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return None
    if not isinstance(top, dict):
        return None
    found, open_objects = set(), [("", top)]
    while open_objects:
        path, members = open_objects.pop()
        for name, value in members.items():
            found.add((path + name, TYPES[type(value)]))
            if isinstance(value, dict):
                open_objects.append((f"{path}{name}.", value))
    return [{"field": field, "json_type": kind} for field, kind in found]


def response_field_drift(payloads: DataFrame) -> DataFrame:
    """Per kind of response, field and type: how many responses have it, and when first and last.

    Objects are followed to any depth, which no fixed schema can describe, so their fields are
    listed by Python where bodies are read. Only these lists are shuffled, and a response landed
    twice counts once. share_pct is the share of that kind's responses whose body is an object.
    """

    @F.arrow_udf("array<struct<field:string,json_type:string>>")
    def list_fields(bodies: pa.Array) -> pa.Array:
        pair = pa.struct([("field", pa.string()), ("json_type", pa.string())])
        return pa.array([body and fields_of(body) for body in bodies.to_pylist()], pa.list_(pair))

    listed = payloads.select("payload_id", "kind", "fetched_at", list_fields("body").alias("fields"))
    distinct = listed.where(F.col("fields").isNotNull()).dropDuplicates(["payload_id"])
    # A row without a field stands for the response itself.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("object").alias("json_type")))
    counts = (
        distinct.select("kind", "fetched_at", F.explode(F.concat(whole, "fields")).alias("f"))
        .groupBy("kind", "f.field", "f.json_type")
        .agg(
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
    # Both sides come from the same few counts, so each body is read once.
    totals = F.max(F.struct(F.col("field").isNull(), "responses")).over(Window.partitionBy("kind"))
    return (
        counts.withColumn("share_pct", F.col("responses") / totals["responses"] * 100)
        .where(F.col("field").isNotNull())
        .select("kind", "field", "json_type", "responses", "share_pct", "first_seen_at", "last_seen_at")
    )
