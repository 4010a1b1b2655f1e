"""Makes this package importable in a session's Python workers, and keeps them small."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

SHIPPED: set[str] = set()
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def portions(batches: Iterable[Rows], size: int = 250) -> Iterator[Rows]:
    """The rows of all batches in order, ``size`` at a time.

    Spark's batches hold thousands of texts. What is made of them (ids, sets, strings) takes
    more room than they do, so it is made and passed on for a few at once.
    """
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def ship_package(spark: SparkSession) -> None:
    """Send the package to the workers, once per application.

    Python workers outlive a task and import the package once, so what a module has cached
    (automata, pieces of known words) serves every later task of that worker.
    """
    context = spark.sparkContext
    if context.applicationId not in SHIPPED:
        package = Path(__file__).parents[1]
        archive = Path(tempfile.mkdtemp(prefix=f"{package.name}-"), package.name)
        context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
        SHIPPED.add(context.applicationId)
