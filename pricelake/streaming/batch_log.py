"""A stored table written one micro-batch at a time.

Each micro-batch writes its rows into its own folder named by the batch id,
replacing that folder. Structured Streaming replays an unfinished batch with
the same id and the same input after a restart, so a replay overwrites its
own earlier attempt: nothing is lost and nothing is doubled. Readers resolve
the current table from the folders (the newest batch wins per key).

To keep reads from growing with the number of batches, ``compact`` writes the
resolved table as a snapshot tagged with the newest batch it covers; readers
then combine the newest snapshot with the folders of later batches only.
Compaction adds files and never removes any.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.sources.sinks import hadoop_fs, path_exists

BATCH = "batch_id"
_SNAPSHOT = re.compile(r"^upto=(\d+)$")


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, part: str) -> str:
        return f"{self.root}/{part}"

    def write(self, df: DataFrame, batch_id: int, part: str = "rows") -> None:
        """Store one micro-batch's rows; a replay of the same batch replaces them."""
        df.write.mode("overwrite").parquet(f"{self._dir(part)}/{BATCH}={batch_id}")

    def _snapshot(self, part: str) -> tuple[int, str] | None:
        """The newest committed snapshot of ``part``: (newest batch covered, path)."""
        fs, jpath, jvm = hadoop_fs(self.spark, f"{self.root}/_snapshots/{part}")
        if not fs.exists(jpath):
            return None
        found = []
        for status in fs.listStatus(jpath):
            m = _SNAPSHOT.match(status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append((int(m.group(1)), status.getPath().toString()))
        return max(found) if found else None

    def read(self, part: str = "rows", upto: int | None = None) -> DataFrame | None:
        """Stored rows with their batch id, of batches up to ``upto`` (default: all).

        Snapshot rows carry the batch that wrote them; a snapshot is used only
        when it covers no batch after ``upto``.
        """
        path = self._dir(part)
        batches = None
        if path_exists(self.spark, path):
            batches = self.spark.read.option("basePath", path).parquet(f"{path}/{BATCH}=*")
            if upto is not None:
                batches = batches.where(F.col(BATCH) <= upto)
        snap = self._snapshot(part)
        if snap is None or (upto is not None and snap[0] > upto):
            return batches
        covered, snap_path = snap
        rows = self.spark.read.parquet(snap_path)
        if batches is not None:
            rows = rows.unionByName(batches.where(F.col(BATCH) > covered))
        return rows

    def snapshot_at(self, batch_id: int, part: str = "rows") -> DataFrame | None:
        """The snapshot that covers exactly the batches up to ``batch_id``, if it is the newest one."""
        snap = self._snapshot(part)
        return self.spark.read.parquet(snap[1]) if snap and snap[0] == batch_id else None

    def latest(self, key: list[str], part: str = "rows") -> DataFrame | None:
        """Per key, the row written by the newest batch."""
        rows = self.read(part)
        if rows is None:
            return None
        newest = F.max(BATCH).over(Window.partitionBy(*key))
        return rows.withColumn("_newest", newest).where(F.col(BATCH) == F.col("_newest")).drop("_newest", BATCH)

    def _newest_per_key(self, key: list[str], part: str) -> DataFrame | None:
        rows = self.read(part)
        if rows is None:
            return None
        newest = F.max(BATCH).over(Window.partitionBy(*key))
        return rows.withColumn("_newest", newest).where(F.col(BATCH) == F.col("_newest")).drop("_newest")

    def snapshot_rows(self, key: list[str], part: str = "rows", touched: str = "touched") -> DataFrame | None:
        """Rows of the newest batch that touched each key (a key touched with no rows is gone)."""
        keys = self.read(touched)
        rows = self.read(part)
        if keys is None or rows is None:
            return None
        newest = keys.groupBy(*key).agg(F.max(BATCH).alias(BATCH))
        return rows.join(newest, [*key, BATCH], "left_semi").drop(BATCH)

    def write_snapshot(self, df: DataFrame, part: str, covered: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/_snapshots/{part}/upto={covered}")

    def newest_batch(self, part: str = "rows") -> int | None:
        rows = self.read(part)
        if rows is None:
            return None
        return rows.agg(F.max(BATCH)).first()[0]

    def compact_latest(self, key: list[str], part: str = "rows") -> None:
        """Snapshot the newest row per key (for tables where the newest batch wins per key)."""
        covered = self.newest_batch(part)
        if covered is not None:
            self.write_snapshot(self._newest_per_key(key, part), part, covered)

    def compact_snapshots(self, key: list[str], part: str = "rows", touched: str = "touched") -> None:
        """Snapshot, per key, the rows and the marker of the newest batch that touched it."""
        covered = self.newest_batch(touched)
        if covered is None:
            return
        keys = self.read(touched)
        newest = keys.groupBy(*key).agg(F.max(BATCH).alias(BATCH))
        rows = self.read(part).join(newest, [*key, BATCH], "left_semi")
        self.write_snapshot(rows, part, covered)
        self.write_snapshot(newest, touched, covered)
