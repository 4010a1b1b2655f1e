"""Sinks: named views, replaced tables and versioned upsert tables.

``VersionedTable`` keeps every state of an upserted table in its own numbered
folder (``v=000001``, ...). A version counts only once Spark's job commit has
written its ``_SUCCESS`` marker, so a write that dies half-way is ignored and
the next write takes a higher number: a restarted merge neither loses nor
doubles a load. Folders are listed through Hadoop's FileSystem API, so the
same code works on HDFS or an object store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result by name for SQL users without storing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str) -> None:
    """Store a result as Parquet, replacing the previous contents."""
    df.write.mode("overwrite").parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path``, the path itself and the JVM view."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = hadoop_fs(spark, path)
    return fs.exists(jpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting)."""
    fs, jpath, _ = hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath, jvm = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class VersionedTable:
    """A Parquet table whose every committed state is an immutable version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[tuple[int, bool]]:
        fs, jpath, jvm = hadoop_fs(self.spark, self.root)
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                found.append((int(m.group(1)), done))
        return sorted(found)

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def current_version(self) -> int | None:
        committed = [v for v, done in self._versions() if done]
        return committed[-1] if committed else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self._path(version))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version; it becomes current once committed."""
        existing = self._versions()
        version = (existing[-1][0] if existing else 0) + 1
        df.write.mode("errorifexists").parquet(self._path(version))
        return version
