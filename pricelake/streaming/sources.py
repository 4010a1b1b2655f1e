"""Streaming reads of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.sources.schemas import RAW_TABLES
from pricelake.sources.sinks import hadoop_fs
from pricelake.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a stream of its Parquet files, with the declared schema.

    A table stored as a folder of files streams file by file; a table stored
    as a single file streams from its folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(RAW_TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    fs, jpath, _ = hadoop_fs(spark, path)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
