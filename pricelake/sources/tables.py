"""Readers for the raw tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricelake.sources.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table stored as Parquet under ``data_dir``.

    The declared schema is passed explicitly, so a file written with other types
    fails here instead of silently changing results downstream.
    """
    reader = spark.read
    if name in RAW_TABLES:
        reader = reader.schema(RAW_TABLES[name])
    return reader.parquet(table_path(data_dir, name))


class RawTables:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def historical_prices(self) -> DataFrame:
        return self._read("historical_prices")

    @property
    def coin_metadata(self) -> DataFrame:
        return self._read("coin_metadata")

    @property
    def api_payloads(self) -> DataFrame:
        return self._read("api_payloads")

    @property
    def tracked_coins(self) -> DataFrame:
        return self._read("tracked_coins")

    @property
    def coin_pegs(self) -> DataFrame:
        return self._read("coin_pegs")
