"""Typed readers for the market and warehouse tables stored as Parquet.

A table lives at ``<base>/<name>.parquet``. Readers check the file's columns
against the declared schema first (a Parquet footer read, no data scan) and
then scan with the declared schema, so that a missing column raises instead of
silently reading as NULL, and filters and column pruning still reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from voltline import schemas
from voltline.operators.checks import MissingColumnsError


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType, where: str) -> DataFrame:
    """Scan Parquet at ``path`` with ``schema``, failing if the files lack one of its columns."""
    present = set(spark.read.option("recursiveFileLookup", "true").parquet(path).columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{where}: missing columns {missing} in {path}")
    # Loads append whole folders below a table's root, so files are looked up recursively.
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder ``base`` with its declared schema."""
    return read_parquet(spark, table_path(base, name), schemas.TABLES[name], name)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, base).trades``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
