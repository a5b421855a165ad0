"""Exported trade tapes as CSV text: typed import, and the raw-text reader.

Exports arrive as CSV files with a header. They are read with an all-text
schema (nothing is inferred, text such as ``NA`` stays literal), parsed
leniently on the JVM side, and written as a typed Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline import schemas
from voltline.functions.coerce import parse_instant, parse_number

RAW_TAPE_FIELDS = ["datetime_begin", "trade_exec_time", "prod", "price", "qt"]


def read_tape_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV tape files as text columns, one row per line, with the file name kept."""
    raw_schema = ", ".join(f"{c} STRING" for c in RAW_TAPE_FIELDS)
    return (
        spark.read.schema(raw_schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("nullValue", None)
        .csv(path)
        .withColumn("file_name", F.element_at(F.split(F.input_file_name(), "/"), -1))
    )


def parse_trade_text(raw: DataFrame) -> DataFrame:
    """Typed tape from text fields; unreadable times and numbers become NULL, every line stays a row."""
    return raw.select(
        "line_id",
        "file_name",
        parse_instant(F.col("datetime_begin")).alias("datetime_begin"),
        parse_instant(F.col("trade_exec_time")).alias("trade_exec_time"),
        "prod",
        parse_number(F.col("price")).alias("price"),
        parse_number(F.col("qt")).alias("qt"),
    )


def import_trade_text(raw: DataFrame, out_path: str | None = None) -> DataFrame:
    """Parse text tape rows and, given ``out_path``, write them as a Parquet table and return it read back."""
    typed = parse_trade_text(raw.select(*(f.name for f in schemas.TAPE_TEXT.fields)))
    if out_path is None:
        return typed
    typed.write.mode("overwrite").parquet(out_path)
    return raw.sparkSession.read.parquet(out_path)
