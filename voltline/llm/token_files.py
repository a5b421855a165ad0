"""Find documents in flat token files that have no index.

A token file is nothing but token ids of fixed width, with one id that ends each
document. Files are cut into blocks that tasks read at their own offsets; a block's
ends of documents are found in one vectorised comparison. A document that began in an earlier
block is completed by a prefix scan over the blocks' last ends, which are one small
row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.session import materialize

#: Tasks that share the blocks of all files; more would cost Spark more to track than to run.
MAX_SCAN_TASKS = 20_000


def document_token_counts(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_tokens: int = 8 << 20) -> DataFrame:
    """Token counts of all documents in the files under ``path``: ``file``, ``document``, ``first_token``, ``n_tokens``.

    ``document`` numbers the documents of a file from 0 and ``first_token`` is the position of the
    first token. The separator is not counted, so two in a row enclose a document of 0 tokens. Tokens after the last
    separator are a document of their own; an empty file has none.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens"))
    blocks = files.where("tokens > 0").withColumn("first", F.explode(F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, tokens, first in batch.itertuples(index=False):
                store, name = fs.FileSystem.from_uri(file.replace("file:/", "file:///", 1) if not file.startswith("file://") else file)
                with store.open_input_file(name) as source:
                    ids = np.frombuffer(source.read_at(min(block_tokens, tokens - first) * width, first * width), dtype)
                ends = np.flatnonzero(ids == separator) + first
                if first + len(ids) == tokens and ids[-1] != separator:
                    ends = np.append(ends, tokens)
                yield pd.DataFrame({"file": [file], "first": [first], "ends": [ends], "n": [len(ends)], "last": [ends[-1] if len(ends) else -1]})

    # Blocks are dealt to tasks wherever their file's listing row was; a task reads one at a time.
    dealt = blocks.repartition(min(max(1, blocks.count()), MAX_SCAN_TASKS), "file", "first")
    scanned = materialize(dealt.mapInPandas(scan, "file string, first bigint, ends array<bigint>, n bigint, last bigint"), "document-ends")
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select(
        "file", "first", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents")
    )
    begins = F.concat(F.array("previous"), F.slice("ends", F.lit(1), F.greatest(F.size("ends") - 1, F.lit(0))))
    documents = scanned.where("n > 0").join(carried, ["file", "first"]).select(
        "file", "documents", F.posexplode(F.arrays_zip(begins.alias("begin"), F.col("ends").alias("end"))).alias("at", "span")
    )
    return documents.select(
        "file", (F.col("documents") + F.col("at")).alias("document"), (F.col("span.begin") + 1).alias("first_token"),
        (F.col("span.end") - F.col("span.begin") - 1).alias("n_tokens"),
    )
