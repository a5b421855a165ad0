"""Add computed columns to documents in one narrow pass over their text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.llm.text_hash import SLICE_BYTES, text_slices

SliceFunction = Callable[[np.ndarray, np.ndarray], Sequence[pa.Array]]


def map_texts(docs: DataFrame, text: str, fields: str, start: Callable[[], SliceFunction], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Return ``row`` (a struct of all columns of ``docs``) and the computed ``fields`` for every row.

    ``start()`` runs once per task and returns the function that gets the UTF-8 bytes and text
    offsets of a run of rows and gives one Arrow array per field. Input columns stay inside
    ``row``, so none can clash with a computed one, and no text is shuffled.
    """
    source = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), F.col(text).cast("string").alias("text")
    )
    added = T.StructType.fromDDL(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            rows = batch.column(0)
            for lo, hi, data, offsets in text_slices(batch, "text", slice_bytes):
                yield pa.RecordBatch.from_arrays([rows.slice(lo, hi - lo), *compute(data, offsets)], ["row", *added.fieldNames()])

    return source.mapInArrow(run, T.StructType([source.schema["row"], *added.fields]))
