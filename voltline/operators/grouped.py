"""Per-group pandas functions over rows clustered and sorted by key, without per-group overhead.

``groupBy(...).applyInPandas`` hands each group to Python separately, which
costs milliseconds per group; with many small groups that dominates. Here the
rows are hash-partitioned by the key and sorted within partitions, and one
``mapInPandas`` pass walks the Arrow batches, holding back only the group that
may continue into the next batch. Each group still reaches the function whole,
as with ``applyInPandas``, so a group must fit in one Python worker's memory.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T


def apply_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Like ``df.groupBy(*keys).applyInPandas(fn, schema)``; ``order`` sorts rows inside each group."""
    keys = list(keys)
    cols = schema.fieldNames()
    clustered = df.repartition(*keys).sortWithinPartitions(*keys, *order)

    def boundaries(pdf: pd.DataFrame) -> np.ndarray:
        k = pdf[keys].to_numpy()
        changed = np.ones(len(pdf), dtype=bool)
        if len(pdf) > 1:
            changed[1:] = (k[1:] != k[:-1]).any(axis=1)
        return np.flatnonzero(changed)

    def emit(pdf: pd.DataFrame, starts: np.ndarray, upto: int) -> Iterator[pd.DataFrame]:
        ends = np.append(starts[1:], len(pdf))
        outs = [fn(pdf.iloc[lo:hi].reset_index(drop=True)) for lo, hi in zip(starts, ends) if lo < upto]
        outs = [o[cols] for o in outs if len(o)]
        if len(outs) == 1:
            yield outs[0]
        elif outs:
            # Groups with no value in a column give all-NA columns; Arrow casts to the schema anyway.
            with warnings.catch_warnings():
                warnings.simplefilter("ignore", FutureWarning)
                merged = pd.concat(outs, ignore_index=True)
            yield merged

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if pdf.empty:
                continue
            starts = boundaries(pdf)
            last = starts[-1]
            yield from emit(pdf, starts, last)
            pending = pdf.iloc[last:].reset_index(drop=True)
        if pending is not None and len(pending):
            yield from emit(pending, np.array([0]), 1)

    return clustered.mapInPandas(run, schema)
