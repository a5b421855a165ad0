"""Benchmark decontamination: find test passages inside training documents.

Every benchmark item becomes a set of windows of ``window`` consecutive
normalised words. The fingerprints of all windows are broadcast as one sorted
array, each document's word windows are looked up in it, and every hit is
verified against the window's own words. Items are taken in blocks whose text is
at most ``block_bytes``, so what is broadcast has a fixed bound however large the
benchmark is; more blocks mean more passes over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.text_hash import Fingerprints, byte_class, lower_ascii, sequence_hashes, word_bounds
from voltline.llm.text_map import map_texts
from voltline.session import materialize

WORD_BYTES = ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
BLOCK_BYTES = 16 << 20
HIT_FIELDS = "n_words bigint, spans array<struct<first:bigint,last:bigint>>, items array<string>"


def item_windows(items: list[tuple[object, str | None]], window: int) -> dict[int, dict[int, tuple[bytes, list[str]]]]:
    """Windows by length and fingerprint: their words and the items that hold them.

    An item with fewer words than ``window`` is one window of all its words; an item without
    words has none.
    """
    prints, is_word = Fingerprints(), byte_class(*WORD_BYTES)
    table: dict[int, dict[int, tuple[bytes, list[str]]]] = defaultdict(dict)
    for item, text in items:
        data = lower_ascii(np.frombuffer((text or "").encode(), np.uint8))
        starts, ends = word_bounds(data, np.array([0, len(data)]), is_word)
        if not len(starts):
            continue
        length = min(window, len(starts))
        words = [data[a:b].tobytes() for a, b in zip(starts, ends)]
        for i, h in enumerate(sequence_hashes(prints.spans(data, starts, ends), length).tolist()):
            _, holders = table[length].setdefault(h, (b" ".join(words[i : i + length]), []))
            if item is not None and str(item) not in holders:
                holders.append(str(item))
    return dict(table)


def _scan(docs: DataFrame, windows: Broadcast, text: str) -> DataFrame:
    def start():
        table = windows.value
        sorted_prints = {n: np.sort(np.fromiter(t, np.uint64, len(t))) for n, t in table.items()}
        prints, is_word = Fingerprints(), byte_class(*WORD_BYTES)

        def hits(raw: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            data, rows = lower_ascii(raw), len(offsets) - 1
            starts, ends = word_bounds(data, offsets, is_word)
            words = prints.spans(data, starts, ends)
            doc = np.searchsorted(offsets, starts, side="right") - 1
            first_word = np.searchsorted(starts, offsets[:-1])
            spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
            items: dict[int, set[str]] = defaultdict(set)
            for length, known in sorted_prints.items():
                found = sequence_hashes(words, length)
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                same_text = doc[: len(found)] == doc[len(doc) - len(found) :]
                for i in np.flatnonzero((known[at] == found) & same_text).tolist():
                    passage, holders = table[length][int(found[i])]
                    if b" ".join(data[a:b].tobytes() for a, b in zip(starts[i : i + length], ends[i : i + length])) == passage:
                        spans[doc[i]].append((i, i + length))
                        items[doc[i]].update(holders)
            return [
                pa.array(np.bincount(doc, minlength=rows).astype(np.int64)),
                pa.array(
                    [_merge(spans.get(d, ()), int(first_word[d])) for d in range(rows)],
                    pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])),
                ),
                pa.array([sorted(items.get(d, ())) for d in range(rows)], pa.list_(pa.string())),
            ]

        return hits

    return map_texts(docs, text, HIT_FIELDS, start)


def _merge(spans, origin: int) -> list[dict[str, int]]:
    """Overlapping or touching word spans as maximal ones, counted from the document's first word."""
    out: list[dict[str, int]] = []
    for first, end in sorted(spans):
        if out and first - origin <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], end - 1 - origin)
        else:
            out.append({"first": first - origin, "last": end - 1 - origin})
    return out


def _blocks(items: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list[tuple[object, str | None]]]:
    block, size = [], 0
    for row in items.select(F.col(item_id), F.col(text)).toLocalIterator():
        block.append((row[0], row[1]))
        size += len((row[1] or "").encode())
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def benchmark_hits(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Word spans of each document that also occur in a benchmark item.

    Words are runs of digits, letters a-z (after lower-casing A-Z) and non-ASCII characters.
    Returns one row per document: ``doc_id``, ``n_words``, ``spans`` (maximal hit word ranges,
    both ends included) and ``items`` (ids of the items whose windows occur, as text). A NULL or
    empty text has no words and no hits; an item with NULL id still marks words but is not
    listed; repeated documents give repeated rows.
    """
    windows = [spark.sparkContext.broadcast(item_windows(block, window)) for block in _blocks(items, item_id, item_text, block_bytes)]
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    if len(windows) == 1:
        return _scan(docs, windows[0], "text").select("row.doc_id", "n_words", "spans", "items")
    # Ids may be NULL or repeated, so every row gets a number of its own, written once for all scans to agree on.
    docs = materialize(docs.withColumn("number", F.monotonically_increasing_id()), "numbered-documents")
    scans = [_scan(docs, block, "text").select("row.number", "row.doc_id", "n_words", "spans", "items") for block in windows]
    merged_spans = F.expr(
        "aggregate(array_sort(flatten(collect_list(spans))), cast(array() as array<struct<first:bigint,last:bigint>>),"
        " (done, s) -> if(size(done) > 0 and s.first <= element_at(done, -1).last + 1,"
        " concat(slice(done, 1, size(done) - 1), array(named_struct('first', element_at(done, -1).first,"
        " 'last', greatest(element_at(done, -1).last, s.last)))), concat(done, array(s))))"
    )
    # One document gives one row per block here, so a group is as small as the number of blocks.
    merged = reduce(DataFrame.unionAll, scans).groupBy("number").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        merged_spans.alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    return merged.drop("number")


def contamination_report(hits: DataFrame) -> DataFrame:
    """Counts per document, with one digest of the sorted ids of the items found in it."""
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.last - s.first + 1)")
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no window with a benchmark item, all columns unchanged."""
    for block in _blocks(items, "item_id", "text", BLOCK_BYTES):
        windows = spark.sparkContext.broadcast(item_windows(block, window))
        docs = _scan(docs, windows, "text").where(F.size("spans") == 0).select("row.*")
    return docs
