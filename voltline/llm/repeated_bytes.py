"""Remove byte strings that already occurred earlier in the corpus, by blockwise suffix sorting.

A suffix array would put equal 100-byte strings next to each other. Sorting every
suffix of a large corpus is what this avoids: a difference cover first picks the few
positions (6 of every 31) whose 70-byte prefixes are sorted and ranked. Any two equal
100-byte strings hold a pair of cover positions with equal ranks at one distance from
their starts, so only suffixes next to a cover position with a repeated rank can
repeat. Those suffixes are then sorted, one bucket at a time, and the first of each
run of equals is kept. Suffixes are ordered by 64-bit fingerprints of their prefix,
since only equality matters, not alphabetical order.

A bucket holds one entry per block of text and distinct string, however often a passage
repeats, so a common passage cannot fill it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.text_hash import Fingerprints, text_slices
from voltline.session import materialize

PERIOD = 31
#: Every difference modulo PERIOD occurs between two of these residues.
COVER = (1, 5, 11, 24, 25, 27)
BLOCK_BYTES = 4 << 20
BUCKET_ENTRIES = 2_000_000
U = np.uint64


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 64-bit numbers as differences, one byte plane after another, so that high planes compress to nothing."""
    return np.diff(values, prepend=U(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(U).ravel(), dtype=U)


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts packed into blocks: ids, byte ends, one digest per text, and the bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch, "text", BLOCK_BYTES):
                ids = batch.column(0).slice(lo, hi - lo)
                digests = [hashlib.blake2b(data[a:b].tobytes(), digest_size=16).digest() for a, b in zip(offsets, offsets[1:])]
                name = hashlib.blake2b(repr(ids.to_pylist()).encode() + b"".join(digests), digest_size=12).hexdigest()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{name}-{uuid.uuid4().hex[:8]}"]), pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([offsets[1:]]),
                     pa.array([digests], pa.list_(pa.binary())), pa.array([data.tobytes()], pa.binary())],
                    ["block", "ids", "ends", "digests", "data"],
                )

    return docs.mapInArrow(run, "block string, ids array<bigint>, ends array<bigint>, digests array<binary>, data binary")


class Block:
    """One block of text and the positions in it that each step looks at."""

    def __init__(self, row: dict, length: int) -> None:
        self.data = np.frombuffer(row["data"], np.uint8)
        self.ends = np.array(row["ends"], np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.length = length
        self.live = np.ones(len(self.ends), bool)
        self.live[list(row["copies"] or ())] = False

    def positions(self, room: int) -> np.ndarray:
        """Where a string of ``room`` bytes starts inside a text that is no copy of an earlier one."""
        flags = np.zeros(len(self.data) + 1, np.int8)
        last = np.maximum(self.ends - room + 1, self.starts)
        np.add.at(flags, self.starts[self.live], 1)
        np.add.at(flags, last[self.live], -1)
        return np.flatnonzero(np.cumsum(flags[:-1], dtype=np.int8))

    def cover(self) -> np.ndarray:
        at = self.positions(self.length - PERIOD + 1)
        text = np.searchsorted(self.ends, at, side="right")
        return at[np.isin((at - self.starts[text]) % PERIOD, COVER)]

    def ranks(self, prints: Fingerprints) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cover positions, distinct 40-bit prefix fingerprints, each position's among them, and how often each occurs."""
        at = self.cover()
        found = prints.spans(self.data, at, at + self.length - PERIOD + 1) & ~U(0xFFFFFF)
        return at, *np.unique(found, return_inverse=True, return_counts=True)

    def candidates(self, at: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        """Starts of full-length strings that hold a cover position with a repeated rank."""
        near = np.zeros(len(self.data) + 1, np.int32)
        hits = at[repeated]
        np.add.at(near, np.maximum(hits - PERIOD + 1, 0), 1)
        np.add.at(near, hits + 1, -1)
        starts = self.positions(self.length)
        return starts[np.cumsum(near[:-1])[starts] > 0]

    def suffixes(self, prints: Fingerprints, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct fingerprints of the strings at ``starts``, the first occurrence of each by document id and position, and each start's."""
        found = prints.spans(self.data, starts, starts + self.length)
        text = np.searchsorted(self.ends, starts, side="right")
        order = np.lexsort((starts, ids[text], found))
        ordered = found[order]
        new = np.ones(len(order), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        return ordered[new], order[new], which


def _by_bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    """Borders of ``buckets`` equal ranges of fingerprints in an ascending array."""
    floors = np.array([b * (1 << 64) // buckets for b in range(buckets)], U)
    return np.append(np.searchsorted(values, floors), len(values))


def _sort_buckets(entries: DataFrame, first_only: bool) -> DataFrame:
    """Per block and bucket, one flag per entry: another block has it too, or (``first_only``) has it earlier."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        values = [unpack_sorted(e) for e in pdf["entries"]]
        merged = np.concatenate(values)
        if first_only:
            owner = np.concatenate([np.asarray(i, np.int64)[np.frombuffer(o, np.uint32)] for i, o in zip(pdf["ids"], pdf["owners"])])
            order = np.lexsort((owner, merged))
        else:
            order = np.argsort(merged)
        ordered = merged[order]
        same = ordered[1:] == ordered[:-1]
        flags = np.zeros(len(merged), bool)
        flags[order[1:]] = same
        if not first_only:
            flags[order[:-1]] |= same
        parts = np.split(flags, np.cumsum([len(v) for v in values])[:-1])
        return pd.DataFrame({"block": pdf["block"], "bucket": pdf["bucket"], "flags": [np.packbits(p).tobytes() for p in parts]})

    answers = entries.groupBy("bucket").applyInPandas(run, "block string, bucket int, flags binary")
    return answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "flags"))).alias("answer"))


def _flags(answer, borders: np.ndarray) -> np.ndarray:
    out = np.zeros(borders[-1], bool)
    for part in answer or ():
        lo, hi = borders[part["bucket"]], borders[part["bucket"] + 1]
        out[lo:hi] = np.unpackbits(np.frombuffer(part["flags"], np.uint8), count=hi - lo)
    return out


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same one. Texts are
    UTF-8 bytes, NULL counts as empty, and strings never cross documents. Returns one row per
    document: ``doc_id``, ``n_bytes``, ``spans`` (removed byte ranges, end excluded) and ``kept_sha256``
    (digest of the remaining bytes). Rows that repeat an id count as one document after another, in any order.
    """
    if length < 2 * PERIOD:
        raise ValueError(f"length must be at least {2 * PERIOD}")
    name = f"text_blocks_{uuid.uuid4().hex}"
    packed = _blocks(docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(2**63 - 1)).alias("doc_id"), F.col(text).alias("text")))
    # Bucketed by block, so that each later step joins its small answers without shuffling the text again.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), packed.rdd.getNumPartitions())
    packed.write.format("parquet").option("compression", "zstd").bucketBy(tasks, "block").saveAsTable(name)
    batch_bytes = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(batch_bytes)
    spark.conf.set(batch_bytes, str(4 * BLOCK_BYTES))
    try:
        result = materialize(_removed(spark, spark.table(name), length), "repeated-bytes")
    finally:
        spark.conf.set(batch_bytes, before)
        spark.sql(f"DROP TABLE {name}")
    return result


def _removed(spark: SparkSession, blocks: DataFrame, length: int) -> DataFrame:
    size = blocks.agg(F.coalesce(F.sum(F.length("data")), F.lit(0))).first()[0]
    buckets = max(1, -(-size * len(COVER) // (PERIOD * BUCKET_ENTRIES)))
    # A text that equals an earlier one goes as a whole and takes no further part.
    texts = blocks.select("block", F.posexplode(F.arrays_zip("ids", "digests", "ends")).alias("n", "text"))
    firsts = texts.groupBy("text.digests").agg(F.min(F.struct("text.ids", "block", "n")).alias("first"), F.count("*").alias("times")).where("times > 1")
    copies = texts.withColumn("digests", F.col("text.digests")).join(firsts, "digests").where(F.struct("text.ids", "block", "n") != F.col("first"))
    copies = materialize(copies.groupBy("block").agg(F.collect_list("n").alias("copies")), "copies")
    source = blocks.drop("digests").join(copies, "block", "left")
    entry_schema = "bucket int, block string, entries binary, owners binary, ids array<bigint>"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(k)[i].as_py() for k, c in enumerate(batch.schema.names)}
                yield row

    def dealt(block: str, values: np.ndarray, owners: np.ndarray | None, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        borders = _by_bucket(values, buckets)
        for b, (lo, hi) in enumerate(zip(borders, borders[1:])):
            if lo < hi:
                used, local = (np.empty(0, np.int64), None) if owners is None else np.unique(owners[lo:hi], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b], pa.int32()), pa.array([block]), pa.array([pack_sorted(values[lo:hi])], pa.binary()),
                     pa.array([None if local is None else local.astype(np.uint32).tobytes()], pa.binary()), pa.array([ids[used]], pa.list_(pa.int64()))],
                    ["bucket", "block", "entries", "owners", "ids"],
                )

    def cover_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints()
        for row in rows(batches):
            _, values, _, _ = Block(row, length).ranks(prints)
            yield from dealt(row["block"], values, None, np.empty(0, np.int64))

    ranked = materialize(_sort_buckets(source.mapInArrow(cover_entries, entry_schema), first_only=False), "cover-ranks")

    def starts_of(block: Block, row: dict, prints: Fingerprints) -> np.ndarray:
        at, values, which, times = block.ranks(prints)
        repeated = (times > 1) | _flags(row["answer"], _by_bucket(values, buckets))
        return block.candidates(at, repeated[which])

    def suffix_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints()
        for row in rows(batches):
            block, ids = Block(row, length), np.array(row["ids"], np.int64)
            starts = starts_of(block, row, prints)
            values, first, _ = block.suffixes(prints, ids, starts)
            yield from dealt(row["block"], values, np.searchsorted(block.ends, starts[first], side="right"), ids)

    source = source.join(ranked, "block", "left")
    sorted_suffixes = materialize(_sort_buckets(source.mapInArrow(suffix_entries, entry_schema), first_only=True), "suffix-ranks")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints()
        for row in rows(batches):
            block, ids = Block(row, length), np.array(row["ids"], np.int64)
            starts = starts_of(block, row, prints)
            values, first, which = block.suffixes(prints, ids, starts)
            earlier = _flags(row["earlier"], _by_bucket(values, buckets))[which]
            is_first = np.zeros(len(starts), bool)
            is_first[first] = True
            hits = starts[earlier | ~is_first]
            cover = np.zeros(len(block.data) + 1, np.int32)
            np.add.at(cover, hits, 1)
            np.add.at(cover, hits + length, -1)
            gone = np.cumsum(cover[:-1]) > 0
            spans, kept = [], []
            for a, b, live in zip(block.starts, block.ends, block.live):
                part = gone[a:b] if live else np.full(b - a, b - a >= length)
                edges = np.flatnonzero(np.diff(part.astype(np.int8), prepend=0, append=0)).tolist()
                spans.append([{"first": x, "end": y} for x, y in zip(edges[::2], edges[1::2])])
                kept.append(hashlib.sha256(block.data[a:b][~part].tobytes()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(block.ends - block.starts), pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), pa.array(kept)],
                ["doc_id", "n_bytes", "spans", "kept_sha256"],
            )

    final = source.join(sorted_suffixes.withColumnRenamed("answer", "earlier"), "block", "left")
    found = final.mapInArrow(removed, "doc_id bigint, n_bytes bigint, spans array<struct<first:bigint,end:bigint>>, kept_sha256 string")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(2**63 - 1)))
