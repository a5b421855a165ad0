"""Exact top-k search in integer scores by sequential reads of impact-sorted lists, without random access (NRA).

One pass over the documents keeps, per document, the words that any query asks for. Each task
then turns its documents into one list per word, highest impact first, and reads the lists of a query side by
side. What was read so far gives every document a lower score bound, and the next unread entries an upper one.
Documents whose upper bound is below the k-th lower bound drop out; reading goes on until the scores of
those left are complete. The best of all tasks are the best of the corpus, because the
weights of words and the lengths of documents are counted over all documents first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.llm.text_hash import Fingerprints, byte_class, lower_ascii, text_slices, word_bounds
from voltline.session import materialize

#: Digits, letters and everything beyond ASCII.
WORD_BYTES = ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Postings that a task holds in memory at a time.
SHARD_POSTINGS = 4_000_000
#: Words and queries that one pass over the documents answers; both bound what is broadcast.
TERMS_PER_PASS = 2_000_000
QUERIES_PER_PASS = 50_000
#: Entries of each list that are read before the first look at the bounds; each later read is four times as deep.
FIRST_READ = 256


def _words(prints: Fingerprints, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every word, and the number of the text it stands in."""
    data = lower_ascii(raw)
    starts, ends = word_bounds(data, offsets, byte_class(*WORD_BYTES))
    return prints.spans(data, starts, ends).view(np.int64), np.searchsorted(offsets, starts, side="right") - 1


def query_words(queries: DataFrame) -> DataFrame:
    """``query_id`` and ``term`` for every distinct word of a query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints()
        for batch in batches:
            for lo, _, raw, offsets in text_slices(batch, "text"):
                terms, rows = _words(prints, raw, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows + lo)), pa.array(terms)], ["query_id", "term"])

    return queries.select(F.col("query_id").cast("string").alias("query_id"), "text").mapInArrow(run, "query_id string, term bigint").distinct()


def index_documents(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, its number of ``words``, and the numbers and counts of the words of the sorted ``vocabulary`` it holds.

    Documents without any word are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, known = Fingerprints(), shared.value
        for batch in batches:
            for lo, hi, raw, offsets in text_slices(batch, "text"):
                terms, rows = _words(prints, raw, offsets)
                lengths = np.bincount(rows, minlength=hi - lo)
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                hit = known[at] == terms
                pairs, counts = np.unique(rows[hit] * len(known) + at[hit], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(hi - lo + 1) * len(known)).astype(np.int32)
                lists = (pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32))) for values in (pairs % len(known), counts))
                found = pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(lengths), *lists], ["doc_id", "words", "terms", "counts"])
                yield found.filter(pa.array(lengths > 0))

    return docs.mapInArrow(run, "doc_id bigint, words bigint, terms array<int>, counts array<int>")


def read_lists(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the ``k`` best with a score of at least ``least``, and their exact scores.

    Each list has documents and their scores, highest first. All documents that tie with the k-th are included.
    """
    low, open_, begin, end = np.zeros(size, np.int64), np.ones(size, bool), 0, FIRST_READ
    while True:
        for docs, scores in lists:
            docs, scores = docs[begin:end], scores[begin:end]
            if begin:
                wanted = open_[docs]
                docs, scores = docs[wanted], scores[wanted]
            low[docs] += scores
        bar = max(least, 1, int(np.partition(low, -k)[-k]) if size > k else 0)
        unread = [(docs, int(scores[end])) for docs, scores in lists if len(docs) > end]
        if not unread:
            best = np.flatnonzero(open_ & (low >= bar))
            return best, low[best]
        # A list can still add its next score to a document that was not read from it, and nothing to others.
        high = low + sum(score for _, score in unread)
        for docs, score in unread:
            high[docs[:end]] -= score
        open_ &= high >= bar
        begin, end = end, end * 4


class _Best:
    """The ``k`` best documents of one query so far."""

    def __init__(self, k: int) -> None:
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def bar(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else 0

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def _search(index: DataFrame, queries: dict[str, np.ndarray], weights: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """The ``k`` best documents of each query in every task's part of the index."""
    shared = index.sparkSession.sparkContext.broadcast((queries, weights))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size > SHARD_POSTINGS:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = {query: _Best(k) for query in queries}
        for shard in shards(batches):
            ids, lengths = shard["doc_id"].to_numpy(), shard["words"].to_numpy()
            terms, tf = (shard[name].combine_chunks().flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            docs = np.repeat(np.arange(len(ids)), shard["terms"].combine_chunks().value_lengths().to_numpy())
            length = 50 + 50 * lengths * documents // words
            impact = 1_000_000_000 * tf // (1000 * tf + 20 * length[docs])
            order = np.argsort(terms * (1 << 31) - impact)
            terms, docs, impact = terms[order], docs[order], impact[order]
            borders = np.searchsorted(terms, np.arange(len(weights) + 1))
            for query, asked in queries.items():
                spans = [(borders[t], borders[t + 1], weights[t]) for t in asked.tolist() if weights[t] and borders[t] < borders[t + 1]]
                if spans:
                    found, scores = read_lists([(docs[a:b], impact[a:b] * w) for a, b, w in spans], len(ids), k, best[query].bar())
                    best[query].add(ids[found], scores)
        for query, top in best.items():
            if len(top.ids):
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(top.ids)), pa.array(top.ids), pa.array(top.scores)], ["query_id", "doc_id", "score"])

    return index.mapInArrow(run, "query_id string, doc_id bigint, score bigint")


def _one_pass(docs: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """Index the documents for the words of one set of queries, and answer those."""
    vocabulary, at = np.unique(asked["term"].to_numpy(), return_inverse=True)
    index = materialize(index_documents(docs, vocabulary), "impact-index")
    documents, words = index.agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency[held["term"].to_numpy()] = held["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) if df else 0 for df in frequency.tolist()], np.int64)
    names = asked["query_id"].to_numpy(zero_copy_only=False)
    order = np.argsort(names, kind="stable")
    queries, starts = np.unique(names[order], return_index=True)
    return _search(index, dict(zip(queries.tolist(), np.split(at[order], starts[1:]))), weights, documents, words, k)


def impact_search(
    spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 50, query_id: str = "query_id", doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each query: ``query_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case; each counts once per query. A
    word's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``, with ``N`` documents that have a word and ``df`` that hold this
    one. It adds ``weight * (10^9 tf div (1000 tf + 20 m))``, where ``m`` is ``50 + 50 n N div L`` for a document of ``n``
    words in a corpus of ``L``. Equal scores rank by ascending id.

    Rows that share a query id are one query; a query without words that a document holds has no result, and so
    has one with a NULL id. Documents with a NULL id count for nothing; rows that share an id are documents of their own.
    """
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    id_type = queries.schema[query_id].dataType
    wanted = queries.where(F.col(query_id).isNotNull()).select(F.col(query_id).alias("query_id"), F.col(text).cast("string").alias("text"))
    asked = materialize(query_words(wanted), "query-words")
    size, distinct = asked.agg(F.count("*"), F.count_distinct("query_id")).first()
    if not size:
        return spark.createDataFrame([], f"query_id {id_type.simpleString()}, rank int, doc_id bigint, score bigint")
    passes = max(-(-size // TERMS_PER_PASS), -(-distinct // QUERIES_PER_PASS))
    found = [_one_pass(docs, asked.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == n).toArrow(), k) for n in range(passes)]
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    merged = reduce(DataFrame.unionAll, found).withColumn("rank", rank).where(F.col("rank") <= k)
    return merged.select(F.col("query_id").cast(id_type).alias("query_id"), "rank", "doc_id", "score")
