"""Exact BM25 top-k search: block-max WAND over inverted indexes of shards, merged with global statistics.

The documents are split into words once. Every shard keeps an inverted index of its own documents as one row of a
table, and all queries are run against that table. Document frequencies and lengths are summed over all shards
first, so a score does not depend on the shard, and the best of the shards' top k is the exact top k of the corpus.

A query can be a whole document: all its words count. Memory is bounded by the words of a shard and by the words
of the queries that are answered in one pass over the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.llm.text_hash import Fingerprints, byte_class, lower_ascii, spread, text_slices, word_bounds
from voltline.session import materialize

WORD_BYTES = ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
K1, B = 1.2, 0.75
#: Documents that share one block maximum.
BLOCK_DOCUMENTS = 2
SHARD_WORDS = 10_000_000
#: Words and queries that one pass over the index answers; both bound what is broadcast.
TERMS_PER_PASS = 3_000_000
QUERIES_PER_PASS = 50_000
#: Block maxima are added up for as many queries at once as give so many sums.
SUMS_PER_STEP = 2_500_000
#: A word is common if one document in so many has it.
COMMON_SHARE = 16
#: Documents that are scored first to raise the bar, if more than these can reach it.
FIRST_DOCUMENTS = 64
#: Scores of single words are multiples of this.
GRAIN = 2.0**-28
INDEX = "ids binary, lengths binary, terms binary, df binary, docs binary, counts binary"


def _terms(prints: Fingerprints, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every word and the row it stands in."""
    data = lower_ascii(raw)
    starts, ends = word_bounds(data, offsets, byte_class(*WORD_BYTES))
    return prints.spans(data, starts, ends).view(np.int64), np.searchsorted(offsets, starts, side="right") - 1


def _counts(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs in order, with how often each occurs."""
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])])) if len(rows) else np.empty(0, np.int64)
    return rows[first], terms[first], np.diff(np.append(first, len(rows)))


def build_index(docs: DataFrame) -> DataFrame:
    """One row per shard of ``doc_id`` and ``text``: its documents, their lengths, and the postings of every word."""

    def shard(ids: list[np.ndarray], lengths: list[np.ndarray], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        docs, terms, counts = (np.concatenate(x) for x in zip(*parts))
        # Documents ascend already, and a stable sort keeps them so within a term.
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        starts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else np.empty(0, np.int64)
        df = np.diff(np.append(starts, len(terms))).astype(np.int32)
        columns = [np.concatenate(ids), np.concatenate(lengths), terms[starts], df, docs[order], counts[order]]
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], [field.split()[0] for field in INDEX.split(", ")])

    shard_words = SHARD_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, ids, lengths, parts, seen, size = Fingerprints(), [], [], [], 0, 0
        for batch in batches:
            for lo, hi, raw, offsets in text_slices(batch, "text"):
                terms, rows = _terms(prints, raw, offsets)
                if parts and size + len(terms) > shard_words:
                    yield shard(ids, lengths, parts)
                    ids, lengths, parts, seen, size = [], [], [], 0, 0
                doc, term, tf = _counts(rows, terms)
                parts.append(((doc + seen).astype(np.int32), term, tf.astype(np.int32)))
                ids.append(batch.column(0).slice(lo, hi - lo).to_numpy())
                lengths.append(np.bincount(rows, minlength=hi - lo).astype(np.int32))
                seen += hi - lo
                size += len(terms)
        if parts:
            yield shard(ids, lengths, parts)

    return docs.select("doc_id", "text").mapInArrow(run, INDEX)


def _column(batch: pa.RecordBatch, name: str, row: int, dtype: type) -> np.ndarray:
    return np.frombuffer(batch.column(batch.schema.get_field_index(name))[row].as_buffer(), dtype)


def term_statistics(index: DataFrame) -> DataFrame:
    """``term`` and ``df``, the number of documents that hold it; the row with a NULL term has the number of documents and of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lengths, terms, df = (_column(batch, *x) for x in (("lengths", row, np.int32), ("terms", row, np.int64), ("df", row, np.int32)))
                total = [len(lengths)], [int(lengths.sum(dtype=np.int64))]
                for key, count, words in ((pa.nulls(1, pa.int64()), *total), (pa.array(terms), df, np.zeros(len(df), np.int64))):
                    yield pa.RecordBatch.from_arrays([key, pa.array(count).cast(pa.int64()), pa.array(words, pa.int64())], ["term", "df", "words"])

    counted = index.select("lengths", "terms", "df").mapInArrow(run, "term bigint, df bigint, words bigint")
    return counted.groupBy("term").agg(F.sum("df").alias("df"), F.sum("words").alias("words"))


def query_terms(queries: DataFrame, statistics: DataFrame, documents: int) -> DataFrame:
    """Every distinct word of each query text that a document holds, with its inverse document frequency."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints()
        for batch in batches:
            for lo, hi, raw, offsets in text_slices(batch, "text"):
                terms, rows = _terms(prints, raw, offsets)
                rows, terms, _ = _counts(rows, terms)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows + lo)), pa.array(terms)], ["query_id", "term"])

    idf = F.log(1 + (documents - F.col("df") + 0.5) / (F.col("df") + 0.5))
    asked = queries.where("query_id is not null").select("query_id", "text").mapInArrow(run, "query_id bigint, term bigint").distinct()
    return asked.join(statistics.select("term", "df"), "term").select("query_id", "term", idf.alias("idf"))


class Shard:
    """Posting lists of one shard for the words that are asked for, numbered from rare to common.

    ``docs`` and ``scores`` hold all lists end to end, list ``t`` from ``starts[t]`` on. The lists of common words, from ``common``
    on, are also kept as one column of scores each, with the best score of every block. Document ``d`` is
    in block ``d % len(blocks)``, and ``size`` is rounded up to full blocks.
    """

    def __init__(self, size: int, df: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        self.size, self.docs = -(-size // BLOCK_DOCUMENTS) * BLOCK_DOCUMENTS, docs
        # Sums of multiples of GRAIN are exact in any order, so equal documents tie in all shards.
        self.scores = np.round(scores / GRAIN) * GRAIN
        self.starts = np.append(0, np.cumsum(df))
        self.common = int(np.searchsorted(df, max(1, size // COMMON_SHARE)))
        columns = len(df) - self.common
        first = self.starts[self.common]
        self.columns = np.zeros((self.size, columns))
        self.columns[docs[first:], np.repeat(np.arange(columns), df[self.common :])] = self.scores[first:]
        self.blocks = self.columns.reshape(BLOCK_DOCUMENTS, self.size // BLOCK_DOCUMENTS, columns).max(axis=0)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """What the lists of ``terms`` add to each document."""
        at = spread(self.starts[terms], self.starts[terms + 1] - self.starts[terms])
        return np.bincount(self.docs[at], self.scores[at], self.size).astype(np.float64, copy=False)

    def limits(self, queries: list[np.ndarray]) -> Iterator[np.ndarray]:
        """For each query, the most that its common words can add to a document of each block: one matrix product for many queries."""
        step = max(1, SUMS_PER_STEP // max(1, len(self.blocks)))
        for start in range(0, len(queries), step):
            asked = np.zeros((len(queries[start : start + step]), self.blocks.shape[1]))
            for row, terms in zip(asked, queries[start:]):
                row[terms[terms >= self.common] - self.common] = 1
            yield from asked @ self.blocks.T


def _kth(scores: np.ndarray, k: int) -> float:
    return float(np.partition(scores, -k)[-k]) if len(scores) >= k else 0.0


def block_max_wand(shard: Shard, terms: np.ndarray, k: int, bar: float = 0.0, limits: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the ``k`` best for the distinct ``terms``, and their scores; ties with the k-th are included.

    ``bar`` is a score that ``k`` documents are known to reach, and ``limits`` the query's row of ``Shard.limits``, if it is at hand.
    The lists of rare words are shorter than the bounds on them, so all are read. The lists of common words are read only for
    documents that the maxima of their block can lift over the bar. The most promising documents go first, as they raise the bar.
    """
    limits = next(shard.limits([terms])) if limits is None else limits
    total = shard.sums(terms[terms < shard.common])
    common = terms[terms >= shard.common] - shard.common

    def score(docs: np.ndarray) -> np.ndarray:
        return total[docs] + shard.columns[docs[:, None], common].sum(axis=1)

    bound = (total.reshape(BLOCK_DOCUMENTS, -1) + limits).ravel()
    near = bound >= max(bar, GRAIN)
    first = max(k, FIRST_DOCUMENTS)
    if np.count_nonzero(near) > first:
        # The best of each of so many stretches.
        width = shard.size // first
        best = bound[: first * width].reshape(first, width).argmax(axis=1) + np.arange(first) * width
        bar = max(bar, _kth(score(best), k))
        near = bound >= max(bar, GRAIN)
    docs = np.flatnonzero(near)
    scores = score(docs)
    best = scores >= max(bar, GRAIN, _kth(scores, k))
    return docs[best], scores[best]


def _load(batch: pa.RecordBatch, row: int, known: np.ndarray, idf: np.ndarray, average: float) -> tuple[np.ndarray, np.ndarray, Shard]:
    """Document ids of an index row, the number of each known word in the shard (-1: it is not there), and the shard."""
    ids, lengths, terms, df, docs, counts = (
        _column(batch, name, row, dtype)
        for name, dtype in (("ids", np.int64), ("lengths", np.int32), ("terms", np.int64), ("df", np.int32), ("docs", np.int32), ("counts", np.int32))
    )
    at = np.searchsorted(terms, known)
    held = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == known) if len(terms) else np.empty(0, np.int64)
    held = held[np.argsort(df[at[held]], kind="stable")]
    numbers = np.full(len(known), -1, np.int32)
    numbers[held] = np.arange(len(held))
    df, starts = df[at[held]].astype(np.int64), np.append(0, np.cumsum(df, dtype=np.int64))[at[held]]
    read = spread(starts, df)
    docs, tf = docs[read], counts[read]
    scores = np.repeat(idf[held], df) * tf * (K1 + 1) / (tf + (K1 * (1 - B + B * lengths / average))[docs])
    return ids, numbers, Shard(len(ids), df, docs, scores)


def _search(index: DataFrame, asked: pa.Table, average: float, k: int) -> DataFrame:
    """The ``k`` best documents of each query in every task's shards."""
    query, term, idf = (asked[name].to_numpy() for name in ("query_id", "term", "idf"))
    known, first, at = np.unique(term, return_index=True, return_inverse=True)
    order = np.argsort(query, kind="stable")
    queries, starts = np.unique(query[order], return_index=True)
    shared = index.sparkSession.sparkContext.broadcast((known, idf[first], queries, np.append(starts, len(query)), at[order].astype(np.int32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, idf, queries, starts, wanted = shared.value
        # The best scores of earlier shards are a bar for the later ones.
        best_ids, best_scores = np.zeros((len(queries), k), np.int64), np.zeros((len(queries), k))
        for batch in batches:
            for row in range(batch.num_rows):
                ids, numbers, shard = _load(batch, row, known, idf, average)
                asked = [numbers[wanted[lo:hi]] for lo, hi in zip(starts[:-1], starts[1:])]
                asked = [terms[terms >= 0] for terms in asked]
                for n, (terms, limits) in enumerate(zip(asked, shard.limits(asked))):
                    docs, scores = block_max_wand(shard, terms, k, best_scores[n, -1], limits)
                    if len(docs):
                        docs, scores = np.append(best_ids[n], ids[docs]), np.append(best_scores[n], scores)
                        top = np.lexsort((docs, -scores))[:k]
                        best_ids[n], best_scores[n] = docs[top], scores[top]
        row, rank = np.nonzero(best_scores)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (queries[row], best_ids[row, rank], best_scores[row, rank])], ["query_id", "doc_id", "score"])

    return index.mapInArrow(run, "query_id bigint, doc_id bigint, score double")


def bm25_search(
    spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 10, terms_per_pass: int = TERMS_PER_PASS, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each query by BM25: ``query_id``, ``rank``, ``doc_id``, ``score``.

    ``queries`` has ``query_id`` and ``text``. Every distinct word of a query's text counts once;
    words are runs of digits, letters and non-ASCII characters. Ties go to the smaller id. Rows that share a query id are one query.
    Queries without a word that a document holds have no result; documents with a NULL id cannot be found.
    """
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    index = materialize(build_index(docs), "search-index")
    statistics = materialize(term_statistics(index), "term-statistics")
    total = statistics.where("term is null").first()
    documents, words = (total["df"], total["words"]) if total else (0, 0)
    average = max(1.0, words / max(1, documents))
    asked = materialize(query_terms(queries, statistics, documents), "query-terms")
    size, distinct = asked.agg(F.count("*"), F.count_distinct("query_id")).first()
    passes = max(1, -(-size // terms_per_pass), -(-distinct // QUERIES_PER_PASS))
    found = [_search(index, asked.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == n).toArrow(), average, k) for n in range(passes)]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    merged = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best))
    return merged.where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
