"""Search by sequential reads against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from voltline.llm import impact_search
from voltline.llm.impact_search import impact_search as search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def ranked_by_scan(docs, queries, k):
    held = [(doc, Counter(words(text))) for doc, text in docs if doc is not None and words(text)]
    total, frequency = sum(c.total() for _, c in held), Counter(w for _, c in held for w in c)
    weight = {w: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * n + 1))) for w, n in frequency.items()}
    asked = {}
    for query, text in queries:
        if query is not None:
            asked.setdefault(query, set()).update(words(text))
    expected = []
    for query, terms in asked.items():
        scores = []
        for doc, counts in held:
            m = 50 + 50 * counts.total() * len(held) // total
            scores.append((sum(weight[w] * (10**9 * counts[w] // (1000 * counts[w] + 20 * m)) for w in terms if counts[w]), -doc))
        expected += [(query, n + 1, -doc, score) for n, (score, doc) in enumerate(sorted(scores, reverse=True)[:k]) if score > 0]
    return sorted(expected)


@pytest.mark.parametrize("first_read, postings, per_pass", [(256, 4_000_000, 50_000), (1, 4_000_000, 50_000), (2, 300, 2)])
def test_results_equal_a_full_scan(spark, monkeypatch, first_read, postings, per_pass):
    for name, value in (("FIRST_READ", first_read), ("SHARD_POSTINGS", postings), ("QUERIES_PER_PASS", per_pass)):
        monkeypatch.setattr(impact_search, name, value)
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(3000)] + ["Élan", "naïve", "日本", "a_b"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    docs = [(n, text(rng.randint(1, 60))) for n in range(300)] + [(400, None), (401, ""), (402, " ,"), (403, text(20_000)), (None, text(9))]
    docs += [(500 + n, docs[n][1].upper()) for n in range(60)] + docs[:3]
    queries = [(1, text(8)), (2, docs[5][1]), (3, "w1"), (3, "w2 W2"), (4, None), (5, "missing"), (None, "w1"), (7, text(300)), (8, "a b Ãlan")]
    frame = spark.createDataFrame([(d, t, "clash", 0) for d, t in docs], "doc_id bigint, text string, words string, score int").repartition(3)
    found = search(spark, frame, spark.createDataFrame(queries, "item int, text string"), k=7, query_id="item")
    assert found.dtypes == [("query_id", "int"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == ranked_by_scan(docs, queries, 7)


@pytest.mark.parametrize("docs, queries", [([], [(1, "word")]), ([(1, "word")], []), ([(1, None)], [(1, "word")])])
def test_empty_tables(spark, docs, queries):
    docs, queries = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(queries, "query_id bigint, text string")
    assert search(spark, docs, queries).collect() == []
