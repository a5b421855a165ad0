"""Order min-hash fingerprints against a plain version, and their likeness under edits. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from voltline.llm import edit_fingerprints as ef
from voltline.llm.text_hash import U, mix


def tuples_by_scan(text: str) -> list[tuple[int, ...]]:
    """The k-mers that each hash function picks, in text order."""
    seen, keys = Counter(), []
    for place, value in enumerate(ef.kmer_hashes(text).tolist()):
        keys.append((value + 0x9E3779B97F4A7C15 * seen[value]) % 2**64)
        seen[value] += 1
    keys = mix(np.array(keys, U)).tolist() if keys else []
    picked = []
    for factor in ef._multipliers()[:, 0].tolist():
        least = sorted(range(len(keys)), key=lambda n: (keys[n] * factor % 2**64, n))[: ef.PICKED]
        picked.append(tuple(text[n : n + ef.KMER] for n in sorted(least)))
    return picked


def test_fingerprints_agree_where_picked_kmers_agree(spark):
    rng = random.Random(2)
    words = ["light", "électron", "日本語", "wave", "𝒳y", "of", "the"]
    base = " ".join(rng.choice(words) + str(rng.randrange(900)) for _ in range(700))
    texts = [base, base[:-40], base[3000:] + base[:3000], base.replace("wave", "tide", 3), "ab" * 3000, "ab" * 3001, "short", "shorter", "", None, base]
    rows = [(n, t, "clash", "clash") for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, `fingerprint` string, `row` string").repartition(3)
    found = ef.with_fingerprints(docs)
    assert found.columns == ["row", "fingerprint"]
    prints = {r["row"]["doc_id"]: r["fingerprint"] for r in found.collect()}
    assert {len(p) for p in prints.values()} == {ef.TUPLES * ef.DIGITS}
    assert prints[0] == prints[10] and prints[8] == prints[9] and len({prints[n] for n in (0, 4, 6, 7, 8)}) == 5
    pairs = [(prints[a], prints[b], a, b) for a in range(6) for b in range(6)]
    likeness = spark.createDataFrame(pairs, "x string, y string, a int, b int").select("a", "b", ef.likeness(F.col("x"), F.col("y")).alias("near")).collect()
    near = {(r["a"], r["b"]): r["near"] for r in likeness}
    picked = [tuples_by_scan(t) for t in texts[:6]]
    assert near == {(a, b): sum(x == y for x, y in zip(picked[a], picked[b])) / ef.TUPLES for a in range(6) for b in range(6)}
    # Swapping two halves keeps almost every k-mer, but not their order.
    assert near[0, 1] > 0.9 and near[0, 3] > 0.8 and near[0, 2] < 0.75


def test_no_texts(spark):
    assert ef.with_fingerprints(spark.createDataFrame([], "text string")).collect() == []
