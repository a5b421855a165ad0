"""Text fingerprints that follow edit distance: order min-hash over the characters of a text.

Each of several hash functions picks the few smallest k-mers of a text. A k-mer that occurs
again counts as another one, by its occurrence number, so repeats weigh in. The picked k-mers keep their order in
the text and are hashed together. Two texts agree on such a tuple if they share
the k-mers and have them in the same order, which moved passages break and small edits mostly do not.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline.llm.text_hash import U, mix
from voltline.llm.text_map import map_texts

#: Characters per k-mer, a power of two.
KMER = 8
#: Tuples per fingerprint, and k-mers per tuple.
TUPLES = 64
PICKED = 2
#: Hex digits that a tuple takes in the fingerprint.
DIGITS = 8
#: K-mers that are hashed at a time, so that the working set stays in the processor's cache.
BLOCK = 2048
_BASE = 0x9E3779B97F4A7C15
_LAST = U(2**64 - 1)


def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, (TUPLES, 1), dtype=U) * U(2) + U(1)


def kmer_hashes(text: str) -> np.ndarray:
    """A hash of every run of ``KMER`` characters; a shorter text is one run, an empty one has none."""
    hashes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(U) + U(1)
    if 0 < len(hashes) < KMER:
        hashes = np.concatenate([hashes, np.zeros(KMER - len(hashes), U)])
    width, power = 1, _BASE
    while width < KMER and len(hashes):
        hashes = hashes[:-width] * U(power) + hashes[width:]
        width, power = 2 * width, power * power % 2**64
    return mix(hashes)


def occurrences(hashes: np.ndarray) -> np.ndarray:
    """How many equal values stand before each value."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.empty(len(hashes), np.int64)
    counts[order] = np.arange(len(hashes)) - np.repeat(starts, np.diff(np.append(starts, len(hashes))))
    return counts


def fingerprint(text: str, multipliers: np.ndarray) -> str:
    """The fingerprint of one text: ``TUPLES`` groups of ``DIGITS`` hex digits."""
    hashes = kmer_hashes(text)
    numbered = mix(hashes + U(_BASE) * occurrences(hashes).astype(U)) if len(hashes) else hashes
    values, places = [], []
    rows = np.arange(TUPLES)
    for lo in range(0, len(numbered), BLOCK):
        keys = numbered[lo : lo + BLOCK] * multipliers
        for _ in range(min(PICKED, keys.shape[1])):
            at = keys.argmin(axis=1)
            values.append(keys[rows, at])
            places.append(at + lo)
            keys[rows, at] = _LAST
    tuples = np.zeros(TUPLES, U)
    if values:
        least = np.argsort(np.stack(values, 1), axis=1, kind="stable")[:, :PICKED]
        for place in np.sort(np.take_along_axis(np.stack(places, 1), least, 1), axis=1).T:
            tuples = tuples * U(_BASE) + hashes[place]
    return (mix(tuples) >> U(32)).astype(">u4").tobytes().hex()


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return ``row`` (all columns of ``docs``) and ``fingerprint`` for every row.

    Equal texts have equal fingerprints. NULL counts as empty text; all empty texts share one fingerprint that no other text has.
    Texts of fewer characters than a k-mer agree only if they are equal.
    """

    def start() -> Callable[[np.ndarray, np.ndarray], list[pa.Array]]:
        multipliers = _multipliers()

        def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            texts = (bytes(data[a:b]).decode() for a, b in zip(offsets[:-1], offsets[1:]))
            return [pa.array([fingerprint(t, multipliers) for t in texts], pa.string())]

        return compute

    return map_texts(docs, text, "fingerprint string", start)


def likeness(one: Column, other: Column) -> Column:
    """The share of tuples that two fingerprints have in common, from 0 to 1. It falls as the edit distance grows."""
    group = lambda prints, n: F.substring(prints, n * DIGITS + 1, DIGITS)
    return sum((group(one, n) == group(other, n)).cast("int") for n in range(TUPLES)) / TUPLES
