"""Vectorised word splitting and fingerprints over the UTF-8 bytes of Arrow text columns.

Texts are never turned into Python strings. The operators that compare words or
byte strings work on 64-bit fingerprints computed with numpy for a few megabytes
of text at a time, so memory does not depend on the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SEGMENT_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
U = np.uint64


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for runs of rows of about ``max_bytes`` of text.

    ``offsets`` has one entry more than there are rows and starts at 0. NULL counts as empty
    text. A longer text gets a run of its own.
    """
    col = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"")
    if not len(col):
        return
    _, raw_offsets, raw = col.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[col.offset : col.offset + len(col) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(col):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, side="right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and everything else unchanged."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True for bytes inside the inclusive ranges."""
    table = np.zeros(256, bool)
    for lo, hi in ranges:
        table[lo : hi + 1] = True
    return table


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of word bytes; runs do not cross texts."""
    mask = is_word[data]
    first, last = mask.copy(), mask.copy()
    first[1:] &= ~mask[:-1]
    last[:-1] &= ~mask[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = mask[inner]
    last[inner - 1] = mask[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> U(32))
    h = h * U(0xD6E8FEB86659FD93)
    h ^= h >> U(29)
    h *= U(0xBF58476D1CE4E5B9)
    return h ^ (h >> U(32))


class Fingerprints:
    """64-bit polynomial fingerprints of byte spans, equal for equal spans wherever they lie."""

    def __init__(self) -> None:
        self._symbols = np.random.default_rng(20).integers(1, 2**63, 256, dtype=U) * U(2) + U(1)
        self._grow(SEGMENT_BYTES + 4096)

    def _grow(self, size: int) -> None:
        inverse = pow(_BASE, -1, 1 << 64)
        self._powers, self._inverses = (
            np.cumprod(np.concatenate([np.ones(1, U), np.full(size, base, U)]), dtype=U) for base in (_BASE, inverse)
        )

    def spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of ``data[starts[i]:ends[i]]``; both arrays ascend."""
        out = np.empty(len(starts), U)
        lo = 0
        while lo < len(starts):
            origin = int(starts[lo])
            hi = max(lo + 1, int(np.searchsorted(ends, origin + SEGMENT_BYTES, side="right")))
            size = int(ends[hi - 1]) - origin
            if size >= len(self._powers):
                self._grow(size)
            sums = np.zeros(size + 1, U)
            np.cumsum(self._symbols[data[origin : origin + size]] * self._powers[:size], out=sums[1:])
            at = starts[lo:hi] - origin
            out[lo:hi] = (sums[ends[lo:hi] - origin] - sums[at]) * self._inverses[at]
            lo = hi
        return mix(out)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of each run of ``length`` consecutive word fingerprints."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, U)
    for j in range(length):
        out = out * U(_BASE) + words[j : j + count]
    return mix(out)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes ``starts[i], ..., starts[i] + lengths[i] - 1`` for each i, end to end."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total, dtype=np.int64) + shift
