"""SentencePiece encoding and decoding with a unigram Viterbi search over a double-array trie.

Texts are split before every run of white-space markers, which no piece crosses.
Each distinct part of a few megabytes of text is segmented once: all parts walk
the trie side by side in numpy, and the best path is found position by position
for all of them together. Characters outside the vocabulary become byte pieces,
so decoding gives back the exact text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.llm.text_hash import Fingerprints, spread
from voltline.llm.text_map import map_texts

#: Stands for the white-space marker; this byte never occurs in UTF-8.
MARKER = 0xFF
UNKNOWN_PENALTY = np.float32(10)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id as bytes (white-space marker as one byte), log scores, the id of each byte piece, and the trie."""

    pieces: list[bytes]
    scores: np.ndarray
    lowest: np.float32
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece_at: np.ndarray


def double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a trie as arrays: from state ``s``, byte ``c`` leads to ``t = base[s] + c`` if ``check[t] == s``.

    ``piece_at[t]`` is the value of the key that ends in state ``t``, or -1. State 0 is the root.
    """
    children: dict[bytes, list[int]] = {b"": []}
    for key in sorted(keys):
        for n in range(len(key)):
            if key[: n + 1] not in children:
                children[key[: n + 1]] = []
                children[key[:n]].append(key[n])
    base, check, value = [np.full(1 << 20, fill, np.int32) for fill in (0, -1, -1)]
    check[0], free, roomy, state = 0, 1, 1, {b"": 0}
    for prefix in sorted(children, key=lambda p: (len(p), p)):
        labels = np.array(children[prefix], np.int64)
        s = state.pop(prefix)
        value[s] = keys.get(prefix, -1)
        if not len(labels):
            continue
        # First fit for one label; several labels start where the last such set found room.
        while check[free] >= 0:
            free += 1
        window, at = max(free, roomy), free - int(labels[0]) if len(labels) == 1 else -1
        while at < 0:
            if window + 8192 > len(check):
                base, check, value = [np.append(a, np.full(len(a), fill, np.int32)) for a, fill in ((base, 0), (check, -1), (value, -1))]
            places = np.flatnonzero(check[window : window + 4096] < 0) + window - labels[0]
            places = places[places >= 0]
            fits = np.flatnonzero((check[places[:, None] + labels] < 0).all(axis=1))
            at = int(places[fits[0]]) if len(fits) else -1
            roomy, window = window, window + 4096
        base[s] = at
        check[at + labels] = s
        for label in labels.tolist():
            state[prefix + bytes([label])] = at + label
    end = int(np.flatnonzero(check >= 0)[-1]) + 257
    return base[:end].copy(), check[:end].copy(), value[:end].copy()


def load_vocabulary(model_file: str, log_scores: np.ndarray | None = None) -> Vocabulary:
    """Read the pieces of a SentencePiece model with byte fallback.

    Scores are taken from the model if it is a unigram model. A BPE model stores merge ranks
    instead; its pieces then get the log probability of their rank under Zipf's law.
    ``log_scores`` overrides both.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = [b""] * len(ids)
    for i in plain:
        pieces[i] = model.id_to_piece(i).replace("▁", " ").encode().replace(b" ", bytes([MARKER]))
    byte_ids = np.full(256, -1, np.int32)
    for i in ids:
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            pieces[i], byte_ids[value] = bytes([value]), i
    if (byte_ids < 0).any():
        raise ValueError(f"{model_file} has no byte fallback")
    if any(MARKER in pieces[i].lstrip(bytes([MARKER])) for i in plain):
        raise ValueError(f"{model_file} has pieces that continue after white space")
    if log_scores is None:
        log_scores = np.array([model.get_score(i) for i in ids], np.float32)
        ranks = -log_scores[plain]
        if np.array_equal(ranks, np.round(ranks)):
            weights = 1 / (ranks.astype(np.float64) + 2)
            log_scores[plain] = np.log(weights / weights.sum())
    return Vocabulary(pieces, log_scores.astype(np.float32), log_scores[plain].min(), byte_ids, *double_array({pieces[i]: i for i in plain}))


def segment(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best segmentation of each part ``data[starts[k]:starts[k + 1]]``: piece ids end to end, and their counts."""
    v, parts = vocabulary, len(starts) - 1
    part = np.repeat(np.arange(parts, dtype=np.int32), np.diff(starts))
    is_head = (data & 0xC0) != 0x80
    is_head[starts[:-1]] = True
    heads = np.flatnonzero(is_head).astype(np.int32)
    room = (starts[1:][part[heads]] - heads).astype(np.int32)
    char = np.diff(heads, append=np.int32(len(data)))
    # Edges of the lattice: every piece that matches at a character start.
    begins, sizes, ids = [], [], []
    known = np.zeros(len(heads), bool)
    at, state, depth = np.arange(len(heads), dtype=np.int32), np.zeros(len(heads), np.int32), 0
    while len(at):
        following = v.base[state] + data[heads[at] + depth]
        match = np.flatnonzero(v.check[following] == state)
        at, state, depth = at[match], following[match], depth + 1
        found = v.piece_at[state]
        hit = np.flatnonzero(found >= 0)
        begins.append(heads[at[hit]])
        sizes.append(np.full(len(hit), depth, np.int32))
        ids.append(found[hit])
        known[at[hit][char[at[hit]] == depth]] = True
        going = np.flatnonzero(room[at] > depth)
        at, state = at[going], state[going]
    begins.append(heads[~known])
    sizes.append(char[~known])
    ids.append(np.full(int((~known).sum()), -1, np.int32))
    begin, size, piece = np.concatenate(begins), np.concatenate(sizes), np.concatenate(ids)
    score = np.where(piece < 0, v.lowest - UNKNOWN_PENALTY, v.scores[piece])
    offset = begin - starts[part[begin]]
    # Small numbers sort by radix.
    order = np.argsort(offset.astype(np.uint16) if len(offset) and offset.max() < 65536 else offset, kind="stable")
    begin, size, piece, score, offset = begin[order], size[order], piece[order], score[order], offset[order]
    # A part of n bytes has n + 1 nodes, so a part's last node is not the next one's first.
    source = begin + part[begin]
    target = source + size
    best = np.full(len(data) + parts, -np.inf, np.float32)
    best[starts[:-1] + np.arange(parts)] = 0
    back = np.full(len(best), -1, np.int64)
    borders = np.flatnonzero(np.diff(offset, prepend=-1, append=-1)) if len(offset) else np.zeros(1, np.int64)
    for lo, hi in zip(borders, borders[1:]):
        reached = best[source[lo:hi]] + score[lo:hi]
        better = np.flatnonzero(reached > best[target[lo:hi]])
        best[target[lo + better]] = reached[better]
        back[target[lo + better]] = lo + better
    owner, edges = [], []
    node, alive = starts[1:] + np.arange(parts), np.arange(parts)
    while len(alive):
        edge = back[node]
        going = edge >= 0
        alive, edge = alive[going], edge[going]
        owner.append(alive)
        edges.append(edge)
        node = source[edge]
    if not owner:
        return np.empty(0, np.int32), np.zeros(parts, np.int64)
    owner, edge = np.concatenate(owner), np.concatenate(edges)
    # Steps were found from the last to the first, so reversed they are in order within each part.
    owner, edge = owner[::-1], edge[::-1]
    order = np.argsort(owner, kind="stable")
    owner, edge = owner[order], edge[order]
    width = np.where(piece[edge] < 0, size[edge], 1)
    out = np.repeat(piece[edge], width)
    unknown = out < 0
    out[unknown] = v.byte_ids[data[spread(begin[edge], width)[unknown]]]
    return out, np.bincount(owner, weights=width, minlength=parts).astype(np.int64)


def encode(vocabulary: Vocabulary, prints: Fingerprints, raw: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Piece ids of each text, as one list per text. A text starts with a white-space marker; an empty one has no pieces."""
    full = np.flatnonzero(np.diff(offsets))
    data = np.insert(np.where(raw == 0x20, MARKER, raw).astype(np.uint8), offsets[full], MARKER)
    text_starts = offsets[full] + np.arange(len(full))
    is_start = data == MARKER
    is_start[1:] &= data[:-1] != MARKER
    is_start[text_starts] = True
    starts = np.append(np.flatnonzero(is_start), len(data))
    _, first, which = np.unique(prints.spans(data, starts[:-1], starts[1:]), return_index=True, return_inverse=True)
    lengths = np.diff(starts)[first]
    ids, counts = segment(vocabulary, data[spread(starts[first], lengths)], np.concatenate([[0], np.cumsum(lengths)]))
    ends = np.cumsum(counts)
    pieces = ids[spread((ends - counts)[which], counts[which])]
    upto = np.concatenate([[0], np.cumsum(counts[which])])
    per_text = np.zeros(len(offsets), np.int64)
    per_text[full + 1] = np.diff(upto[np.append(np.searchsorted(starts[:-1], text_starts), len(starts) - 1)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(per_text).astype(np.int32)), pa.array(pieces.astype(np.int32)))


class Decoder:
    """Piece bytes end to end, so that lists of ids turn into text by one gather."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        raw_bytes = set(vocabulary.byte_ids.tolist())
        texts = [p if i in raw_bytes else p.replace(bytes([MARKER]), b" ") for i, p in enumerate(vocabulary.pieces)]
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(texts), np.uint8)

    def bytes_of(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and byte offsets of the texts ``ids[offsets[k]:offsets[k + 1]]``, without each one's first space."""
        lengths = self.lengths[ids]
        data = self.data[spread(self.starts[ids], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        first = ends[:-1][np.diff(ends) > 0]
        drop = first[data[first] == 0x20]
        return np.delete(data, drop), ends - np.searchsorted(drop, ends)


def encode_texts(spark: SparkSession, docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``row`` (a struct of all input columns), ``token_ids``, and ``lossless``: decoding gives back the exact text.

    NULL and empty texts have no tokens.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    def start():
        known, prints, decoder = shared.value, Fingerprints(), Decoder(shared.value)

        def run(raw: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            lists = encode(known, prints, raw, offsets)
            data, ends = decoder.bytes_of(lists.values.to_numpy(), lists.offsets.to_numpy())
            same = [np.array_equal(data[a:b], raw[c:d]) for a, b, c, d in zip(ends, ends[1:], offsets, offsets[1:])]
            return [lists, pa.array(same, pa.bool_())]

        return run

    return map_texts(docs, text, "token_ids array<int>, lossless boolean", start, slice_bytes=1 << 20)


def decode_tokens(spark: SparkSession, tokens: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each list of piece ids as column ``text``, which must be a new name.

    Markers become spaces and the first one is dropped. Bytes that are not UTF-8, which only
    lists that no text gives can hold, become replacement characters. NULL counts as an empty list.
    """
    shared = spark.sparkContext.broadcast(vocabulary)
    schema = T.StructType([*tokens.schema.fields, T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                lists = part.column(part.schema.get_field_index(token_ids)).fill_null([])
                offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
                data, ends = decoder.bytes_of(lists.flatten().to_numpy(zero_copy_only=False), offsets)
                texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], schema.fieldNames())

    return tokens.mapInArrow(run, schema)
