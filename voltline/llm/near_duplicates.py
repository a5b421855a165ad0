"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A document's set holds its distinct runs of five words. Sets that are equal are
joined first, so thousands of exact copies cost one set. Every remaining set is
posted under each of its first ``PREFIX`` signature coordinates. Within one posting
list, collisions over the whole signature are counted, and only documents with a
partner at or above the match threshold go on; a pair is counted at the first
coordinate it shares and skipped at later ones. Those few are compared on their
full sets. Long posting lists are cut into chunks that are compared chunk against
chunk in separate tasks, and a task emits links that join groups, not all pairs.

At a similarity of 0.85 a pair misses all of 8 posted coordinates with probability
3e-7, and falls below 26 of 48 collisions with probability 2e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.components import connected_components
from voltline.llm.text_hash import Fingerprints, byte_class, lower_ascii, mix, sequence_hashes, spread, word_bounds
from voltline.llm.text_map import map_texts
from voltline.session import materialize

WHITE_SPACE = ((0x20, 0x20), (0x09, 0x0D))
COORDINATES = 48
PREFIX = 8
MIN_COLLISIONS = 26
CHUNK_ROWS = 2048
SLOT_ROWS = 20_000


def shingle_sets(prints: Fingerprints, raw: np.ndarray, offsets: np.ndarray, words_per_shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of each text, end to end and sorted within a text, and their counts.

    A text with fewer words than a shingle has one shingle of all its words; one without words has none.
    """
    data, rows = lower_ascii(raw), len(offsets) - 1
    starts, ends = word_bounds(data, offsets, ~byte_class(*WHITE_SPACE))
    words = prints.spans(data, starts, ends)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    counts = np.bincount(doc, minlength=rows)
    first_word = np.cumsum(counts) - counts
    shingles = sequence_hashes(words, words_per_shingle)
    inside = doc[: len(shingles)] == doc[len(doc) - len(shingles) :]
    owners, values = [doc[: len(shingles)][inside]], [shingles[inside]]
    for d in np.flatnonzero((counts > 0) & (counts < words_per_shingle)):
        owners.append(np.array([d]))
        values.append(sequence_hashes(words[first_word[d] : first_word[d] + counts[d]], int(counts[d])))
    owner, value = np.concatenate(owners), np.concatenate(values)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    distinct = np.ones(len(owner), bool)
    distinct[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return value[distinct], np.bincount(owner[distinct], minlength=rows)


def _per_set(ufunc: np.ufunc, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(sizes), values.dtype)
    full = sizes > 0
    if full.any():
        out[full] = ufunc.reduceat(values, (np.cumsum(sizes) - sizes)[full])
    return out


def signatures(docs: DataFrame, doc_id: str, text: str, words_per_shingle: int) -> DataFrame:
    """``doc_id``, set size, a 128-bit digest of the set, and the signature as 32-bit coordinates."""

    def start():
        prints = Fingerprints()
        seeds = np.random.default_rng(7).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

        def sign(raw: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            values, sizes = shingle_sets(prints, raw, offsets, words_per_shingle)
            coordinates = np.empty((len(sizes), COORDINATES), np.uint32)
            for k, seed in enumerate(seeds):
                permuted = values * seed
                permuted ^= permuted >> np.uint64(32)
                permuted *= np.uint64(0xD6E8FEB86659FD93)
                coordinates[:, k] = _per_set(np.minimum, permuted, sizes) >> np.uint64(32)
            return [
                pa.array(sizes.astype(np.int64)),
                pa.array(_per_set(np.add, values, sizes).view(np.int64)),
                pa.array(_per_set(np.bitwise_xor, mix(values), sizes).view(np.int64)),
                pa.array([row.tobytes() for row in coordinates], pa.binary()),
            ]

        return sign

    signed = map_texts(docs, text, "n_shingles bigint, sum bigint, xor bigint, signature binary", start)
    return signed.select(F.col("row")[doc_id].alias("doc_id"), "n_shingles", "sum", "xor", "signature")


def _post(sets: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per posting list of two or more; long lists are dealt as pairs of chunks.

    A document of chunk c meets every chunk of its list in one of the groups (c, d) or (d, c).
    """
    lists = sets.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK_ROWS).cast("int")
    return (
        sets.join(lists, ["coordinate", "value"])
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), chunks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .select(
            *columns, "coordinate", "value", "n",
            F.least("chunk", "other").alias("a"), F.greatest("chunk", "other").alias("b"), "chunk",
        )
    )


def _in_slots(posted: DataFrame, fn, schema: str, slot_rows: int) -> DataFrame:
    """Run ``fn`` on every group of a posting list; small groups share a slot, so no call is wasted on two rows."""
    keys = ["coordinate", "value", "a", "b"]
    total = max(1, posted.select(F.count("*")).first()[0])
    slots = -(-total // slot_rows)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        found = [fn(group) for _, group in pdf.groupby(keys, sort=False) if len(group) > 1]
        found = [f for f in found if len(f)]
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")})

    return posted.withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(slots))).groupBy("slot").applyInPandas(run, schema)


def _compare(group: pd.DataFrame, ratio: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs that share enough coordinates, none of them before this list's own."""
    signed = np.stack([np.frombuffer(s, np.uint32) for s in group["signature"]])
    sizes, chunk = group["n_shingles"].to_numpy(), group["chunk"].to_numpy()
    coordinate, across = int(group["coordinate"].iloc[0]), group["a"].iloc[0] != group["b"].iloc[0]
    for lo in range(0, len(signed), 128):
        left = slice(lo, lo + 128)
        x, y = np.nonzero(np.minimum(sizes[left, None], sizes) >= ratio * np.maximum(sizes[left, None], sizes))
        x += lo
        keep = (x < y) & ((chunk[x] != chunk[y]) if across else True)
        x, y = x[keep], y[keep]
        for k in range(coordinate):
            keep = signed[x, k] != signed[y, k]
            x, y = x[keep], y[keep]
        shared = np.zeros(len(x), np.int16)
        for k in range(COORDINATES):
            shared += signed[x, k] == signed[y, k]
        keep = shared >= MIN_COLLISIONS
        yield x[keep], y[keep]


def near_duplicate_groups(
    spark: SparkSession,
    docs: DataFrame,
    similarity_percent: int = 85,
    words_per_shingle: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group documents linked by ``100 * |A & B| >= similarity_percent * |A | B|`` on their shingle sets.

    Words are separated by ASCII white space, with A-Z in lower case. Returns one row per
    document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links,
    its own included) and ``kept`` (``doc_id = component_id``). Texts without words have an empty
    set and stand alone. Rows with a NULL id are left out of groups and kept.
    """
    ratio = similarity_percent / 100
    signed = materialize(signatures(docs, doc_id, text, words_per_shingle), "signatures")
    # Equal sets: the smallest id stands for all of them.
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "sum", "xor").agg(
        F.min("doc_id").alias("class_id"), F.first("signature").alias("signature")
    )
    sets = classes.select(F.col("class_id").alias("doc_id"), "n_shingles", "signature")
    coordinate_value = F.conv(F.hex(F.expr("reverse(substring(signature, coordinate * 4 + 1, 4))")), 16, 10).cast("bigint")
    posted = sets.select("*", F.explode(F.sequence(F.lit(0), F.lit(PREFIX - 1))).alias("coordinate")).withColumn(
        "value", coordinate_value
    )
    posted = materialize(_post(posted, ["doc_id", "n_shingles", "signature"]), "postings")

    def partners(group: pd.DataFrame) -> pd.DataFrame:
        hit = np.zeros(len(group), bool)
        for x, y in _compare(group, ratio):
            hit[x] = hit[y] = True
        return group.loc[hit, ["doc_id", "coordinate", "value", "a", "b"]]

    matched = materialize(
        _in_slots(posted, partners, "doc_id bigint, coordinate int, value bigint, a int, b int", SLOT_ROWS), "matched"
    )

    def start():
        prints = Fingerprints()

        def full_sets(raw: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            values, sizes = shingle_sets(prints, raw, offsets, words_per_shingle)
            ends = np.cumsum(sizes)
            return [pa.array([values[e - n : e].tobytes() for e, n in zip(ends, sizes)], pa.binary())]

        return full_sets

    wanted = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(
        matched.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    full = map_texts(wanted, "text", "shingles binary", start).select(F.col("row")["doc_id"].alias("doc_id"), "shingles")
    full = full.dropDuplicates(["doc_id"])

    def links(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["doc_id"].to_numpy()
        shingles = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        parent = np.arange(len(ids))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        found = []
        for xs, ys in _compare(group, ratio):
            for x, y in zip(xs.tolist(), ys.tolist()):
                rx, ry = root(x), root(y)
                if rx == ry:
                    continue
                a, b = shingles[x], shingles[y]
                both = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * both >= similarity_percent * (len(a) + len(b) - both):
                    parent[max(rx, ry)] = min(rx, ry)
                    found.append((ids[x], ids[y]))
        return pd.DataFrame(found, columns=["src", "dst"])

    confirmed = _in_slots(
        matched.join(posted, ["doc_id", "coordinate", "value", "a", "b"]).join(full, "doc_id"),
        links, "src bigint, dst bigint", SLOT_ROWS // 10,
    )
    groups = connected_components(materialize(confirmed, "links"))
    members = classes.select("n_shingles", "sum", "xor", "class_id").join(
        groups.withColumnRenamed("node", "class_id"), "class_id", "left"
    )
    return (
        signed.drop("signature")
        .join(members, ["n_shingles", "sum", "xor"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, similarity_percent: int = 85) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; all columns unchanged.

    Rows with a NULL id stay, and so does every row of a kept id.
    """
    dropped = near_duplicate_groups(spark, docs, similarity_percent).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*[f"`{name}`" for name in docs.columns])
