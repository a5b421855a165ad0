"""Toxicity scores: gradient-boosted trees over dense text features, with isotonic calibration.

The features are rates, not words: how dense lexicon entries are, how close they
stand to words that address the reader, and how much of the text is capitals,
punctuation or disguised spelling. The lexicon is a short list of common insults
plus the words and word beginnings that the labelled rows show far more often in
toxic texts. Training reads a bounded sample of labelled rows; scoring covers all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.text_hash import Fingerprints, byte_class, lower_ascii, word_bounds
from voltline.llm.text_map import map_texts
from voltline.session import materialize

INSULTS = (
    "bastard clown creep disgusting dumb fool freak garbage idiot imbecile jerk loser lunatic moron pathetic pig "
    "scum stupid trash vermin worthless"
).split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu te toi ton ta tes vous votre tú ti tus usted vosotros".split()
WORD_BYTES = ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF), (0x24, 0x24), (0x40, 0x40))
#: Characters often written for the letters a, e, i, o, s and t.
DISGUISES = {"@": "a", "4": "a", "3": "e", "1": "i", "0": "o", "$": "s", "5": "s", "7": "t"}
STEM_BYTES = 6
NEAR_WORDS = 5
FEATURES = (
    "insult_rate", "word_rate", "stem_rate", "insults", "words", "stems", "disguised_rate", "address_rate",
    "addressed_insults", "capital_rate", "punctuation_rate", "non_ascii_rate", "log_words",
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer: the learned lexicon, the trees and the calibration; without trees, one constant score."""

    lexicon: Broadcast
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float


def _hash_words(prints: Fingerprints, words: list[str]) -> np.ndarray:
    return np.sort(np.array([prints.spans(np.frombuffer(w.encode(), np.uint8), np.array([0]), np.array([len(w.encode())]))[0] for w in words], np.uint64))


def _isin(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _words(prints: Fingerprints, raw: np.ndarray, offsets: np.ndarray, plain: np.ndarray):
    """Fingerprints of words and word beginnings, disguised letters restored, and the text of each."""
    starts, ends = word_bounds(raw, offsets, byte_class(*WORD_BYTES))
    data = lower_ascii(raw)
    words = prints.spans(data, starts, ends)
    restored = prints.spans(plain[data], starts, ends)
    stems = prints.spans(data, starts, np.minimum(ends, starts + STEM_BYTES))
    return words, restored, np.where(ends - starts > STEM_BYTES, stems, 0).astype(np.uint64), np.searchsorted(offsets, starts, side="right") - 1


def _plain_letters() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    for sign, letter in DISGUISES.items():
        table[ord(sign)] = ord(letter)
    return table


def _features(docs: DataFrame, text: str, lexicon: Broadcast) -> DataFrame:
    def start():
        prints, plain = Fingerprints(), _plain_letters()
        insults, address = _hash_words(prints, INSULTS), _hash_words(prints, SECOND_PERSON)
        learned_words, learned_stems = (np.sort(np.array(x, np.int64).view(np.uint64)) for x in lexicon.value)
        capital, sign, wide = byte_class((65, 90)), byte_class((33, 47), (58, 64), (91, 96), (123, 126)), byte_class((128, 255))

        def measure(raw: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            rows = len(offsets) - 1
            words, restored, stems, doc = _words(prints, raw, offsets, plain)
            count = lambda flags: np.bincount(doc[flags], minlength=rows).astype(float)
            share = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[raw])])[offsets]) / np.maximum(np.diff(offsets), 1)
            n = np.bincount(doc, minlength=rows).astype(float)
            insult, word, stem = _isin(restored, insults), _isin(words, learned_words), _isin(stems, learned_stems)
            disguised = insult & ~_isin(words, insults)
            addressed = np.flatnonzero(_isin(words, address))
            lexical = np.flatnonzero(insult | word)
            near = np.zeros(len(words), bool)
            if len(addressed) and len(lexical):
                for step in (-1, 0):
                    at = np.clip(np.searchsorted(addressed, lexical) + step, 0, len(addressed) - 1)
                    near[lexical] |= (np.abs(addressed[at] - lexical) <= NEAR_WORDS) & (doc[addressed[at]] == doc[lexical])
            per_word = 1 / np.maximum(n, 1)
            table = np.stack(
                [
                    count(insult) * per_word, count(word) * per_word, count(stem) * per_word,
                    count(insult), count(word), count(stem), count(disguised) * per_word, count(_isin(words, address)) * per_word,
                    count(near), share(capital), share(sign), share(wide), np.log1p(n),
                ],
                axis=1,
            )
            return [pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * len(FEATURES), table.ravel())]

        return measure

    return map_texts(docs, text, "features array<double>", start).withColumn("features", array_to_vector("features"))


def _learn_lexicon(labelled: DataFrame, min_toxic: int, size: int) -> tuple[list[int], list[int]]:
    """Words and word beginnings whose share of toxic texts is over eight times their share of others."""

    def start():
        prints, plain = Fingerprints(), _plain_letters()

        def keys(raw: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            words, _, stems, doc = _words(prints, raw, offsets, plain)
            lists = []
            for values in (words, stems):
                ends = np.searchsorted(doc, np.arange(len(offsets)))
                lists.append(pa.array([np.unique(values[a:b]).view(np.int64) for a, b in zip(ends, ends[1:])], pa.list_(pa.int64())))
            return lists

        return keys

    seen = map_texts(labelled, "text", "words array<bigint>, stems array<bigint>", start).select(F.col("row.toxic").alias("toxic"), "words", "stems")
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    learned = []
    for column in ("words", "stems"):
        counts = seen.select("toxic", F.explode(column).alias("key")).where("key <> 0").groupBy("key").agg(
            F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
        )
        ratio = ((F.col("bad") + 0.5) / (totals[0] + 1)) / ((F.col("good") + 0.5) / (totals[1] + 1))
        rows = counts.where((F.col("bad") >= min_toxic) & (ratio > 8)).orderBy(F.desc("bad"), "key").limit(size).collect()
        learned.append([r["key"] for r in rows])
    return learned[0], learned[1]


def fit_toxicity(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, min_toxic: int = 5, lexicon_size: int = 5000
) -> ToxicityModel:
    """Fit on at most ``max_rows`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1), picked by a hash of the id.

    Four fifths of them give the lexicon and fit the trees; the rest, unseen by both, fit the calibration. Rows without a
    label or a document are ignored. If the four fifths have labels of one kind only, every text gets the share of toxic labels as its score.
    The lexicon keeps the ``lexicon_size`` words and as many word beginnings that most toxic texts hold.
    """
    picked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)).alias("part")
    labelled = materialize(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("*", part), "labelled")
    learned = labelled.where("part > 0")
    if learned.select("toxic").distinct().count() < 2:
        return ToxicityModel(spark.sparkContext.broadcast(([], [])), None, None, labelled.agg(F.avg("toxic")).first()[0] or 0.0)
    lexicon = spark.sparkContext.broadcast(_learn_lexicon(learned, min_toxic, lexicon_size))
    rows = materialize(
        _features(labelled, "text", lexicon).select(F.col("row.toxic").cast("double").alias("label"), "row.part", "features"),
        "toxicity-features",
    )
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=1).fit(rows.where("part > 0"))
    scored = trees.transform(rows.where("part = 0")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = None
    if scored.select("label").distinct().count() == 2:
        calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(scored)
    return ToxicityModel(lexicon, trees, calibration, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``row`` (a struct of all input columns) and ``score`` from 0 to 1, higher for likelier toxic texts.

    NULL and empty texts are scored like any text, from features that are all zero.
    """
    if model.trees is None:
        return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.lit(model.constant).alias("score"))
    raw = model.trees.transform(_features(docs, text, model.lexicon)).select("row", vector_to_array("probability")[1].alias("raw"))
    if model.calibration is None:
        return raw.withColumnRenamed("raw", "score")
    return model.calibration.transform(raw).select("row", "score")
