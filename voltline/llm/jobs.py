"""The operators applied to the standard tables of a folder, with production parameters.

Each function takes ``(spark, folder)``, where the folder holds the tables as
``<name>.parquet``, covers the whole table and returns a lazy DataFrame.
"""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm import decontaminate, html_text, impact_search, near_duplicates, pieces, pseudonyms, repeated_bytes, search, toxicity

TOXIC_SCORE = 0.7
#: Names the environment variable with the secret of the pseudonyms. Whoever knows it can undo them.
KEY_VARIABLE = "PSEUDONYM_KEY"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """One third of the ids, by checksum, that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark, and a digest of the items found."""
    hits = decontaminate.benchmark_hits(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return decontaminate.contamination_report(hits)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(spark, table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the rows marked that the model never saw."""
    scored = toxicity.score_toxicity(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and which one document of a group to keep."""
    return near_duplicates.near_duplicate_groups(spark, table(spark, folder, "documents"))


@cache
def _own_key() -> str:
    return secrets.token_hex(32)


def pseudonym_key() -> str:
    """The configured secret, or one drawn for this process: then values are linked within its runs only."""
    return os.environ.get(KEY_VARIABLE) or _own_key()


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with card, phone, network, date, e-mail and credential values replaced by pseudonyms."""
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), pseudonym_key())


def piece_vocabulary() -> pieces.Vocabulary:
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back the exact text."""
    return encode_checked(spark, table(spark, folder, "documents")).select("row.doc_id", "n_tokens", "token_ids", "lossless")


def encode_checked(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``row``, ``token_ids``, ``n_tokens``, and ``lossless``: decoding gives back the text (NULL as empty)."""
    encoded = pieces.encode_texts(spark, docs, piece_vocabulary())
    return encoded.select("row", "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens"), "lossless")


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes repeat a 100-byte string from earlier in the corpus, and a digest of the rest."""
    found = repeated_bytes.remove_repeated_bytes(spark, table(spark, folder, "documents"))
    n_removed = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.first)")
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.extract_text(spark, table(spark, folder, "pages"), html_text.fit_trees(spark))
    return found.select("row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best BM25 matches, among all documents, of every document whose id is divisible by 100."""
    docs = table(spark, folder, "documents")
    return search.bm25_search(spark, docs, docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that come closest to each benchmark item, to trace where its wording occurs."""
    items = table(spark, folder, "benchmark")
    return impact_search.impact_search(spark, table(spark, folder, "documents"), items, query_id="item_id").withColumnRenamed("query_id", "item_id")
