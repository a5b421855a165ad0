"""From raw documents to training tokens, in five stages.

``STAGES`` lists them as ``(name, function)``. Each function takes ``(spark, docs, folder)``,
where ``folder`` also holds the labels and the benchmark, and returns a DataFrame that is
written out and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm import decontaminate, jobs, near_duplicates, pseudonyms, toxicity
from voltline.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, folder))
    return scored.where(F.col("score") < jobs.TOXIC_SCORE).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose shingles agree by 80 percent or more."""
    return near_duplicates.drop_near_duplicates(spark, docs, similarity_percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without a passage of the benchmark."""
    return decontaminate.drop_contaminated(spark, docs, jobs.table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by format-preserving pseudonyms; no document goes."""
    changed = pseudonyms.pseudonymise(docs, jobs.pseudonym_key())
    return changed.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else changed


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of each text, their number, and whether they decode to the exact text.

    Columns of the documents that have one of these names are replaced.
    """
    added = ("token_ids", "n_tokens", "lossless")
    kept = [F.col("row")[name].alias(name) for name in docs.drop(*added).columns]
    return jobs.encode_checked(spark, docs).select(*kept, *added)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each one's result written to the shared scratch folder."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
