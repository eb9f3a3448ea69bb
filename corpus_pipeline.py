"""Prepares a corpus for training: from raw documents to the final mix of sources.

Each stage takes ``(spark, docs, folder)`` and returns the documents that it keeps, with
the columns of ``documents``. Its result is stored before the next stage reads it.
``folder`` holds the tables that stages need beside the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.catalog import staged
from ledgerlake.llm import queries
from ledgerlake.llm.decontamination import remove_contaminated
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.near_duplicates import drop_near_duplicates
from ledgerlake.llm.pseudonyms import pseudonymize
from ledgerlake.llm.samples import labelled_sample
from ledgerlake.llm.toxicity import MAX_ROWS, toxicity_score, train_toxicity

#: Documents are rejected above this probability of being toxic. It is higher than for
#: reports, as a wrong rejection loses a clean document. A classifier that has learnt
#: nothing gives just this probability, and so rejects none.
REJECTION = 0.5


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects toxic documents; the classifier learns from a sample of the labelled ones."""
    labels = queries.table(spark, folder, "labels")
    weights = train_toxicity(labelled_sample(docs.select("doc_id", "text"), labels, "doc_id", MAX_ROWS))
    return docs.where(toxicity_score(weights, F.col("text")) <= REJECTION)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of similar ones, that with the smallest id."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    return remove_contaminated(docs, queries.table(spark, folder, "benchmark"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal values by keyed pseudonyms and counts the characters anew."""
    replaced = pseudonymize(docs, spark.conf.get(queries.KEY_SETTING, ""))
    return replaced.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else replaced


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and thins documents until sources have their target weights."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("pseudonyms", with_pseudonyms),
    ("source mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
