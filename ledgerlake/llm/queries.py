"""Jobs over a folder of corpus tables: ``documents``, ``labels``, ``pages``, ``benchmark``.

Each takes the session and the folder, applies one operator of this package to the whole
table and returns one row per document or page.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.byte_pairs import BytePairs, tokens_and_text
from ledgerlake.llm.decontamination import find_contamination, is_contaminated
from ledgerlake.llm.fingerprints import fingerprint, likeness, map_with_next
from ledgerlake.llm.html_text import extract_text
from ledgerlake.llm.language import predicted_language, train_languages
from ledgerlake.llm.mixing import plan_mix
from ledgerlake.llm.near_duplicates import join_near_duplicates
from ledgerlake.llm.phrases import find_collocations
from ledgerlake.llm.pseudonyms import pseudonymized
from ledgerlake.llm.quality import MAX_ROWS as quality_rows
from ledgerlake.llm.quality import quality_score, train_quality
from ledgerlake.llm.repeats import remove_repeats
from ledgerlake.llm.samples import labelled_sample
from ledgerlake.llm.toxicity import MAX_ROWS as toxicity_rows
from ledgerlake.llm.toxicity import toxicity_score, train_toxicity

#: A document is called toxic, or good, from this probability on.
DECISION = 0.3
#: Weights that sources take in turn.
SOURCE_WEIGHTS = (5, 2, 1)
#: Session setting that holds the secret of the pseudonyms.
KEY_SETTING = "ledgerlake.pseudonyms.key"
#: The vocabulary for token counts, in the folder that the environment's TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """The document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _scored(docs: DataFrame, folds: int, held_out: int, score: Column) -> DataFrame:
    scored = docs.select("doc_id", F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.select("*", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability to be toxic; a quarter of the labels is held out."""
    docs = table(spark, folder, "documents")
    weights = train_toxicity(
        labelled_sample(docs.select("doc_id", "text"), table(spark, folder, "labels").where(fold(4) != 2), "doc_id", toxicity_rows)
    )
    return _scored(docs, 4, 2, toxicity_score(weights, F.col("text")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document are passages of benchmark items, and of which."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-word runs of earlier documents."""
    left = remove_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability to be good text; a fifth of the labels is held out."""
    docs = table(spark, folder, "documents")
    model = train_quality(
        labelled_sample(docs.select("doc_id", "text"), table(spark, folder, "labels").where(fold(5) != 0), "doc_id", quality_rows)
    )
    return _scored(docs, 5, 0, quality_score(model, F.col("text")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.select("*", F.length("text").cast("bigint").alias("n_chars"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    planned = plan_mix(table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return planned.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from two thirds of the documents."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = train_languages(docs.where(fold(3) != 1))
    predicted = docs.select("doc_id", held_out.alias("held_out"), predicted_language(model, F.col("text")).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with personal values replaced, and their number. The secret comes
    from the setting ``ledgerlake.pseudonyms.key``; without it the names are repeatable
    by anyone who has this code."""
    key = spark.conf.get(KEY_SETTING, "")
    found = table(spark, folder, "documents").select("doc_id", pseudonymized(F.col("text"), key).alias("p"))
    return found.select("doc_id", "p.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint beside those of the next document and of an edited
    text, whose second half is replaced by the beginning of the next document."""

    def compared(doc_id: int | None, text: str, following: str) -> dict:
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        own, other = fingerprint(text), fingerprint(edited)
        return {
            "doc_id": doc_id,
            "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": own,
            "edited_fingerprint": other,
            "near_edited": likeness(own, other),
            "near_next": likeness(own, fingerprint(following)),
        }

    schema = (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )
    return map_with_next(table(spark, folder, "documents"), compared, schema)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar documents that each document belongs to, and its links."""
    return join_near_duplicates(table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How many byte-pair tokens each document has, with digests of their ids and of the text
    decoded from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = BytePairs(file.read())
    encoded = table(spark, folder, "documents").select("doc_id", tokens_and_text(tokenizer, F.col("text")).alias("t")).select("doc_id", "t.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of each language, of those that occur 100 times."""
    return find_collocations(table(spark, folder, "documents"), min_count=100, top=2_000)
