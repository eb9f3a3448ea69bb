"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """``docs`` joined with the labels of about ``max_rows`` of them, twice that at most.
    The labels are picked by a hash of their ids before the join and broadcast, so the
    texts are read but never shuffled."""
    share = max(1, -(-labels.count() // max_rows))
    picked = labels.where(F.pmod(F.xxhash64(id_col), F.lit(share)) == 0).limit(2 * max_rows)
    return docs.join(F.broadcast(picked), id_col)


def bounded_sample(labelled: DataFrame, text_col: str, label_col: str, max_rows: int) -> pd.DataFrame:
    """``(text, label, half)`` of the rows with both a text and a label, at most about
    ``max_rows`` of them. Rows are picked, and split into two halves, by hashes of their
    texts, so reruns agree and copies fall together."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).dropna()
    share = max(1, -(-rows.count() // max_rows))
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
    return picked.select("text", "label", F.pmod(F.hash("text"), F.lit(2)).alias("half")).toPandas().sort_values("text", ignore_index=True)
