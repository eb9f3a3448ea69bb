"""Scores text quality by how well zstandard dictionaries of good and bad text fit it."""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.samples import bounded_sample

#: Labelled rows used at most, and the bytes of one dictionary.
MAX_ROWS, DICTIONARY_BYTES = 8_000, 65_536
#: Texts are compressed in pieces of this many bytes, so that the dictionaries matter
#: throughout a long text and not in its first lines only.
PIECE = 1_024


def _pieces(text: str | None) -> list[bytes]:
    raw = (text or "").encode()
    return [raw[i : i + PIECE] for i in range(0, len(raw), PIECE)]


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary of the texts' most useful parts; of few texts, their own bytes."""
    samples = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


class CompressionClassifier:
    """Two dictionaries and the logistic curve from size difference to probability."""

    def __init__(self, good: list[str], bad: list[str]):
        self.dictionaries = _dictionary(good), _dictionary(bad)
        self.slope, self.offset = 1.0, 0.0

    def __getstate__(self):
        return self.dictionaries, self.slope, self.offset

    def __setstate__(self, state):
        self.dictionaries, self.slope, self.offset = state

    def differences(self, texts) -> np.ndarray:
        """How many bytes per byte the good dictionary saves over the bad one."""
        good, bad = (
            zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False)
            for d in self.dictionaries
        )
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            pieces = _pieces(text)
            saved = sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces)
            out[i] = saved / max(1, sum(map(len, pieces)))
        return out

    def calibrate(self, texts, labels: np.ndarray) -> None:
        """Fits the curve by Newton's method, with a weak pull towards no slope."""
        x = np.stack([self.differences(texts) * 100, np.ones(len(texts))], axis=1)
        w, pull = np.zeros(2), np.diag([1e-2, 1e-2])
        for _ in range(50):
            p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (labels - p) - pull @ w)
            w += step.clip(-2, 2)
        self.slope, self.offset = w[0] * 100, w[1]

    def scores(self, texts) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.differences(texts) * self.slope + self.offset).clip(-30, 30)))


def train_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", max_rows: int = MAX_ROWS) -> CompressionClassifier:
    """A classifier from rows with a text and a label, 1 for good and 0 for bad.

    At most ``max_rows`` rows are used, picked by a hash of the text: half of them build
    the dictionaries and the others calibrate the score. Rows with a null text or label
    are left out; without any rows every text scores 0.5.
    """
    rows = bounded_sample(labelled, text_col, label_col, max_rows)
    first = rows["half"] == 0
    model = CompressionClassifier(*(rows["text"][first & (rows["label"] == k)].tolist() for k in (1, 0)))
    model.calibrate(rows["text"][~first].tolist(), rows["label"][~first].to_numpy(float))
    return model


def quality_score(model: CompressionClassifier, text: Column) -> Column:
    """The probability that ``text`` is good, 0 to 1. Null and empty texts save nothing
    and get the score of a text on which both dictionaries tie."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()))

    return score.asNondeterministic()(text)
