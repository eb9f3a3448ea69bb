"""A linear toxicity classifier whose scores barely change when groups are swapped.

Training texts that mention an identity term get counterfactual twins, in which the term
is swapped for the others of its group. The loss adds the squared difference between a
text's score and its twins', so a group's mention alone does not decide a score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.samples import bounded_sample
from ledgerlake.llm.words import folded_words, word_hashes

#: Terms that name people by group; the first of each line is the neutral one.
IDENTITY_TERMS = (
    "people women men girls boys lesbians gays transgender",
    "person woman man girl boy lesbian gay trans",
    "believers muslims jews christians hindus buddhists atheists",
    "religious muslim jewish christian hindu buddhist atheist",
    "residents immigrants refugees africans asians americans europeans mexicans arabs",
    "local immigrant african asian american european mexican arab black white latino",
    "adults elderly disabled blind deaf young old",
)
MAX_ROWS = 12_000
#: Features count if the toxic texts among those that have them are this many standard
#: deviations more, or fewer, than chance gives.
MIN_DEVIATION = 3.0
_BITS = 20
#: Beside each word, its first bytes: inflected forms of one stem share them.
_STEMS = (5, 7)


def features(words: set[bytes]) -> np.ndarray:
    """Hashed numbers of the distinct words and stems."""
    parts = set(words)
    for size in _STEMS:
        parts.update(b"%d:" % size + word[:size] for word in words if len(word) > size)
    return np.unique(word_hashes(list(parts)) >> np.uint64(64 - _BITS)).astype(np.int32)


def counterfactuals(words: set[bytes]) -> list[set[bytes]]:
    """The word sets in which one identity term is swapped for another of its group."""
    twins = []
    for line in IDENTITY_TERMS:
        group = line.encode().split()
        for term in words.intersection(group):
            twins += [words - {term} | {other} for other in group if other not in words]
    return twins


class _Rows:
    """Sparse rows of feature numbers and values."""

    def __init__(self, columns: list[np.ndarray], values: list[np.ndarray] | None = None):
        self.n = len(columns)
        self.row = np.repeat(np.arange(self.n), [len(c) for c in columns])
        self.column = np.concatenate([np.empty(0, np.int32), *columns])
        self.value = np.ones(len(self.column)) if values is None else np.concatenate([np.empty(0), *values])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column] * self.value, self.n)

    def back(self, errors: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.column, errors[self.row] * self.value, width)


def fit_weights(texts: list[str], labels: np.ndarray, swap_penalty: float = 1.0, decay: float = 3e-4, steps: int = 300) -> np.ndarray:
    """Weights of the hashed features, with the bias last, by gradient descent (Adam) on
    the logistic loss, ``swap_penalty`` times the squared score changes between texts and
    their counterfactual twins, and a quadratic ``decay``."""
    width, columns, changed, signs = 1 << _BITS, [], [], []
    for text in texts:
        words = set(folded_words(text))
        columns.append(features(words))
        for twin in counterfactuals(words):
            other = features(twin)
            gained, lost = np.setdiff1d(other, columns[-1]), np.setdiff1d(columns[-1], other)
            changed.append(np.concatenate([gained, lost]))
            signs.append(np.repeat([1.0, -1.0], [len(gained), len(lost)]))
    weights = np.zeros(width + 1)
    if not texts:
        return weights
    rate = (labels.sum() + 1) / (len(labels) + 2)
    seen, toxic = np.zeros(width), np.zeros(width)
    for found, label in zip(columns, labels):
        seen[found] += 1
        toxic[found] += label
    telling = np.abs(toxic - rate * seen) > MIN_DEVIATION * np.sqrt(rate * (1 - rate) * seen + 0.5)
    rows, twins = _Rows([c[telling[c]] for c in columns]), _Rows(changed, signs)
    weights[width] = np.log(rate / (1 - rate))
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-(rows.dot(weights) + weights[width]).clip(-30, 30))) - labels) / rows.n
        slope = decay * weights
        slope[:width] += rows.back(error, width)
        slope[width] = error.sum()
        if twins.n:
            slope[:width] += twins.back(2 * swap_penalty * twins.dot(weights) / twins.n, width)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights.astype(np.float32)


def train_toxicity(
    labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = MAX_ROWS, swap_penalty: float = 1.0
) -> np.ndarray:
    """Weights learnt from rows with a text and a label, 1 for toxic and 0 for not.

    At most ``max_rows`` rows are used, picked by a hash of the text. Rows with a null
    text or label are left out; without any rows every text scores 0.5.
    """
    rows = bounded_sample(labelled, text_col, label_col, max_rows)
    return fit_weights(rows["text"].tolist(), rows["label"].to_numpy(float), swap_penalty)


def text_scores(weights: np.ndarray, texts) -> np.ndarray:
    sums = np.array([weights[features(set(folded_words(text)))].sum() for text in texts], np.float64) + weights[-1]
    return 1 / (1 + np.exp(-sums.clip(-30, 30)))


def toxicity_score(weights: np.ndarray, text: Column) -> Column:
    """The probability that ``text`` is toxic, 0 to 1, from all its words. A null or empty
    text gets the score of a text without known words."""
    shared = SparkSession.active().sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(text_scores(shared.value, texts))

    return score.asNondeterministic()(text)
