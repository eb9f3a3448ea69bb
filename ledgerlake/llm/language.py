"""Identifies languages by known words first, then by ever shorter character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.catalog import staged

#: Words and n-grams that a model keeps of each language, about, the most frequent first.
MAX_WORDS, MAX_GRAMS = 50_000, 50_000
LONGEST_GRAM = 5
#: Distinct counts that a task holds before it passes them on.
_HELD = 400_000
#: Words whose scores a worker remembers, and words that it looks up together.
_SEEN, _TOGETHER = 400_000, 1 << 17
_WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def letter_words(text: str | None) -> list[str]:
    return [] if text is None else _WORD.findall(text.lower())


def word_grams(word: str, size: int) -> list[str]:
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _summed(count) -> callable:
    """Counts per language and token, added up within each task."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                count(held.setdefault(row[0], Counter()), *row[1:])
                if sum(map(len, held.values())) > _HELD:
                    yield _frame(held)
                    held.clear()
        yield _frame(held)

    return counts


def _frame(held: dict[str, Counter]) -> pd.DataFrame:
    rows = [(lang, token, n) for lang, tokens in held.items() for token, n in tokens.items()]
    return pd.DataFrame(rows, columns=["lang", "token", "n"])


def _count_words(counter: Counter, text: str) -> None:
    counter.update(letter_words(text))


def _count_grams(counter: Counter, word: str, n: int) -> None:
    for size in range(1, LONGEST_GRAM + 1):
        for gram in word_grams(word, size):
            counter[gram] += n


class _Shares:
    """Smoothed log shares of each token among its language's tokens of its kind. Only the
    languages that have a token are stored with it, so many languages take little room."""

    def __init__(self, counts: pd.DataFrame, languages: list[str]):
        self.languages = languages
        counts = counts.sort_values("token", kind="stable")
        self.tokens = counts["token"].to_numpy(np.int64)
        self.langs = pd.Categorical(counts["lang"], categories=languages).codes.astype(np.int64)
        self.gains = np.log(2 * counts["n"].to_numpy(np.float64) + 1)
        self.absent: dict[int, np.ndarray] = {}
        for kind, rows in counts.groupby("kind"):
            total = rows.groupby("lang")["n"].sum().reindex(languages, fill_value=0) + 0.5 * rows["token"].nunique()
            self.absent[kind] = np.log(0.5 / total.to_numpy(np.float64))

    def means(self, tokens: list[str], owners: np.ndarray, size: int, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Of each of ``size`` owners the mean log shares of its known ``tokens``, and whether it
        has any."""
        keys = np.array([xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens], np.uint64).view(np.int64)
        first, end = np.searchsorted(self.tokens, keys), np.searchsorted(self.tokens, keys, side="right")
        found = end - first
        known = np.bincount(owners[found > 0], minlength=size)
        ends = np.cumsum(found)
        rows = np.repeat(first - ends + found, found) + np.arange(found.sum())
        absent = self.absent.get(kind, 0.0)
        languages = len(self.languages)
        sums = np.bincount(np.repeat(owners, found) * languages + self.langs[rows], self.gains[rows], size * languages)
        return absent + sums.reshape(size, languages) / np.maximum(known, 1)[:, None], known > 0


class LanguageModel:
    """Log frequencies per language of frequent words and n-grams."""

    def __init__(self, languages: list[str], words: pd.DataFrame, grams: pd.DataFrame):
        self.languages = sorted(languages)
        self.words, self.grams = _Shares(words.assign(kind=0), self.languages), _Shares(grams, self.languages)
        self._forget()

    def _forget(self) -> None:
        self.seen: dict[str, int] = {}
        self.scores = np.zeros((1 << 12, len(self.languages)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Each word's log frequencies, or the mean of those of its longest known n-grams. All
        words are looked up together, and so are the n-grams of each length."""
        scores, known = self.words.means(words, np.arange(len(words)), len(words), 0)
        scores[~known] = 0
        for size in range(LONGEST_GRAM, 0, -1):
            left = np.flatnonzero(~known)
            grams = [word_grams(words[i], size) for i in left.tolist()]
            owners = np.repeat(np.arange(len(left)), np.fromiter(map(len, grams), np.int64, len(left)))
            found, some = self.grams.means(list(chain.from_iterable(grams)), owners, len(left), size)
            scores[left[some]], known[left[some]] = found[some], True
        return scores

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the scores of the words stand."""
        if len(self.seen) > _SEEN:
            self._forget()
        if new := sorted(set(words).difference(self.seen)):
            n = len(self.seen)
            if n + len(new) > len(self.scores):
                self.scores = np.concatenate([self.scores[:n], np.zeros((n + 2 * len(new), len(self.languages)))])
            self.scores[n : n + len(new)] = self.word_scores(new)
            self.seen.update(zip(new, range(n, n + len(new))))
        return np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))

    def predict(self, text: str | None) -> tuple[str, float]:
        return next(self.predict_all([text]))

    def predict_all(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text and its probability; of equally likely ones the
        first by name."""
        held, size = [], 0
        for text in texts:
            words = letter_words(text)
            held.append(words)
            size += len(words)
            if size > _TOGETHER:
                yield from self._predicted(held)
                held, size = [], 0
        yield from self._predicted(held)

    def _predicted(self, texts: list[list[str]]) -> Iterator[tuple[str, float]]:
        places = self._places(list(chain.from_iterable(texts))) if self.languages else []
        end = 0
        for words in texts:
            start, end = end, end + len(words)
            if not self.languages or not any(c.isalpha() for word in words for c in word):
                yield UNKNOWN, 0.0
                continue
            total = self.scores[places[start:end]].sum(axis=0)
            yield self.languages[int(total.argmax())], float(1 / np.exp(total - total.max()).sum())


def train_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int | None = MAX_WORDS, max_grams: int | None = MAX_GRAMS
) -> LanguageModel:
    """A model of all rows with a text and a language. Every word is counted; the model
    keeps about the ``max_words`` most frequent words and ``max_grams`` n-grams of each
    language, so that rare languages keep theirs beside large ones. It knows every language
    with a word, and without any rows none. A limit of None keeps all; the model then
    grows with the corpus, and has to fit into memory."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    schema = "lang string, token string, n bigint"
    words = staged(_added_up(rows.mapInPandas(_summed(_count_words), schema)), "words")
    grams = staged(_added_up(words.mapInPandas(_summed(_count_grams), schema)), "grams")
    languages = [row["lang"] for row in words.select("lang").distinct().collect()]
    return LanguageModel(languages, _most_frequent(words, max_words), _most_frequent(grams, max_grams))


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "token").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, limit: int | None) -> pd.DataFrame:
    """The counts in all languages of the tokens that are among the ``limit`` most frequent
    of one, with tokens as hashes. How many tokens have each frequency tells the lowest one
    that still has room; of its tokens a share is picked by hash, so none are sorted."""
    if limit is None:
        return counts.select(F.xxhash64("token").alias("token"), F.length("token").alias("kind"), "lang", "n").toPandas()
    sizes = counts.groupBy("lang", "n").agg(F.count("*").alias("size"))
    above = F.sum("size").over(Window.partitionBy("lang").orderBy(F.desc("n"))) - F.col("size")
    last = sizes.withColumn("above", above).where(F.col("above") < limit).groupBy("lang").agg(F.min(F.struct("n", "size", "above")).alias("last"))
    token = F.xxhash64("token")
    picked = (F.col("n") > F.col("last.n")) | (
        (F.col("n") == F.col("last.n")) & (F.pmod(token, F.col("last.size")) < limit - F.col("last.above"))
    )
    per_token = (
        counts.join(F.broadcast(last), "lang")
        .groupBy("token")
        .agg(F.bool_or(picked).alias("kept"), F.collect_list(F.struct("lang", "n")).alias("by"))
        .where("kept")
    )
    return per_token.select(token.alias("token"), F.length("token").alias("kind"), F.explode("by").alias("b")).select("token", "kind", "b.*").toPandas()


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """A struct of the likeliest language ``lang`` and its probability ``score``, from the
    whole text. Texts that are null or have no letter get ``und`` and 0."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict_all(texts), columns=["lang", "score"])

    return predict.asNondeterministic()(text)
