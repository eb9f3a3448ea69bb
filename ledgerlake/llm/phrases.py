"""Finds the set phrases of each language: words that stand together far more often than
their frequencies explain.

All parts of a frequent phrase are frequent themselves. So words are counted first, then
pairs of frequent words, as two places in the sorted list of these words, and then triples of
frequent pairs. Longer phrases begin with a frequent triple: each position of one begins a
window, the longest phrase that can matter there, padded with nulls. A rollup over the
columns of the windows adds up the counts of the shorter phrases in them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.catalog import staged
from ledgerlake.llm.words import mixed, word_hashes

#: Words of the longest phrases.
LONGEST = 5
#: The language of texts without one.
UNKNOWN = "und"
#: Positions that a task reads at once, distinct rows that it holds, distinct words that it
#: numbers, and bytes that it splits.
_CHUNK, _ROWS, _NUMBERED, _SLICE = 1 << 20, 1 << 21, 1 << 20, 1 << 20
#: Screens of frequent pairs and triples have this many blocks of 32,768 bits: 8 MB, whatever
#: the size of the corpus.
_BLOCKS = 2_048
_BREAK = b"."
#: Lower-cases A-Z and turns what ends a piece into one character.
_FOLDED = bytes(b + 32 if 0x41 <= b <= 0x5A else _BREAK[0] if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))


class _Numbers(dict):
    """Numbers words as they appear. Number 0 is the end of a piece."""

    def __init__(self):
        super().__init__({_BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _numbered(text: str, numbers: _Numbers) -> Iterator[np.ndarray]:
    """The numbers of a text's words and ends of pieces, in bounded arrays."""
    raw = text.encode().translate(_FOLDED).replace(b"\t", b" ")
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + _SLICE)
        end = len(raw) if end < 0 else end
        words = raw[start:end].replace(_BREAK, b" . ").split()
        yield np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        start = end
    yield np.zeros(1, np.int32)


_NO_HASHES = np.empty(0, np.uint64), np.empty(0, np.uint64)


class _Chunks:
    """The words of a task's texts as numbers, in bounded chunks, and what was counted in them.

    ``size - 1`` words after a chunk are part of it too, and begin the next one."""

    def __init__(self, batches: Iterator[pa.RecordBatch], size: int):
        self.batches, self.size, self.numbers, self.names = batches, size, _Numbers(), {}
        self.rows: list[np.ndarray] = []
        self.hashes = _NO_HASHES

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Languages and words of each position, and how many positions begin a window."""
        words, langs, held = [], [], 0
        for batch in self.batches:
            for lang, text in zip(*batch.columns):
                code = self.names.setdefault(lang.as_py(), len(self.names))
                for part in _numbered(text.as_py(), self.numbers):
                    words.append(part)
                    langs.append(np.full(len(part), code, np.int32))
                    held += len(part)
                    if held >= _CHUNK:
                        starts = held - self.size + 1
                        all_langs, all_words = np.concatenate(langs), np.concatenate(words)
                        yield all_langs, all_words, starts
                        langs, words, held = [all_langs[starts:].copy()], [all_words[starts:].copy()], self.size - 1
                        if len(self.numbers) > _NUMBERED:
                            words = [self._renumbered(words[0])]
        if held:
            yield np.concatenate(langs), np.concatenate(words), held

    def _renumbered(self, words: np.ndarray) -> np.ndarray:
        known = list(self.numbers)
        self.numbers.clear()
        self.numbers[_BREAK] = 0
        self.hashes = _NO_HASHES
        return np.array([self.numbers[known[word]] for word in words], np.int32)

    def counted(self, langs: np.ndarray, words: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Adds up equal rows of a language and words. Gives distinct rows with their counts when
        many are held, or before words get new numbers."""
        self.rows.append(_distinct([np.array(column, np.int32) for column in (langs, *words, np.ones(len(langs)))]))
        if sum(row.shape[1] for row in self.rows) > _ROWS or len(self.numbers) > _NUMBERED:
            yield from self.rest()

    def rest(self) -> Iterator[np.ndarray]:
        if self.rows:
            rows, self.rows = _distinct(np.concatenate(self.rows, axis=1)), []
            for start in range(0, rows.shape[1], 1 << 16):
                yield rows[:, start : start + (1 << 16)]

    def keys(self, langs: np.ndarray, *words: np.ndarray) -> np.ndarray:
        """A hash for each word, or run of words, of a language."""
        if len(self.hashes[1]) < len(self.numbers) or len(self.hashes[0]) < len(self.names):
            self.hashes = word_hashes([name.encode() for name in self.names]), word_hashes(list(self.numbers))
        return _run_keys(self.hashes[0][langs], *(self.hashes[1][word] for word in words))

    def named(self, rows: np.ndarray) -> pa.RecordBatch:
        """Counted rows with the names of their languages and words, null for no word."""
        used, at = np.unique(rows[1:-1], return_inverse=True)
        every = list(self.numbers)
        words = pa.array([every[word] if word else None for word in used.tolist()], pa.binary()).cast(pa.string())
        columns = [words.take(pa.array(column)) for column in at.reshape(len(rows) - 2, -1)]
        lang = pa.array(list(self.names), pa.string()).take(pa.array(rows[0]))
        return pa.RecordBatch.from_arrays([lang, *columns, pa.array(rows[-1], pa.int64())], ["lang", *_columns(len(columns)), "n"])


def _run_keys(found: np.ndarray, *words: np.ndarray) -> np.ndarray:
    for word in words:
        found = mixed(found * np.uint64(0x9E3779B97F4A7C15) + word)
    return found


def _keys_of(*names: pd.Series) -> pd.Series:
    """The hash that ``_Chunks.keys`` gives to a language and words."""
    return pd.Series(_run_keys(*(word_hashes([name.encode() for name in column]) for column in names)).view(np.int64))


def _distinct(columns: list[np.ndarray]) -> np.ndarray:
    """The distinct rows of all columns but the last, whose values are added up."""
    rows = columns[0].astype(np.int64)
    for column in columns[1:-1]:
        rows = np.unique(rows * (int(column.max(initial=0)) + 1) + column, return_inverse=True)[1]
    _, first, at = np.unique(rows, return_index=True, return_inverse=True)
    sums = np.bincount(at, columns[-1], len(first)).astype(np.int32)
    return np.stack([*(column[first] for column in columns[:-1]), sums])


def _is_in(screen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = (keys % np.uint64(8 * len(screen))).astype(np.int64)
    return (screen[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, w1, n)`` for the words of a task."""
    chunks = _Chunks(batches, 1)
    for langs, words, _ in chunks:
        kept = words != 0
        yield from map(chunks.named, chunks.counted(langs[kept], [words[kept]]))
    yield from map(chunks.named, chunks.rest())


def _count_pairs(frequent: Callable[[], np.ndarray]) -> Callable:
    """``(pair, n)`` for the pairs of frequent words of a task. A pair holds the places of its words
    in ``frequent``, the sorted keys of these words and a last one that is no word's."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _Chunks(batches, 2)
        for langs, words, starts in chunks:
            known, keys = frequent(), chunks.keys(langs, words)
            places = np.searchsorted(known, keys)
            found = (words != 0) & (known[places] == keys)
            both = np.flatnonzero(found[:-1] & found[1:])
            both = both[both < starts]
            pairs, n = np.unique(places[both] << 32 | places[both + 1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], ["pair", "n"])

    return count


def _count_runs(frequent: Callable[[], np.ndarray], size: int = 2) -> Callable:
    """``(key, n)`` for the pairs of frequent words of a task or, with ``size`` 3 and a screen of
    frequent pairs, for the triples made of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _Chunks(batches, size)

        def keyed(rows: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(chunks.keys(*rows[:-1]).view(np.int64)), pa.array(rows[-1], pa.int64())], ["key", "n"])

        for langs, words, starts in chunks:
            padded = np.append(words, np.zeros(size, np.int32))
            whole = padded != 0
            if size == 3:
                whole[:-1] &= whole[1:]
            parts = np.flatnonzero(whole[:-1])
            parts = parts[_is_in(frequent(), chunks.keys(langs[parts], *(padded[parts + k] for k in range(size - 1))))]
            found = np.zeros(len(padded), bool)
            found[parts] = True
            both = np.flatnonzero(found[:starts] & found[1 : starts + 1])
            yield from map(keyed, chunks.counted(langs[both], [padded[both + k] for k in range(size)]))
        yield from map(keyed, chunks.rest())

    return count


def _count_windows(size: int, frequent: Callable[[], tuple[np.ndarray, np.ndarray]]) -> Callable:
    """``(lang, w1, ..., n)`` for the windows of a task that begin with a frequent triple and go on
    as long as triples are frequent. ``frequent`` gives the screens of pairs and triples."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _Chunks(batches, size)
        for langs, words, starts in chunks:
            pairs, triples = frequent()
            padded = np.append(words, np.zeros(size, np.int32))
            at = np.flatnonzero((padded[:-2] != 0) & (padded[1:-1] != 0) & (padded[2:] != 0))
            for screen, run in ((pairs, 2), (triples, 3)):
                at = at[_is_in(screen, chunks.keys(langs[at], *(padded[at + k] for k in range(run))))]
            goes_on = np.zeros(len(padded), bool)
            goes_on[at] = True
            begins = at[at < starts]
            columns, inside = [padded[begins + k] for k in range(3)], np.ones(len(begins), bool)
            for k in range(3, size):
                inside &= goes_on[begins + k - 2]
                columns.append(np.where(inside, padded[begins + k], 0))
            yield from map(chunks.named, chunks.counted(langs[begins], columns))
        yield from map(chunks.named, chunks.rest())

    return count


def _columns(size: int) -> list[str]:
    return [f"w{k}" for k in range(1, size + 1)]


def _screen(found: DataFrame) -> np.ndarray:
    """A bit for each hash in the column ``key``. More than fit only let longer windows through."""
    place = F.pmod(F.col("key"), F.lit(_BLOCKS * 32_768))
    blocks = found.groupBy(F.floor(place / 32_768).alias("block")).agg(F.bitmap_construct_agg(place % 32_768).alias("bits"))
    bits = np.zeros((_BLOCKS, 4_096), np.uint8)
    for block, packed in blocks.collect():
        bits[block] = np.frombuffer(bytes(packed), np.uint8)
    return bits.ravel()


def count_phrases(texts: DataFrame, min_count: int, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Of ``texts (lang, text)``: ``(lang, words, f)`` for every phrase of up to ``longest``
    words that occurs ``min_count`` times or more in its language, and ``(lang, n)``, the
    number of all words of each language. Overlapping occurrences all count."""
    share = texts.sparkSession.sparkContext.broadcast
    key = F.pandas_udf(_keys_of, "bigint")
    often, enough = F.sum("n").alias("n"), F.col("n") >= min_count
    words = staged(texts.mapInArrow(_count_words, "lang string, w1 string, n bigint").groupBy("lang", "w1").agg(often), "words")
    single = staged(words.where(enough).withColumn("key", key("lang", "w1")), "frequent-words")
    keys = np.sort(single.select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64))
    known = share(np.append(keys, np.uint64(2**64 - 1)))

    @F.pandas_udf("bigint")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(known.value, keys.to_numpy(np.int64).view(np.uint64)))

    placed = single.withColumn("place", place("key"))
    first = placed.select(F.col("place").alias("first"), "lang", "w1")
    second = placed.select(F.col("place").alias("second"), F.col("w1").alias("w2"))
    pairs = texts.mapInArrow(_count_pairs(lambda: known.value), "pair bigint, n bigint").groupBy("pair").agg(often).where(enough)
    pairs = pairs.select(F.shiftright("pair", 32).alias("first"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("second"), "n")
    pairs = staged(pairs.join(first, "first").join(second, "second").select("lang", "w1", "w2", "n"), "frequent-pairs")
    found = [single.select("lang", F.array("w1").alias("words"), F.col("n").alias("f")), pairs.select("lang", F.array("w1", "w2"), "n")][:longest]

    if longest > 2:
        twos = share(_screen(pairs.select(key("lang", "w1", "w2").alias("key"))))
        threes = texts.mapInArrow(_count_runs(lambda: twos.value, 3), "key bigint, n bigint").groupBy("key").agg(often)
        screen = share(_screen(threes.where(enough)))
        columns = _columns(longest)
        schema = f"lang string, {', '.join(f'{name} string' for name in columns)}, n bigint"
        windows = texts.mapInArrow(_count_windows(longest, lambda: (twos.value, screen.value)), schema)
        rolled = windows.rollup("lang", *columns).agg(F.grouping_id().alias("rolled"), F.sum("n").alias("f"))
        phrase = F.array_compact(F.array(*columns))
        # The sum over a prefix stands where just the words after it are rolled up.
        whole = (F.size("words") > 2) & (F.col("rolled") == F.pow(F.lit(2), longest - F.size("words")) - 1)
        found.append(rolled.where(F.col("f") >= min_count).select("lang", phrase.alias("words"), "rolled", "f").where(whole).select("lang", "words", "f"))
    return staged(reduce(DataFrame.union, found), "phrases"), staged(words.groupBy("lang").agg(often), "totals")


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def _big(value: str, digits: int) -> Column:
    return F.col(value).cast(f"decimal({digits},0)")


def find_collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 100, longest: int = LONGEST, kept_share: float = 1.0, top: int | None = None
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the phrases of 2 to ``longest`` words that
    occur ``a >= min_count`` times, the most tightly bound of each language first.

    Of the places where a phrase can be cut in two, the one where its parts are bound least
    counts: 1000 times ``a * n / (l * r)``, rounded down, with ``l`` and ``r`` the frequencies
    of the parts and ``n`` the number of words; among equal ones the first. The arithmetic is exact up to
    10^15 words. A phrase is left out if a longer one that contains it occurs at least ``kept_share``
    times as often. ``top`` limits the phrases of each language.

    Words end at spaces and tabs, phrases at ``.,;:!?`` and line ends; A-Z are lower-cased.
    Null languages count as ``und``; null and empty texts have no words. Repeated rows
    count each time. Ranks order by score and ``a``, downwards, then by the phrase's bytes.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text")).where("text <> ''")
    counted, totals = count_phrases(texts, min_count, longest)
    phrases = counted.select("lang", _joined(F.col("words")).alias("phrase"), "words", F.size("words").alias("size"), "f")
    candidates = phrases.where("size > 1")

    # A phrase lies in a longer one as frequent only if it lies in one with one word more.
    part = F.explode(F.array(F.slice("words", F.lit(1), F.col("size") - 1), F.slice("words", F.lit(2), F.col("size") - 1)))
    longer = candidates.where("size > 2").select("lang", part.alias("part"), "f").groupBy("lang", _joined(F.col("part")).alias("phrase")).agg(F.max("f").alias("outer"))
    free = candidates.join(longer, ["lang", "phrase"], "left").where(F.col("outer").isNull() | (F.col("outer") < kept_share * F.col("f")))

    cuts = free.select("lang", "phrase", "words", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        _joined(F.slice("words", F.lit(1), F.col("cut"))).alias("first"),
        _joined(F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut"))).alias("rest"),
    )
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]).join(totals, "lang")
    above, below = _big("a", 17) * F.lit(1000).cast("decimal(4,0)") * _big("n", 15), _big("l", 19) * _big("r", 18)
    scored = cuts.select("*", above.alias("above"), below.alias("below")).withColumn("score", F.expr("above div below"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    found = weakest.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
