"""Finds benchmark passages in documents with a broadcast set of word-window hashes.

The windows of all benchmark items are hashed into sorted arrays that every task holds;
document windows are looked up there and each hit is verified on its words. One set
covers ``BLOCK_CHARS`` characters of items, which bounds what is broadcast; further
items are scanned in further passes.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.catalog import staged
from ledgerlake.llm.words import RunHashes, folded_words, word_hashes

BLOCK_CHARS = 5_000_000
_SCREEN_BITS = 20


class WindowIndex:
    """The windows of benchmark items, by length; all but short items have one length."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.words, self.names, found = [], [], defaultdict(lambda: defaultdict(list))
        for name, text in items:
            words = folded_words(text)
            if words:
                size, at = min(window, len(words)), len(self.words)
                for i, key in enumerate(RunHashes(word_hashes(words)).windows(size).tolist()):
                    found[size][key].append((at + i, len(self.names)))
                self.words += words
                self.names.append(name)
        self.by_size = {}
        for size, windows in found.items():
            keys = np.array(sorted(windows), np.uint64)
            screen = np.zeros(1 << _SCREEN_BITS, bool)
            screen[keys >> np.uint64(64 - _SCREEN_BITS)] = True
            self.by_size[size] = screen, keys, [windows[k] for k in keys.tolist()]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The spans of ``words`` that are windows of items, and those items' names."""
        spans, items = [], set()
        runs = RunHashes(word_hashes(words))
        for size, (screen, keys, places) in self.by_size.items():
            hashes = runs.windows(size)
            maybe = np.flatnonzero(screen[hashes >> np.uint64(64 - _SCREEN_BITS)])
            rank = np.searchsorted(keys, hashes[maybe]).clip(max=len(keys) - 1)
            for start, k in zip(maybe[keys[rank] == hashes[maybe]].tolist(), rank[keys[rank] == hashes[maybe]].tolist()):
                same = {item for at, item in places[k] if self.words[at : at + size] == words[start : start + size]}
                if same:
                    spans.append((start, start + size))
                    items.update(self.names[i] for i in same if self.names[i] is not None)
        return spans, items


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``(doc, n_words, n_hit, items)``: each row of ``docs`` whole, as a struct, with its
    number of words, how many of them lie in a window of a benchmark item, and the
    sorted ids of the items found.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII characters. A
    window is ``window`` consecutive words of an item, or all words of a shorter item.
    Null texts have no words; items without words match nothing; items without an id
    count as hits but are not named; items that share an id are named once.
    """
    size = benchmark.agg(F.sum(F.length(item_text_col))).first()[0] or 0
    blocks = size // block_chars + 1
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    found = docs.select(F.struct("*").alias("doc"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex([tuple(r) for r in part.collect()], window))
        hits = _scanner(index)(F.col("doc").getField(text_col)).alias("hits")
        found = found.select("doc", "spans", "items", hits).select(
            "doc", F.concat("spans", "hits.spans").alias("spans"), F.array_union("items", "hits.items").alias("items"), "hits.n_words"
        )
        if blocks > 1:
            found = staged(found, "contamination")
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))
    return found.select(
        "doc", "n_words", F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"), F.array_sort("items").alias("items")
    )


def _scanner(index):
    @F.pandas_udf("n_words bigint, spans array<struct<start:int,end:int>>, items array<string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = folded_words(text)
            spans, items = index.value.find(words) if words else ([], ())
            out.append((len(words), [{"start": s, "end": e} for s, e in spans], list(items)))
        return pd.DataFrame(out, columns=["n_words", "spans", "items"])

    return scan.asNondeterministic()


def is_contaminated(share: int = 20):
    """True where hit words are at least one in ``share`` of a document's words."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, share: int = 20, **columns) -> DataFrame:
    """``docs`` without the documents of which benchmark passages cover at least one
    word in ``share``; the rest stay as they are."""
    return find_contamination(docs, benchmark, **columns).where(~is_contaminated(share)).select("doc.*")
