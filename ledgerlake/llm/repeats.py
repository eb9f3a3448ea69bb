"""Removes passages that a document repeats from an earlier one, by sorted suffixes.

Two suffixes whose first ``window`` words are equal hang under one internal node of the
corpus' suffix tree that is at least ``window`` words deep. The tree is never built
whole. Suffixes are partitioned by a prefix of variable length: the words up to the end
of the window's anchor, its run of ``ANCHOR_WORDS`` words with the smallest hash. Equal
windows have equal anchors, and neighbouring suffixes mostly share theirs, so a document
is cut into few segments, each holding all suffixes of one anchor.

* An anchor that occurs in one document only has no deep node; its segments end there.
* Segments equal in whole to one of an earlier document are repeats as they stand.
* The first copies of the others are gathered, many anchors to a group of bounded size,
  and the suffixes of each group are sorted in memory to ``window`` words, which tells
  the deep nodes apart without building a tree.
* An anchor with more segments than a group may hold has its prefixes lengthened to the
  whole window. Such a prefix is itself the deep node, and needs only its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.catalog import staged
from ledgerlake.llm.words import RunHashes, plain_words, word_hashes

ANCHOR_WORDS = 16
#: Words of the segments that one in-memory group of subtrees holds, about.
GROUP_WORDS = 1_000_000


def segments(hashes: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """The maximal runs of neighbouring windows with the same anchor, as columns: the
    anchor's hash, a hash of all words they cover, the first window, and how many."""
    runs = RunHashes(hashes)
    grams = runs.windows(anchor)
    owner = np.lib.stride_tricks.sliding_window_view(grams, window - anchor + 1).argmin(axis=1)
    owner += np.arange(len(owner))
    start = np.flatnonzero(np.diff(owner, prepend=-1))
    n = np.diff(start, append=len(owner))
    whole = runs.runs(start, start + n + window - 1)
    return np.stack([grams[owner[start]].view(np.int64), whole.view(np.int64), start, n])


def deep_nodes(words: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix of ``words``, the number of its ancestor at ``depth`` words: two
    suffixes get the same number exactly if their first ``depth`` words are equal. The
    suffixes are sorted by prefixes of doubling length, as for a suffix array."""
    node, reached = np.unique(words, return_inverse=True)[1], 1
    while reached < depth:
        step = min(reached, depth - reached)
        pairs = node[:-step].astype(np.int64) * len(words) + node[step:]
        node, reached = np.unique(pairs, return_inverse=True)[1], reached + step
    return node


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``[start, start + length)``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _subtrees(window: int):
    def repeats(group: pd.DataFrame) -> pd.DataFrame:
        """The windows of a group's segments that an earlier document has too."""
        lengths = group["words"].str.len().to_numpy()
        nodes = deep_nodes(np.concatenate(group["words"].tolist()).astype(np.int64), window)
        n = lengths - window + 1
        node = nodes[_spans(np.cumsum(lengths) - lengths, n)]
        doc, start = np.repeat(group["doc"].to_numpy(), n), _spans(group["start"].to_numpy(), n)
        first = np.full(node.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, node, doc)
        again = doc > first[node]
        doc, start = doc[again], start[again]
        breaks = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(doc, prepend=doc[:1]) != 0))
        return pd.DataFrame({"doc": doc[breaks], "start": start[breaks], "n": np.diff(breaks, append=len(doc))})

    return repeats


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, group_words: int = GROUP_WORDS
) -> DataFrame:
    """``(id_col, n_words, n_removed, kept)`` per row of ``docs``: the text without each
    word that lies in a run of ``window`` words also found in a document with a smaller
    id, joined by single spaces.

    All decisions refer to the texts as given. Words are runs of non-space characters.
    Ids are integers that each name one text; rows repeated whole get equal results. A
    row without an id keeps its text and is no source for others. Null, empty and blank
    texts have no words and an empty ``kept``. Other columns are ignored.
    """
    anchor = min(ANCHOR_WORDS, window)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((5, 0), np.int64)]
            for doc, text in zip(batch["doc"], batch["text"]):
                hashes = word_hashes(plain_words(text))
                if len(hashes) >= window:
                    cuts = segments(hashes, window, anchor)
                    found.append(np.vstack([np.full(cuts.shape[1], doc), cuts]))
            yield pd.DataFrame(np.hstack(found).T, columns=["doc", "anchor", "whole", "start", "n"])

    cuts = staged(
        texts.where("doc is not null").mapInPandas(cut, "doc bigint, anchor bigint, whole bigint, start int, n int"), "segments"
    )
    anchors = (
        cuts.groupBy("anchor")
        .agg(F.min("doc").alias("lo"), F.max("doc").alias("hi"), (F.min("whole") != F.max("whole")).alias("differ"))
        .where("lo < hi")
    )
    shared = cuts.join(anchors.select("anchor", "differ"), "anchor")
    firsts = shared.groupBy("anchor", "whole").agg(F.min("doc").alias("first"))
    shared = staged(shared.join(firsts, ["anchor", "whole"]), "shared-segments")
    copied = shared.where("doc > first").select("doc", "start", "n")
    partial = _compared(texts, shared.where("doc = first and differ"), window, group_words)
    repeated = copied.union(partial).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("windows"))

    @F.pandas_udf("n_words bigint, n_removed bigint, kept string")
    def keep(column: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(column, found):
            words = plain_words(text)
            if spans is None or not len(spans):
                out.append((len(words), 0, b" ".join(words).decode()))
                continue
            edges = np.zeros(len(words) + 1, np.int64)
            at = np.array([(s["start"], s["start"] + s["n"] + window - 1) for s in spans]).clip(max=len(words))
            np.add.at(edges, at[:, 0], 1)
            np.add.at(edges, at[:, 1], -1)
            left = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
            out.append((len(words), len(words) - len(left), b" ".join([words[i] for i in left]).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return texts.join(repeated, "doc", "left").select(
        F.col("doc").alias(id_col), keep.asNondeterministic()("text", "windows").alias("k")
    ).select(id_col, "k.*")


def _compared(texts: DataFrame, cuts: DataFrame, window: int, group_words: int) -> DataFrame:
    """Repeated windows ``(doc, start, n)`` among segments that are nobody's copy."""
    loads = cuts.groupBy("anchor").agg(F.sum(F.col("n") + window - 1).alias("load"))
    total = loads.where(F.col("load") <= group_words).agg(F.sum("load")).first()[0] or 0
    groups = total // group_words + 1
    wanted = (
        cuts.join(loads, "anchor")
        .select("doc", "start", "n", F.when(F.col("load") <= group_words, F.pmod("anchor", F.lit(groups))).alias("group"))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "n", "group")).alias("cuts"))
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each segment's words, or the hashes of its windows if it has no group."""
        for batch in batches:
            rows = []
            for doc, text, cuts in zip(batch["doc"], batch["text"], batch["cuts"]):
                hashes = word_hashes(plain_words(text))
                windows, words = RunHashes(hashes).windows(window).view(np.int64), hashes.view(np.int64)
                for c in cuts:
                    start, end = c["start"], c["start"] + c["n"]
                    held = windows[start:end] if c["group"] is None else words[start : end + window - 1]
                    rows.append((doc, start, c["group"], held))
            out = pd.DataFrame(rows, columns=["doc", "start", "group", "words"])
            yield out.astype({"group": "Int64"})

    pieces = staged(texts.join(wanted, "doc").mapInPandas(read, "doc bigint, start int, group bigint, words array<bigint>"), "suffixes")
    trees = pieces.where("group is not null").groupBy("group").applyInPandas(_subtrees(window), "doc bigint, start int, n int")
    lengthened = pieces.where("group is null").select("doc", "start", F.posexplode("words").alias("offset", "node"))
    firsts = lengthened.groupBy("node").agg(F.min("doc").alias("first"))
    again = lengthened.join(firsts, "node").where("doc > first")
    return trees.union(again.select("doc", (F.col("start") + F.col("offset")).alias("start"), F.lit(1).alias("n")))
