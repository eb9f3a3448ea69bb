"""Joins documents whose sets of word 5-grams are similar, by MinHash banding.

Equal sets are merged first, so copies cost one row each. Every distinct set gets a
signature of band hashes; sets that share a band are candidates, and candidates are
verified on their full n-gram sets. No pair is ever written out: verification runs in
blocks of bounded size that return, for each set, how many documents it is linked
with and which sets it belongs with.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.catalog import staged
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.screens import id_screen
from ledgerlake.llm.words import RunHashes, mixed, plain_words, word_hashes

#: Hash functions of a signature at most; more of them make fewer false candidates.
MAX_HASHES = 512
#: A verification block holds about this many sets, or n-grams, at most.
BLOCK_SETS, BLOCK_GRAMS = 512, 2_000_000


def choose_bands(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """``(bands, rows)``: the most rows per band, hence the fewest false candidates,
    with which a pair at exactly ``threshold`` shares a band with probability
    ``recall``, using ``max_hashes`` hash functions at most."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))) if threshold < 1 else 1
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"no signature of {max_hashes} hashes reaches a recall of {recall}")
    return best


def gram_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams. A text of fewer words, but
    not none, has one: all its words."""
    words = plain_words(text)
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(RunHashes(word_hashes(words)).windows(min(size, len(words))))


def _sketcher(size: int, bands: int, rows: int):
    draw = np.random.default_rng(20)
    factors = draw.integers(0, 1 << 32, (bands * rows, 1), np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 1 << 32, (bands * rows, 1), np.uint32)
    numbers = np.arange(bands, dtype=np.uint64)

    def signature(grams: np.ndarray) -> np.ndarray:
        short = (grams >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(short), 2048):
            np.minimum(lowest, ((short[at : at + 2048] ^ shifts) * factors).min(axis=1), out=lowest)
        folded = numbers
        for column in lowest.reshape(bands, rows).T:
            folded = mixed(folded * np.uint64(0x9E3779B97F4A7C15) + column)
        return folded.view(np.int64)

    @F.pandas_udf("key binary, grams int, bands array<bigint>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            grams = gram_set(text, size)
            out.append((xxhash.xxh3_128_digest(grams.tobytes()), len(grams), signature(grams)) if len(grams) else (None, 0, None))
        return pd.DataFrame(out, columns=["key", "grams", "bands"])

    return sketch.asNondeterministic()


def _verifier(threshold: float):
    def verify(block: pd.DataFrame) -> pd.DataFrame:
        """Links between the sets of two blocks of a candidate cluster, or within one."""
        block = block.drop_duplicates("node").reset_index(drop=True)
        nodes, left = block["node"].to_numpy(), (block["block"] == block["low"]).to_numpy()
        shared = _intersections(block["set"].tolist())
        sizes = block["grams"].to_numpy(np.float64)
        linked = shared * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-6
        np.fill_diagonal(linked, False)
        if block["low"].iloc[0] != block["high"].iloc[0]:
            linked &= left[:, None] != left[None, :]
        label = np.arange(len(nodes))
        while True:
            lower = np.minimum(label, np.where(linked, label[None, :], len(nodes)).min(axis=1))
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        links = linked @ block["copies"].to_numpy(np.float64)
        out = pd.DataFrame({"node": nodes, "root": nodes[label], "links": links.astype(np.int64)})
        return out[out["links"] > 0]

    return verify


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all intersections of a block's sets, as a matrix."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    rows, ids = rows[common[ids]], (np.cumsum(common) - 1)[ids[common[ids]]]
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    total, step = np.zeros((len(sets), len(sets)), np.float32), 4096
    for at in range(0, int(common.sum()), step):
        lo, hi = np.searchsorted(ids, (at, at + step))
        present = np.zeros((len(sets), min(step, int(common.sum()) - at)), np.float32)
        present[rows[lo:hi], ids[lo:hi] - at] = 1
        total += present @ present.T
    return total


def join_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    recall: float = 0.999,
    gram_words: int = 5,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """One row ``(id_col, class_id, n_links)`` per row of ``docs``.

    ``n_links`` counts the other rows whose n-gram sets have a Jaccard similarity of
    at least ``threshold`` with this row's, equal ones included. Rows joined directly
    or through others form a class, named by its smallest id. Words are runs of
    non-space characters; fewer than ``gram_words`` of them count as one n-gram.
    A null, empty or blank text is linked with nothing and is its own class. Repeated
    rows are links of each other. A row without an id takes part; its class id is
    null if no row of its class has an id. Other columns of ``docs`` are ignored.
    """
    bands, rows = choose_bands(threshold, recall)
    texts_by_id = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    sketched = staged(
        texts_by_id.select("doc", _sketcher(gram_words, bands, rows)("text").alias("s")).select("doc", "s.*"), "sketches"
    )
    sets = staged(
        sketched.where("key is not null")
        .groupBy("key")
        .agg(F.min("doc").alias("doc"), F.count("*").alias("copies"), F.first("grams").alias("grams"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()),
        "sets",
    )
    clusters = connected_components(_candidates(sets))
    verified = staged(_verified(texts_by_id, sets, clusters, threshold, gram_words, block_sets), "links")
    classes = connected_components(verified.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    members = sets.select("key", "doc", "copies", "node").join(classes, "node", "left").join(links, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    names = members.groupBy("component").agg(F.min("doc").alias("class_id"))
    decided = members.join(names, "component").select(
        "key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return sketched.select("doc", "key").join(decided, "key", "left").select(
        F.col("doc").alias(id_col),
        F.when(F.col("key").isNull(), F.col("doc")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
    )


def _candidates(sets: DataFrame) -> DataFrame:
    """Edges from every set to the first set of each band that it shares: they connect
    whatever shares a band, with one row per set and band."""
    banded = sets.select("node", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    return banded.join(first, "band").where("node <> b").select(F.col("node").alias("a"), "b")


def _verified(docs, sets, clusters, threshold, gram_words, block_sets) -> DataFrame:
    """``(node, root, links)``: partial link counts from each pair of blocks."""
    members = sets.select("node", "key", "doc", "copies", "grams").join(clusters, "node")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / block_sets, F.sum("grams") / BLOCK_GRAMS)).cast("int").alias("n_blocks")
    )
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))

    @F.pandas_udf("key binary, grams array<bigint>")
    def grams_of(texts: pd.Series) -> pd.DataFrame:
        found = [gram_set(text, gram_words) for text in texts]
        return pd.DataFrame({"key": [xxhash.xxh3_128_digest(g.tobytes()) for g in found], "grams": [g.view(np.int64) for g in found]})

    members = staged(members, "members")
    read = docs.where(id_screen(members, "doc")).join(members, docs["doc"].eqNullSafe(members["doc"])).select(
        "component", "node", "copies", "grams", "block", "n_blocks", "key", grams_of.asNondeterministic()("text").alias("own")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    paired = (
        read.where("key = own.key")
        .select("component", "node", "copies", "grams", "block", F.col("own.grams").alias("set"), other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other")
    )
    return paired.groupBy("component", "low", "high").applyInPandas(_verifier(threshold), "node bigint, root bigint, links bigint")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each class of similar ones, that with the smallest
    id. Of rows that repeat an id one stays; rows without an id all stay."""
    joined = staged(join_near_duplicates(docs, id_col, **options), "classes")
    dropped = staged(joined.where(F.col(id_col) != F.col("class_id")).select(id_col).distinct(), "dropped")
    maybe = id_screen(dropped, id_col)
    kept = docs.where(~maybe).union(docs.where(maybe).join(dropped, id_col, "left_anti"))
    ids = joined.agg(F.count(id_col), F.count_distinct(id_col)).first()
    if ids[0] == ids[1]:
        return kept
    return kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).union(kept.where(F.col(id_col).isNull()))
