"""The trie of conversations: which of them begin alike, and what sharing that text saves.

Sums over subtrees come from an Euler tour. It enters and leaves every node once, so the
arcs from a node's entry to its exit are those of its subtree. The tour is a linked list;
ranking it gives each arc the sum of all weights from there to the end, and a subtree's
sum is the difference between two arcs. The list is ranked without walking it: tasks first
shorten the stretches whose arcs they hold, then the few links between stretches are ranked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.catalog import staged

#: Links that one task ranks by itself. Longer lists are ranked by doubling.
MAX_LINKS = 1 << 18
#: Arcs that a task shortens at once.
_CHUNK = 1 << 20
#: Groups into which the children of one node are split, and conversations whose ids are
#: joined before a node's list is read.
_GROUPS, _SPAN = 1_024, 4_096


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    Nodes are named by ``conv_id``, the smallest conversation that begins so, and ``depth``,
    the number of turns. ``parent_conv_id`` names the node one turn up (null for the
    root). ``n_convs`` conversations begin so, ``n_children`` nodes follow, ``n_leaves`` of the
    subtree have none, and ``saved_tokens`` is what storing each text of the subtree once
    saves, in characters. ``ends_sha256`` is the SHA-256 of the ids, in numerical order
    and joined by commas, of the conversations that end here.

    Turns are ordered by ``turn``, null first, then by role and text; rows repeated whole are
    turns of their own. Null roles and texts count as empty. Rows without a ``conv_id`` are left
    out. ``conversations (conv_id)`` adds conversations that have no turns. Without any
    conversation there is no node.
    """
    nodes, ends = _nodes(turns, conversations)
    nodes = staged(nodes, "trie-nodes")
    tops = staged(_tops(nodes), "trie-tops")
    children = tops.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("branches"), F.min(F.struct("group", "conv_id")).alias("first")
    )
    tree = nodes.join(children, ["conv_id", "depth"], "left").join(
        tops.select("conv_id", F.col("depth").alias("top"), "parent", "next_conv"), "conv_id"
    )
    tree = staged(tree.repartitionByRange("parent", "top", "conv_id").sortWithinPartitions("parent", "top", "conv_id", "depth"), "trie")
    sums = _subtree_sums(tree)
    n_children = F.coalesce("branches", F.lit(0)) + F.when(F.col("depth") < F.col("length"), 1).otherwise(0)
    nothing = hashlib.sha256(b"").hexdigest()
    return (
        tree.join(sums, ["conv_id", "depth"])
        .join(_digests(ends), ["depth", "key_a", "key_b"], "left")
        .select(
            "conv_id",
            F.col("depth").cast("bigint").alias("depth"),
            F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"),
            "n_convs",
            n_children.cast("bigint").alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
        )
    )


def _nodes(turns: DataFrame, conversations: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The nodes, and the conversations with the nodes where they end. A node's key is 128
    bits of hashes of its turns and their places, joined by exclusive or, so that running
    windows find the keys of all beginnings."""
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    known = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", text("role").alias("role"), text("text").alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = known.withColumn("depth", F.row_number().over(in_order))
    half = lambda seed: F.xxhash64(F.lit(seed), "role", "text", "depth")
    placed = placed.select("conv_id", "depth", half(1).alias("a"), half(2).alias("b"), F.length("text").cast("bigint").alias("size"))
    ids = known.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id")))
    zero = F.lit(0).cast("bigint")
    roots = ids.distinct().select("conv_id", F.lit(0).alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("size"))
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    whole = Window.partitionBy("conv_id")
    members = placed.union(roots).select(
        "conv_id", "depth", "size", "a", "b",
        F.bit_xor("a").over(so_far).alias("key_a"),
        F.bit_xor("b").over(so_far).alias("key_b"),
        F.max("depth").over(whole).alias("length"),
    )
    members = staged(members, "trie-members")
    nodes = members.groupBy("depth", "key_a", "key_b").agg(
        F.min(F.struct("conv_id", "length", "size", "a", "b")).alias("m"), F.count("*").alias("n_convs")
    )
    up = lambda half: F.col(f"key_{half}").bitwiseXOR(F.col(f"m.{half}")).alias(f"up_{half}")
    nodes = nodes.select("m.conv_id", "depth", "m.length", "m.size", "n_convs", "key_a", "key_b", up("a"), up("b"))
    return nodes, members.where("depth = length").select("depth", "key_a", "key_b", "conv_id")


def _tops(nodes: DataFrame) -> DataFrame:
    """The nodes of one name form a path down to where that conversation ends. For the top of
    each: the ``parent`` it branches off from and ``next_conv``, the branch after it.

    Branches are ordered by ``group`` and name. Within a group windows find the next one; the
    last of a group is followed by the first of the next group, of which there are few."""
    tops = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "up_a", "up_b")).alias("t")).select(
        "conv_id", "t.depth", (F.col("t.depth") - 1).alias("up"), "t.up_a", "t.up_b"
    )
    above = nodes.select(F.col("depth").alias("up"), F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"), F.col("conv_id").alias("parent"))
    branches = tops.join(above, ["up", "up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent", F.pmod(F.xxhash64("conv_id"), F.lit(_GROUPS)).alias("group")
    )
    branches = staged(branches, "trie-branches")
    siblings = ["parent", "depth"]
    firsts = branches.groupBy(*siblings, "group").agg(F.min("conv_id").alias("first"))
    following = firsts.select(*siblings, "group", F.lead("first").over(Window.partitionBy(*siblings).orderBy("group")).alias("after"))
    within = F.lead("conv_id").over(Window.partitionBy(*siblings, "group").orderBy("conv_id"))
    same = F.col("f.parent").eqNullSafe(F.col("b.parent")) & (F.col("f.depth") == F.col("b.depth")) & (F.col("f.group") == F.col("b.group"))
    return (
        branches.withColumn("within", within).alias("b").join(following.alias("f"), same)
        .select("b.conv_id", "b.depth", "b.parent", "b.group", F.coalesce("within", "after").alias("next_conv"))
    )


def _subtree_sums(tree: DataFrame) -> DataFrame:
    """``(conv_id, depth, n_leaves, saved_tokens)`` of each node, from the ranked tour.

    An arc is named by a conversation and a place: twice the depth to enter a node, and one
    more to leave it. The tour visits the branches of a node before the rest of its path."""
    enter, leave = lambda conv, depth: F.struct(conv.alias("conv"), (depth * 2).alias("place")), lambda conv, depth: F.struct(conv.alias("conv"), (depth * 2 + 1).alias("place"))
    conv, depth = F.col("conv_id"), F.col("depth")
    goes_on = depth < F.col("length")
    down = F.when(F.col("first").isNotNull(), enter(F.col("first.conv_id"), depth + 1)).when(goes_on, enter(conv, depth + 1)).otherwise(leave(conv, depth))
    # Back from the top of a path: to the next branch, or on along the parent's own path.
    back = (
        F.when(depth > F.col("top"), leave(conv, depth - 1))
        .when(F.col("next_conv").isNotNull(), enter(F.col("next_conv"), depth))
        .when(F.col("parent_length") >= depth, enter(F.col("parent"), depth))
        .when(F.col("parent").isNotNull(), leave(F.col("parent"), depth - 1))
    )
    lengths = tree.where("depth = length").select(F.col("conv_id").alias("parent"), F.col("length").alias("parent_length"))
    last = tree.where("depth = top AND next_conv IS NULL AND parent IS NOT NULL").select("conv_id", "parent").join(lengths, "parent")
    rows = tree.join(last.select("conv_id", "parent_length"), "conv_id", "left")
    leaf = F.when(F.col("first").isNull() & ~goes_on, 1).otherwise(0).cast("bigint")
    saved = (F.col("n_convs") - 1) * F.col("size")
    none = F.lit(0).cast("bigint")
    arcs = rows.select(
        F.explode(F.array(
            F.struct(enter(conv, depth).alias("at"), down.alias("next"), leaf.alias("leaves"), saved.alias("saved")),
            F.struct(leave(conv, depth).alias("at"), back.alias("next"), none.alias("leaves"), none.alias("saved")),
        )).alias("arc")
    ).select("arc.at.conv", "arc.at.place", F.col("arc.next.conv").alias("next_conv"), F.col("arc.next.place").alias("next_place"), "arc.leaves", "arc.saved")
    ranked = rank_list(arcs)
    sign = F.when(F.col("place") % 2 == 0, 1).otherwise(-1)
    return ranked.groupBy(F.col("conv").alias("conv_id"), F.floor(F.col("place") / 2).cast("int").alias("depth")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens")
    )


_LINK = "conv bigint, place bigint, next_conv bigint, next_place bigint, leaves bigint, saved bigint"


def rank_list(links: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """``(conv, place, leaves, saved)``: the sums of both weights from each element of a linked
    list to its end. An element names the next one, or null at the end.

    Tasks shorten the stretches within their rows, in any grouping; the order of ``links``
    decides only how much. What remains is one link per stretch. Up to ``max_links`` of them are
    ranked by one task and sent to all; more are ranked by doubling: each round joins every link
    with the one that it leads to."""
    stretches = staged(links.select(*[F.col(part.split()[0]).cast("bigint") for part in _LINK.split(", ")]).mapInPandas(_shortened, f"{_LINK}, heads boolean"), "stretches")
    heads = stretches.where("heads").drop("heads")
    if heads.count() <= max_links:
        ranked = F.broadcast(heads.coalesce(1).mapInPandas(_shortened_whole, f"{_LINK}, heads boolean").drop("heads"))
    else:
        ranked = heads
        while ranked.where("next_conv IS NOT NULL").limit(1).count():
            to = ranked.select(*[F.col(c).alias(f"{c}_") for c in ranked.columns])
            met = ranked.join(to, (F.col("next_conv") == F.col("conv_")) & (F.col("next_place") == F.col("place_")), "left")
            ranked = staged(met.select(
                "conv", "place", F.col("next_conv_").alias("next_conv"), F.col("next_place_").alias("next_place"),
                *[(F.col(w) + F.coalesce(f"{w}_", F.lit(0))).alias(w) for w in ("leaves", "saved")],
            ), "links")
    rest = ranked.select(F.col("conv").alias("next_conv"), F.col("place").alias("next_place"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    more = lambda weight: (F.col(weight) + F.coalesce(f"more_{weight}", F.lit(0))).alias(weight)
    return stretches.join(rest, ["next_conv", "next_place"], "left").select("conv", "place", more("leaves"), more("saved"))


def _shortened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of bounded groups of rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= _CHUNK:
            yield _stretches(pd.concat(held, ignore_index=True))
            held, size = [], 0
    if size:
        yield _stretches(pd.concat(held, ignore_index=True))


def _shortened_whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of all rows together."""
    held = list(batches)
    if held:
        yield _stretches(pd.concat(held, ignore_index=True))


def _stretches(links: pd.DataFrame) -> pd.DataFrame:
    """Each link led on to the first element outside ``links``, with the weights up to there.
    ``heads`` marks links to which no other of them leads."""
    rows = pd.MultiIndex.from_frame(links[["conv", "place"]])
    ends = links["next_conv"].isna()
    to = rows.get_indexer(pd.MultiIndex.from_frame(links[["next_conv", "next_place"]].fillna(-1).astype(np.int64)))
    to[ends] = -1
    heads = np.ones(len(links), bool)
    heads[to[to >= 0]] = False
    weights, last = links[["leaves", "saved"]].to_numpy(np.int64), np.arange(len(links))
    while len(going := np.flatnonzero(to >= 0)):
        step = to[going]
        weights[going] += weights[step]
        last[going], to[going] = last[step], to[step]
    out = links[["conv", "place"]].copy()
    out["next_conv"], out["next_place"] = links["next_conv"].array[last], links["next_place"].array[last]
    out["leaves"], out["saved"], out["heads"] = weights[:, 0], weights[:, 1], heads
    return out


def _digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the conversations that end at each node. Ids are joined in short spans,
    and the spans of a node are read one after the other, so no list is ever held."""
    key = ["depth", "key_a", "key_b"]
    spans = ends.groupBy(*key, F.floor(F.col("conv_id") / _SPAN).alias("span")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            found = []
            for *at, ids in batch[[*key, "ids"]].itertuples(index=False):
                if at == node:
                    digest.update(b",")
                else:
                    if node:
                        found.append((*node, digest.hexdigest()))
                    node, digest = at, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(found, columns=[*key, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*key, "ends_sha256"])

    ordered = spans.repartition(*key).sortWithinPartitions(*key, "span")
    return ordered.mapInPandas(digests, "depth int, key_a bigint, key_b bigint, ends_sha256 string")
