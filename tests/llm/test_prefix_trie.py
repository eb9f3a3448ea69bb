"""The trie of conversations against a plain one built with dictionaries."""

import hashlib
import random

import pytest

from ledgerlake.llm import prefix_trie as trie


def plain_trie(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (
            min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children.get(node, [])), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
        for node, found in members.items()
    )


@pytest.fixture(scope="module")
def invented():
    """Made-up conversations with many common beginnings, copies, and some without turns."""
    chance = random.Random(3)
    return {
        chance.randrange(10**6): [(chance.choice(["user", ""]), chance.choice(["hi", "", "ça va?", "no"])) for _ in range(chance.choice([0, 1, 3, 3, 6, 12]))]
        for _ in range(400)
    }


def rows_of(spark, conversations):
    turns = [(conv, k, role or None, text or None) for conv, found in conversations.items() for k, (role, text) in enumerate(found)]
    turns.append((None, 1, "user", "no id"))
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    return spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(3), ids


def test_trie_matches_a_plain_one(spark, invented):
    got = sorted(tuple(row) for row in trie.prefix_trie(*rows_of(spark, invented)).collect())
    assert got == plain_trie(invented)


def test_turn_order_and_repeated_rows(spark):
    turns = [(7, None, "b", "x"), (7, 2, "a", "z"), (7, 1, "a", "y"), (7, 1, "a", "y"), (9, 0, "b", "x")]
    got = sorted(tuple(row) for row in trie.prefix_trie(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect())
    assert got == plain_trie({7: [("b", "x"), ("a", "y"), ("a", "y"), ("a", "z")], 9: [("b", "x")]})


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


@pytest.mark.parametrize("max_links", [0, 1000])
def test_lists_are_ranked_by_doubling_and_at_once(spark, max_links):
    order = list(range(200))
    random.Random(5).shuffle(order)
    links = [(a, 0, b, 0 if b is not None else None, 1, a) for a, b in zip(order, [*order[1:], None])]
    columns = "conv long, place long, next_conv long, next_place long, leaves long, saved long"
    found = {row["conv"]: (row["leaves"], row["saved"]) for row in trie.rank_list(spark.createDataFrame(links, columns).repartition(4), max_links).collect()}
    assert found == {a: (200 - k, sum(order[k:])) for k, a in enumerate(order)}
