"""The tree of shared beginnings against a plain one; all chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from comanda.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, position int, role string, text string, shard string, node string"


def plain(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    nodes = {}
    for path in sorted(members, key=len, reverse=True):
        convs, below = members[path], [nodes[c] for c in children[path]]
        saved = (len(convs) - 1) * len(path[-1][1]) if path else 0
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(path))))
        nodes[path] = (
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(below),
            sum(n[5] for n in below) or 1, saved + sum(n[6] for n in below), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(nodes.values(), key=str)


def few_turns(rng):
    return {3 * i - 20: [(rng.choice("ab"), rng.choice(["x", "yy", "日本", ""])) for _ in range(rng.randint(0, 5))] for i in range(80)}


def one_very_long(rng):
    shared = [("user", "again")] * 200
    return few_turns(rng) | {500: shared, 501: [*shared, ("user", "end")], 502: shared[:70]}


def many_copies(rng):
    return few_turns(rng) | {1000 + i: [("user", "same"), ("assistant", "answer")] for i in range(100)}


def one_without_turns(rng):
    return {5: []}


@pytest.mark.parametrize("made", [few_turns, one_very_long, many_copies, one_without_turns])
def test_nodes_equal_those_of_a_plain_tree(spark, made):
    conversations = made(random.Random(6))
    rows = [(c, 2 * i, r, t or None, "own", "own") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "belongs nowhere", "", "")], TURNS)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 5] if c in conversations or c is None], "conv_id long")
    assert sorted((tuple(r) for r in prefix_trie(turns, ids).collect()), key=str) == plain(conversations)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
