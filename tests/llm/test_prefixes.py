"""The prefix trie against a plain walk over all prefixes."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from rollcall.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, shard string, n_convs string"


def plain_trie(conversations):
    """Rows of the trie from ``{conv_id: [(role, text), ...]}``."""
    members, nodes = defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * (len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0)
        below = [nodes[child] for child in children[path]]
        ends = ",".join(map(str, sorted(c for c in members[path] if len(conversations[c]) == len(path))))
        parent = min(members[path[:-1]]) if path else None
        nodes[path] = (min(members[path]), len(path), parent, len(members[path]), len(below), sum(b[5] for b in below) or 1, own + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(nodes.values(), key=str)


def found(nodes):
    assert nodes.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted(map(tuple, nodes.collect()), key=str)


@pytest.mark.parametrize("shard_turns", [400, 500_000])
def test_trie_matches_a_plain_walk(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefixes, "SHARD_TURNS", shard_turns)
    rng = random.Random(3)
    # made-up turns: many shared beginnings, equal conversations, and two that part after 40 turns
    conversations = {i: [(rng.choice(["user", "bot"]), "hi " * rng.randrange(3)) for _ in range(rng.randrange(6))] for i in range(-20, 300)}
    conversations |= {i: [("user", "a b"), ("bot", "c")] for i in range(1000, 14_000, 7)}
    long = [("user", f"turn {i}") for i in range(40)]
    conversations |= {500: long, 501: [*long, ("bot", "x")], 502: [*long[:39], ("bot", "y")]}
    rows = [(c, i, role, text, "clash", None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    assert found(prefixes.prefix_trie(spark.createDataFrame(rows, TURNS), ids)) == plain_trie(conversations)


def test_missing_values_ties_and_repeated_rows(spark):
    rows = [(1, None, "user", "first", "", ""), (1, 1, None, None, "", ""), (1, 1, None, None, "", ""), (2, 5, "user", "first", "", ""), (2, 7, "", "", "", ""), (None, 1, "user", "x", "", ""), (3, 2, "b", "x", "", ""), (3, 2, "a", "y " * 50_000, "", "")]
    want = {1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")], 3: [("a", "y " * 50_000), ("b", "x")]}
    assert found(prefixes.prefix_trie(spark.createDataFrame(rows, TURNS))) == plain_trie(want)


def test_no_conversations(spark):
    assert found(prefixes.prefix_trie(spark.createDataFrame([], TURNS))) == []
