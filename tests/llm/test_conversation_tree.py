"""The tree of beginnings against a plain version that lists every member of every node."""

import hashlib
import random

import numpy as np
import pytest

from riskframe.llm.conversation_tree import keyed_turns, prefix_tree
from riskframe.llm.parentheses import BalancedParentheses

SCHEMA = "conv_id long, turn long, role string, text string, node string, shard int"


def test_subtree_ends():
    rng = random.Random(5)
    steps, depth = [1], 1
    while depth and len(steps) < 30_000:
        steps.append(1 if depth == 1 and len(steps) < 20_000 or rng.random() < .52 else -1)
        depth += steps[-1]
    steps += [-1] * depth
    tree, stack, close = BalancedParentheses(np.array(steps)), [], {}
    for place, step in enumerate(steps):
        if step > 0:
            stack.append(place)
        else:
            close[stack.pop()] = place
    assert tree.find_close(tree.opens).tolist() == [close[place] for place in tree.opens.tolist()]


def plain(conversations):
    """Nodes of ``{id: [(role, text), ...]}``."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaf = lambda p: not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        rows.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own),
                     sum(len(p) == len(path) + 1 for p in below), sum(map(leaf, below)),
                     sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shards", ["1", "7", "40"])
def test_same_as_plain_version(spark, shards):
    # Made-up turns from a tiny stock, so that beginnings, whole conversations and prefixes of others repeat often.
    rng = random.Random(3)
    texts = ["a", "b c", "", "d e f"]
    conversations = {n: [("user", rng.choice(texts[:2 + n % 3])) for _ in range(rng.choice([1, 2, 3, 5]))] for n in range(90)}
    conversations |= {n: [("user", "a"), ("assistant", "b c")] for n in range(90, 140)} | {140: [("user", "b c")] * 30}
    rows = [(n, t, role, text or None, "x", 1) for n, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        found = prefix_tree(keyed_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found), key=str) == plain(conversations)


def test_conversations_without_turns(spark):
    keyed = keyed_turns(spark.createDataFrame([(4, None, None, None, "x", 1), (None, 0, "user", "no id", "x", 1)], SCHEMA))
    empty = spark.createDataFrame([(9, []), (2, None)], "conv_id long, turns array<struct<key: binary, words: int>>")
    assert sorted(map(tuple, prefix_tree(empty).collect()), key=str) == plain({9: [], 2: []})
    assert sorted(map(tuple, prefix_tree(empty.union(keyed)).collect()), key=str) == plain({9: [], 2: [], 4: [("", "")]})
    assert prefix_tree(empty.limit(0)).count() == 0
