"""The trie of conversations against a dictionary of all their starts."""

import collections
import hashlib
import random

import numpy as np
import pytest

from waymark.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, n_convs int"


def _expected(conversations):
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, savings = collections.Counter(), collections.Counter()
    for path, convs in members.items():
        cost = (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
        for d in range(len(path) + 1):
            savings[path[:d]] += cost
            leaves[path[:d]] += not children[path]
    out = set()
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(convs), len(path), parent, len(convs), children[path], leaves[path], savings[path], digest))
    return out


def _made_up(n=300):
    """Made-up chats: common starts, many equal ones, a very long one, empty turns."""
    rng = random.Random(3)
    chats = {}
    for c in range(n):
        chats[c] = tuple((rng.choice(["user", ""]), rng.choice(["hé", "ab", ""])) for _ in range(rng.randrange(7)))
    for c in range(0, n, 3):
        chats[c] = (("user", "the same"), ("assistant", "chat"))
    chats[7] = chats[0] + tuple(("user", str(i)) for i in range(700))
    chats[8] = chats[7][:500]
    return chats


@pytest.mark.parametrize("shard", [(1 << 17, 8), (20, 3), (300, 3)])
def test_every_start_is_a_node(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard[0])
    monkeypatch.setattr(prefix_trie, "SHARD_PATHS", shard[1])
    chats = _made_up()
    rows = [(c, i, r or None, t or None, 0) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rows = [(c, None if i == 0 else i, r, t, x) for c, i, r, t, x in rows] + [(None, 0, "user", "nobody's", 0)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert {tuple(r) for r in found} == _expected(chats)
    assert len(found) == len(_expected(chats))


def test_no_conversations_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_parentheses_close_where_a_stack_says():
    rng = random.Random(2)
    signs, depth = [], 0
    while len(signs) < 5000 or depth:
        up = depth == 0 or (len(signs) < 5000 and rng.random() < 0.52)
        signs.append(1 if up else -1)
        depth += signs[-1]
    tree = prefix_trie.Parentheses(np.array(signs, dtype=np.int8))
    stack, expected = [], {}
    for at, sign in enumerate(signs):
        if sign > 0:
            stack.append(at)
        else:
            expected[stack.pop()] = at
    assert {at: tree.close(at) for at in expected} == expected
