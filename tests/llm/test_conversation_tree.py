"""The tree of shared beginnings against a plain dictionary, on chat turns made up for these tests."""

import hashlib
import random

from tablealg.llm import conversation_tree, radix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_tree(conversations):
    """Rows by (conv_id, depth) from {conv_id: [(role, text), ...]}."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = {}
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below) for p in below)
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        rows[min(members), len(path)] = (parent, len(members), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return rows


def rows_of(df):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
            for r in df.collect()}


def test_beginnings_match_a_plain_tree(spark, monkeypatch):
    rng = random.Random(4)
    conversations = {k * 397: [(rng.choice(["user", "bot"]), rng.choice(["hi", "how are you", "", "no  yes"])) for _ in range(rng.randrange(6))]
                     for k in range(120)}
    conversations |= {-5: [("user", "hi")] * 300, 7: [("user", f"unique {k}") for k in range(40)], 8: []}
    rows = [(c, t if t else None, role or None, text or None, 0) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = plain_tree(conversations)
    assert rows_of(conversation_tree.shared_beginnings(turns, ids)) == want
    monkeypatch.setattr(conversation_tree, "TREE_BYTES", 100)
    assert rows_of(conversation_tree.shared_beginnings(turns, ids)) == want


def test_no_conversations_have_no_beginnings(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_tree.shared_beginnings(none).count() == 0


def test_nodes_grow_through_all_layouts():
    tree = radix_tree.RadixTree(2)
    strings = [bytes([a, b]) * n for a in range(0, 256, 3) for b in (0, 255, a) for n in (1, 2)]
    for k, s in enumerate(strings):
        tree.insert(s, k)
    assert tree.top.layout == 256
    found = {}
    for _, _, depth, item, n, least, _, _ in tree.prefixes():
        found[depth, item] = n, least
    for depth in (1, 2):
        for s in set(strings):
            members = [k for k, x in enumerate(strings) if x[:2 * depth] == s[:2] * depth]
            if members:
                assert found[depth, s[:2]] == (len(members), members[0])
