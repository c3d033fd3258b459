"""The trie equals a plain one that lists every beginning. All conversations are made up for the test."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tablescope.llm.prefix_trie import ZFastTrie, beginnings, conversation_trie, two_fattest

SCHEMA = "conv_id long, turn long, role string, text string, path string"
FIGURES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    members = defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    rows = set()
    for node, keys in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(k) for k in sorted(keys) if len(conversations[k]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(keys), len(node), parent, len(keys), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return rows


def as_frame(spark, conversations):
    rows = [(key, k, role, text, "clashing name") for key, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame([(key,) for key in conversations], "conv_id long")


def found_rows(frame):
    rows = [tuple(r[c] for c in FIGURES) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_two_fattest_numbers():
    for high in range(1, 70):
        for low in range(high):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_search_finds_where_a_conversation_leaves():
    draw = random.Random(2)
    trie, kept = ZFastTrie(), []
    turn = lambda: bytes([draw.randrange(2)]) * 20
    for _ in range(600):
        start = draw.choice(kept)[: 20 * draw.randrange(12)] if kept else b""
        path = start + b"".join(turn() for _ in range(draw.randrange(9)))
        ids = beginnings(path)
        passed = [n for n in trie.nodes() if n.begins(ids)]
        assert trie.locate(ids) is max(passed, key=lambda n: n.depth)
        assert trie.insert(trie.locate(ids), ids, path).depth * 20 == len(path)
        kept.append(path)


@pytest.mark.parametrize("seed, longest, words", [(1, 6, 2), (2, 40, 1), (3, 3, 30)])
def test_trie_equals_a_plain_one(spark, seed, longest, words):
    draw = random.Random(seed)
    conversations = {}
    for key in range(150):
        start = draw.choice(list(conversations.values()))[: draw.randrange(longest + 1)] if conversations and draw.random() < 0.7 else []
        more = [(draw.choice(["user", "assistant"]), "é" * draw.randrange(words + 1)) for _ in range(draw.randrange(longest))]
        conversations[draw.randrange(10**6) * 200 + key] = (start + more)[:longest]
    frame, everyone = as_frame(spark, conversations)
    want = plain_trie(conversations)
    assert found_rows(conversation_trie(frame, everyone)) == want
    assert found_rows(conversation_trie(frame, everyone, turns_per_trie=20)) == want


def test_many_copies_and_a_common_beginning(spark):
    hot = [("user", "hello"), ("assistant", "hi there")]
    conversations = {k: hot for k in range(2000)} | {k: [hot[0], ("user", str(k))] for k in range(2000, 2100)} | {5000: [], 5001: [("userhel", "lo")]}
    frame, everyone = as_frame(spark, conversations)
    rows = {(r.conv_id, r.depth): r for r in conversation_trie(frame, everyone).collect()}
    assert len(rows) == 104
    assert rows[0, 0].n_convs == 2102 and rows[0, 0].n_children == 2 and rows[0, 0].n_leaves == 102
    assert rows[0, 1].n_convs == 2100 and rows[0, 1].n_children == 101 and rows[0, 1].saved_tokens == 2099 * 5 + 1999 * 8
    assert rows[0, 2].ends_sha256 == sha256(",".join(map(str, range(2000))).encode()).hexdigest()


def test_odd_rows(spark):
    rows = [
        (1, None, None, None, ""), (1, 2, "user", "b", ""), (1, 2, "user", "b", ""), (None, 1, "user", "lost", ""),
        (2, 5, "", "", ""), (2, 7, "user", "b", ""), (2, 7, "user", "b", ""), (-3, 0, "user", "x" * 100_000, ""),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    want = plain_trie({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")], -3: [("user", "x" * 100_000)]})
    assert found_rows(conversation_trie(frame)) == want
    assert conversation_trie(frame.limit(0)).count() == 0
