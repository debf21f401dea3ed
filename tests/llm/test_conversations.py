"""The conversation trie against a brute-force one; all chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from starloom.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, n long, parent_conv_id string"


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    rng = np.random.default_rng(11)
    out = {}
    for conv in range(0, 240):
        out[conv] = [(("user", "assistant")[i % 2], f"é{rng.integers(0, 2 + i % 3)}") for i in range(rng.integers(1, 7))]
    common = [("user", "the same start")] * 12
    for conv in range(300, 340):
        out[conv] = common + out[conv - 300]
    for conv in range(5000, 7100, 3):
        out[conv] = common
    out[9000] = [("user", "a long talk")] * 500
    out[9001] = out[9000][:400] + [("assistant", "")]
    out[9002] = []
    return out


def expected(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, m in members.items())


def found(trie):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in trie.collect())


@pytest.mark.parametrize("container_turns", [10, 20_000])
def test_trie_equals_brute_force_whatever_the_container_size(spark, container_turns):
    conversations = made_up_conversations()
    rows = [(conv, turn, role, text, 1, "clash") for conv, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(conversation_trie(turns, members, container_turns)) == expected(conversations)


def test_odd_turns(spark):
    rows = [(1, 2, "user", None, 0, ""), (1, None, None, "first", 0, ""), (1, 2, "user", None, 0, ""), (None, 1, "user", "x", 0, ""),
            (2, 7, "", "first", 0, ""), (2, 9, "user", "", 0, ""), (-3, 1, "user", "alone", 0, "")]
    result = found(conversation_trie(spark.createDataFrame(rows, SCHEMA)))
    assert result == expected({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first"), ("user", "")],
                               -3: [("user", "alone")]})


def test_no_conversation_and_only_turnless_ones(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).collect() == []
    (root,) = found(conversation_trie(none, spark.createDataFrame([(10,), (9,), (None,)], "conv_id long")))
    assert root == (9, 0, -1, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())
