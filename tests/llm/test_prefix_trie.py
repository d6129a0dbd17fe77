"""The prefix trie against a plain dictionary of beginnings.  All turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from paymart.llm.prefix_trie import build_prefix_trie, build_shard

SCHEMA = "conv_id long, turn int, role string, text string, n_convs string, depth string"


def _beginnings(conversations: dict) -> dict:
    """Figures of each node by (smallest conversation, depth)."""
    members, children = defaultdict(list), defaultdict(list)
    for i in sorted(conversations):
        for d in range(len(conversations[i]) + 1):
            members[tuple(conversations[i][:d])].append(i)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(i) for i in members[node] if len(conversations[i]) == len(node))
        above = members[node[:-1]][0] if node else None
        out[members[node][0], len(node)] = above, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()
    return out


def _check(spark, conversations: dict, **options):
    rows = [(i, d, role, text, "x", None) for i, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    named = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    trie = build_prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), named, **options)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in trie.collect()} == _beginnings(conversations)


def test_nodes_as_by_dictionary(spark):
    rng = random.Random(2)
    turn = lambda d: (("user", "assistant")[d % 2], rng.choice(["", "yes", "no  thanks", "tell me\nmore é", "x " * 50]))
    conversations = {i: [turn(d) for d in range(rng.randrange(7))] for i in rng.sample(range(-50, 5000), 400)}
    # A common beginning, a very common conversation, and a very long one.
    conversations |= {10_000 + i: [("user", "hello"), ("assistant", f"answer {i}")] for i in range(300)}
    conversations |= {20_000 + i: [("user", "hello"), ("assistant", "bye")] for i in range(300)}
    conversations[30_000] = [("user", str(d % 3)) for d in range(3000)]
    _check(spark, conversations)
    _check(spark, conversations, shard_turns=100)


def test_order_nulls_and_empty_tables(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 5, "user", "b"), (None, 0, "user", "a"), (3, 1, "", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(r.conv_id, r.depth): r.n_convs for r in build_prefix_trie(turns).collect()}
    assert found == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (3, 1): 1}
    assert build_prefix_trie(turns.limit(0)).isEmpty()


def test_one_digest_for_two_beginnings_is_an_error(monkeypatch):
    monkeypatch.setattr("paymart.llm.prefix_trie._prefix_digests", lambda turns, places, first: np.zeros_like(turns))
    turns = np.array([[1, 2], [1, 2]], np.uint64)
    with pytest.raises(ValueError, match="digest"):
        build_shard(np.array([1, 2]), turns, np.array([1, 1]), np.array([True, True]))
