"""The prefix trie against one built from all prefixes in a dictionary."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from shelfwise.llm import prefix_trie
from tests.llm.texts import words

TURNS = "conv_id long, turn long, role string, text string, depth string"


def nodes_of(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(words(node[-1][1])) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
    for node, m in members.items():
        ends = ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        yield min(m), len(node), above, len(m), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()


def made_up_conversations(seed):
    """Invented chat turns that often agree from the start; 200 are the same throughout."""
    r = random.Random(seed)
    talks = {c: [(r.choice(["user", ""]), r.choice(["hello", "how are you", "ß"])) for _ in range(r.randint(0, 5))] for c in r.sample(range(3000), 300)}
    return talks | {c: [("user", "good day"), ("bot", "yes")] for c in range(5000, 5200)}


@pytest.mark.parametrize("shard_turns", [1 << 20, 1, 60])
def test_nodes_equal_all_prefixes(spark, monkeypatch, shard_turns):
    talks = made_up_conversations(shard_turns)
    rows = [(c, i or None, role or None, text, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "x"))
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    original = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")  # so that small shards come about
    try:
        found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in talks], "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", original)
    assert sorted(map(tuple, found), key=str) == sorted(nodes_of(talks), key=str)


def test_closing_places():
    r = random.Random(4)
    opens, depth = [], 0
    while len(opens) < 999 or depth:
        opens.append(depth == 0 or (len(opens) < 999 and r.random() < 0.5))
        depth += 1 if opens[-1] else -1
    stack, expected = [], {}
    for i, o in enumerate(opens):
        if o:
            stack.append(i)
        else:
            expected[stack.pop()] = i
    at = np.array(sorted(expected))
    assert prefix_trie.Parentheses(np.array(opens)).close(at).tolist() == [expected[i] for i in at.tolist()]


def test_repeated_turns_and_no_conversations(spark):
    rows = [(1, 0, "user", "a b", ""), (1, 0, "user", "a b", ""), (2, 0, "user", "a b", "")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in found) == [(0, 2, 2), (1, 2, 2), (2, 1, 0)]
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
