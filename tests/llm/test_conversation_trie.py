import hashlib
import random
import re

import numpy as np
import pytest

from sluice.llm.conversation_trie import NodeSlots, conversation_trie


def brute_force(conversations):
    """Nodes by following every beginning of every conversation (id: list of role and text)."""
    members = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)

    def own(node):
        return (len(members[node]) - 1) * len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0

    found = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        found.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(other[:-1] == node for other in members if other),
            sum(other not in parents for other in below), sum(map(own, below)), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(found, key=str)


@pytest.mark.parametrize("shard_rows", [3, 10, 1 << 20])
def test_nodes_match_brute_force(spark, shard_rows):
    # Made-up chat turns with few words, so that many beginnings are shared; 50 and 51 are alike and long.
    chance = random.Random(5)
    conversations = {i: [(chance.choice(["user", "assistant"]), chance.choice(["a b", "c", ""])) for _ in range(i % 5)] for i in range(50)}
    conversations |= {i: [("user", f"{t} x")for t in range(40)] for i in (50, 51)}
    conversations[52] = conversations[50][:17] + [("user", "else")]
    rows = [(i, t, role, text, 3) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int")
    members = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    assert sorted((tuple(r) for r in conversation_trie(table, members, shard_rows).collect()), key=str) == brute_force(conversations)


def test_odd_rows(spark):
    # Made-up rows: nulls, a row of no conversation, repeated turns and a very long text.
    rows = [(1, None, None, None), (1, 2, "user", "a " * 50_000), (2, None, "", ""), (None, 1, "user", "b"), (3, 1, "user", "c"), (3, 1, "user", "c")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = {(r.conv_id, r.depth): r for r in conversation_trie(table).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (3, 1), (3, 2)}
    assert (found[1, 1].n_convs, found[1, 0].n_leaves, found[3, 2].parent_conv_id) == (2, 2, 3)
    assert conversation_trie(table.where("false")).count() == 0


def test_slots_are_minimal_perfect_and_tell_unknown_digests():
    digests = np.random.default_rng(1).integers(0, 2**64, (5000, 2), np.uint64)
    table = NodeSlots(digests[:4000])
    assert sorted(table.find(digests[:4000])) == list(range(4000))
    assert (table.find(digests[4000:]) == -1).all()
