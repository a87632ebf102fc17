"""The conversation trie against one built turn by turn; the conversations are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from shipstats.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def made_up_turns():
    rng = random.Random(6)
    turns = []
    for conv in range(120):
        for turn in range(rng.randint(1, 6)):
            turns.append((conv, turn if turn else None, rng.choice(["user", None]), rng.choice(["é", "yes", "no", "", None]), "unused"))
    turns += [(500, k, "user", "yes", None) for k in range(300)]
    turns += [(k, 0, "system", "the same start", None) for k in range(600, 700)]
    turns += [(None, 1, "user", "of nobody", None)]
    rng.shuffle(turns)
    return turns


def plain_trie(turns, ids):
    conversations = {i: [] for i in ids}
    for conv, turn, role, text, _ in sorted(turns, key=lambda t: (t[0] is not None, t[0], t[1] is not None, t[1])):
        if conv is not None:
            conversations.setdefault(conv, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(conversations):
        path = tuple(conversations[conv])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(set)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
    rows = set()
    for path, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        rows.add((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), len(children[path]), leaves[path], saved[path],
                  hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return rows


@pytest.mark.parametrize("block", [4096, 7])
def test_nodes_match_a_trie_built_turn_by_turn(spark, block):
    turns, ids = made_up_turns(), [3, 900, 901]
    parts = prefix_trie.trie_parts(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(i,) for i in [*ids, 900, None]], "conv_id long"), block)
    nodes = prefix_trie.trie_nodes(parts).join(prefix_trie.end_digests(parts), ["conv_id", "depth"], "left")
    rows = [tuple(r) for r in nodes.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_trie(turns, ids)


def test_repeated_turn_numbers_have_one_order(spark):
    turns = [(c, 1, "user", t, None) for c, texts in ((1, "ab"), (2, "ba")) for t in texts]
    nodes = prefix_trie.trie_nodes(prefix_trie.trie_parts(spark.createDataFrame(turns, SCHEMA)))
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in nodes.collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 2)]


def test_no_conversations(spark):
    parts = prefix_trie.trie_parts(spark.createDataFrame([], SCHEMA))
    assert prefix_trie.trie_nodes(parts).count() == 0 and prefix_trie.end_digests(parts).count() == 0
