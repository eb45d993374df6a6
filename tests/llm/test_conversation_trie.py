"""The conversation trie against a dictionary of all prefixes."""

import random

import pytest

from tripflow.llm.conversation_trie import trie, turn_lists


def brute_force(conversations):
    """Rows of the trie of {conv_id: [(role, text)]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * size + sum(saved[c] for c in children[node])
    rows = []
    for node, ids in members.items():
        ends = [c for c in ids if len(conversations[c]) == len(node)]
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], min(ends, default=None)))
    return sorted(rows)


def _rows(spark, conversations, **options):
    turns = [(c, i, role, text, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(turns)
    turns = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(tuple(r) for r in trie(turn_lists(turns, ids), **options).collect())


def _conversations(seed, n=150):
    """Made-up chats with few distinct turns, so that many start alike."""
    rnd = random.Random(seed)
    made = {}
    for c in range(n):
        length = 40 if c % 50 == 7 else rnd.randint(0, 6)
        made[c * 3] = [(rnd.choice(["user", "bot"]), rnd.choice(["hi", "é", ""])) for _ in range(length)]
        if made and rnd.random() < 0.3:
            made[c * 3] = list(made[rnd.choice(list(made))])
    return made


@pytest.mark.parametrize("turns_per_shard", [5, 60, 1 << 20])
@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force_for_any_number_of_shards(spark, seed, turns_per_shard):
    made = _conversations(seed)
    assert _rows(spark, made, turns_per_shard=turns_per_shard) == brute_force(made)


def test_equal_and_turnless_conversations(spark):
    same = [("user", "hello"), ("bot", "hello")]
    for made in ({1: same, 2: same, 3: same}, {4: []}, {4: [], 5: []}, {9: same, 8: same[:1], 7: []}):
        assert _rows(spark, made) == brute_force(made)


def test_nulls_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, 1, "user", "x"), (2, 0, "", ""), (2, 1, "user", "x"), (None, 0, "user", "x")]
    made = {1: [("", ""), ("user", "x")], 2: [("", ""), ("user", "x")]}
    assert sorted(tuple(r) for r in trie(turn_lists(spark.createDataFrame(rows, schema))).collect()) == brute_force(made)
    assert trie(turn_lists(spark.createDataFrame([], schema))).count() == 0
