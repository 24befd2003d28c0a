"""The tree of conversation prefixes against one built in plain Python. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from clinicflow.llm import conversation_tree
from clinicflow.llm.prefix_trie import fattest

SCHEMA = "conv_id: bigint, turn: bigint, role: string, text: string, owner: int, depth: int"


def expected_tree(rows, more=()):
    turns = defaultdict(list, {c: [] for c in more})
    for c, turn, role, text, *_ in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for c, said in sorted(turns.items()):
        path = tuple(t[2:] for t in sorted(said))
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
            if d:
                children[path[: d - 1]].add(path[:d])
        ends[path].append(c)

    out = []
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] += not children[node]
        if node:
            saved[node[:-1]] += saved[node]
            leaves[node[:-1]] += leaves[node]
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return sorted(out, key=str)


def made_up_turns(seed: int, conversations: int, longest: int):
    rng = random.Random(seed)
    rows = []
    for c in range(-3, conversations):
        words = [rng.choice("ab" if i < 3 else "abcd") for i in range(rng.randrange(1, longest))]
        rows += [(c, i * 3, "user" if i % 2 else "assistant", w * (i + 1), 7, 8) for i, w in enumerate(words)]
    rng.shuffle(rows)
    return rows


def found_tree(table, more=None):
    return sorted(map(tuple, conversation_tree.prefix_tree(table, more).collect()), key=str)


@pytest.mark.parametrize("segment, held, listed", [(1024, 300_000, 1_000), (4, 50, 2)])
def test_tree_equals_plain_python(spark, monkeypatch, segment, held, listed):
    for name, value in (("SEGMENT", segment), ("TRIE_TURNS", held), ("LISTED_IDS", listed)):
        monkeypatch.setattr(conversation_tree, name, value)
    rows = made_up_turns(1, 200, 14)
    rows += [
        (300, None, None, None, 0, 0),
        (300, None, None, None, 0, 0),
        (301, None, "", "", 0, 0),
        (302, 5, "user", "same place", 0, 0),
        (302, 5, "user", "other text", 0, 0),
        (303, 5, "user", "éé", None, None),
        (None, 1, "user", "nobody's", 0, 0),
    ]
    more = spark.createDataFrame([(c,) for c in (400, 401, 5, None)], "conv_id: bigint")
    assert found_tree(spark.createDataFrame(rows, SCHEMA), more) == expected_tree(rows, (400, 401, 5))


def test_one_conversation_copied_many_times(spark):
    rows = [(c, i, "user", f"turn {i}", 0, 0) for c in range(3000) for i in range(4)]
    assert found_tree(spark.createDataFrame(rows, SCHEMA)) == expected_tree(rows)


def test_without_turns_or_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert found_tree(empty) == []
    assert found_tree(empty, spark.createDataFrame([(4,), (2,)], "conv_id: bigint")) == expected_tree([], (2, 4))


def test_fattest_number():
    for low in range(40):
        for high in range(low + 1, 41):
            power = max(k for k in range(7) if high >> k << k > low)
            assert fattest(low, high) == high >> power << power
