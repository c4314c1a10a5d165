"""The prefix trie against one built in plain Python. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from kontor.llm.conversations import rebuilt
from kontor.llm.prefix_trie import find_close, prefix_trie, range_min

TURNS = "conv_id long, turn long, role string, text string, key string"


def plain_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    members, below = defaultdict(list), defaultdict(set)
    whole = {}
    for c, v in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        whole[c] = tuple(own.get(c - c % 5, [])[:h] + v[h:])
        for d in range(len(whole[c]) + 1):
            members[whole[c][:d]].append(c)
            if d:
                below[whole[c][:d - 1]].add(whole[c][:d])
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        size = len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = (len(members[node]) - 1) * size + sum(saved[n] for n in below[node])
        ended = ",".join(str(c) for c in sorted(members[node]) if whole[c] == node)
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(below[node]), leaves[node], saved[node], hashlib.sha256(ended.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns(seed, conversations):
    r = random.Random(seed)
    rows = []
    for c in range(conversations):
        if c % 5 == 0 and r.random() < 0.2:
            continue  # neighbours then have no beginning to take over
        for turn in range(r.choice([1, 2, 3, 9, 12])):
            text = r.choice(["hello", "héllo", "", None, "hello", "x" * 70_000])
            rows.append((c, turn if turn else None, r.choice(["user", "assistant", None]), text, "clash"))
    return rows


@pytest.mark.parametrize("shard_nodes", [1, 9, 200, 1 << 20])
def test_trie_equals_plain_trie(spark, shard_nodes):
    rows = made_up_turns(1, 120)
    got = prefix_trie(rebuilt(spark.createDataFrame(rows, TURNS)), shard_nodes).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(rows)


def test_many_copies_and_one_long_conversation(spark):
    rows = [(c, t, "user", f"same {t}", "") for c in range(900) for t in range(3)]
    rows += [(5_000, t, "user", "same 0" if t == 0 else f"only {t}", "") for t in range(2_000)]
    rows += [(None, 1, "user", "belongs to no conversation", "")]
    got = prefix_trie(rebuilt(spark.createDataFrame(rows, TURNS)), 50).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(rows)


def test_no_turns_give_no_nodes(spark):
    assert prefix_trie(rebuilt(spark.createDataFrame([], TURNS))).collect() == []


def test_repeated_turns_stay(spark):
    rows = [(1, 1, "user", "again", ""), (1, 1, "user", "again", ""), (2, 1, "user", "again", "")]
    got = prefix_trie(rebuilt(spark.createDataFrame(rows, TURNS))).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(rows)


def test_closes_match_a_stack():
    r = random.Random(2)
    for width in (1, 2, 63, 64, 65, 5_000, 20_000):
        string, depth = [], 0
        while len(string) < width:
            opens = depth == 0 or r.random() < r.choice([0.3, 0.5, 0.9])
            depth += 1 if opens else -1
            string.append(opens)
        string += [False] * depth
        stack, close = [], {}
        for at, opens in enumerate(string):
            if opens:
                stack.append(at)
            else:
                close[stack.pop()] = at
        assert find_close(np.array(string)).tolist() == [close[i] for i in sorted(close)]


def test_range_minimum():
    values = np.random.default_rng(4).integers(0, 1_000, 300)
    start, end = np.triu_indices(300, 1)
    assert (range_min(values, start, end) == [values[a:b].min() for a, b in zip(start, end)]).all()
