"""The conversation trie against one that is built turn by turn.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from indexlens.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, key_a string"


def plain(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [x[2:] for x in sorted(turns)] for c, turns in own.items()}
    rebuilt = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = own.get(c - c % 20, [])[:h] + turns[h:]
    members = defaultdict(list)
    for c, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        below = [found[x] for x in children[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        ends = ",".join(str(c) for c in sorted(members[node]) if len(rebuilt[c]) == len(node))
        found[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                       len(below), sum(x[5] for x in below) or 1,
                       (len(members[node]) - 1) * words + sum(x[6] for x in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(found.values())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ["yes", "no  thanks\n", "", None, " x y", "tell me more"]
    found = []
    for conv in rng.sample(range(90), 70):
        found += [(conv, t, rng.choice(["user", None]), rng.choice(texts)) for t in range(rng.choice([1, 2, 3, 6]))]
    found += [(7, None, "user", "first"), (7, 3, "user", "b"), (7, 3, "user", "a"), (None, 1, "user", "nowhere")]
    found += [(conv, t, "user", "same") for conv in range(200, 240) for t in range(5)]
    return found + [(300, t, "user", f"turn {t}") for t in range(30)] + found[:4]


@pytest.mark.parametrize("block", [4096, 3])
def test_trie_matches_one_built_turn_by_turn(spark, rows, monkeypatch, tmp_path, block):
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", block)
    monkeypatch.setattr(conversation_trie, "BLOCK_ENDS", block)
    path = str(tmp_path / "conversations.parquet")
    spark.createDataFrame([(*row, "x", "y") for row in rows], TURNS).write.parquet(path)
    found = conversation_trie.conversation_prefix_trie(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == plain(rows)


def test_no_conversations_have_no_nodes(spark, tmp_path):
    spark.createDataFrame([], TURNS).write.parquet(str(tmp_path / "conversations.parquet"))
    assert conversation_trie.conversation_prefix_trie(spark, str(tmp_path)).collect() == []
