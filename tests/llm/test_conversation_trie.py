"""The conversation trie against one built from plain tuples."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from kestrel.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(p[:-1] for p in members if p)
    saved, leaves = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
            leaves[path[:depth]] += children[path] == 0
    return {(min(c), len(p), min(members[p[:-1]]) if p else None, len(c), children[p], leaves[p], saved[p]) for p, c in members.items()}


def nodes_of(spark, rows, more=()):
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = turns.select("conv_id").union(spark.createDataFrame([(i,) for i in more], "conv_id long"))
    return trie.conversation_trie(trie.number_turns(turns), ids)


@pytest.mark.parametrize("segment", [2, 4096])
def test_equals_a_plain_trie(spark, monkeypatch, segment):
    # Made-up turns. Conversation 3 is long, 4 has a null role and text, 5 a null turn and a repeated row.
    monkeypatch.setattr(trie, "SEGMENT_TURNS", segment)
    monkeypatch.setattr(trie, "SHARD_TURNS", 16)
    shared = [(c, t, "user", f"ä{t}", "x") for c in (1, 2, 3, 6) for t in range(3)]
    rows = shared + [(2, 3, "user", "b", "x")] + [(3, t, "assistant", "c" * t, "x") for t in range(3, 12)]
    rows += [(4, 0, None, None, "x"), (5, 1, "user", "z", "x"), (5, 1, "user", "z", "x"), (5, None, "user", "first", "x")]
    plain = {c: [("user", f"ä{t}") for t in range(3)] for c in (1, 2, 3, 6)} | {8: []}
    plain[2].append(("user", "b"))
    plain[3] += [("assistant", "c" * t) for t in range(3, 12)]
    plain |= {4: [("", "")], 5: [("user", "first"), ("user", "z"), ("user", "z")]}

    nodes, ends = nodes_of(spark, rows + [(None, 0, "user", "lost", "x")], more=[8])
    assert {tuple(r)[1:] for r in nodes.collect()} == expected(plain)
    digests = {r["ends_sha256"] for r in trie.member_digests(ends).collect()}
    assert digests == {hashlib.sha256(s.encode()).hexdigest() for s in ("1,6", "2", "3", "4", "5", "8")}


def test_without_conversations_there_are_no_nodes(spark):
    nodes, ends = nodes_of(spark, [])
    assert nodes.count() == ends.count() == trie.member_digests(ends).count() == 0


def test_running_totals_go_on_across_ranges(spark):
    rows = spark.range(5000).selectExpr("id % 2 * 0 + 1 as k", "id as o", "1L as n")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert trie.running_totals(rows, "k", ["o"], ["n"]).where("n <> o + 1").count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
