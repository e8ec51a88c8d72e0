"""The trie against one built turn by turn from whole conversations."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from chairside.llm.prefix_trie import ordered_turns, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(convs: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    rows = []
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        ends = ",".join(str(i) for i in ids if convs[i] == node)
        rows.append(
            (
                ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]),
                sum(not children[x] for x in below), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
                sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(COLUMNS).collect()), key=str)


def made_conversations(seed: int) -> dict[int, tuple]:
    """Made-up chats that share starts, with copies, empty turns and chats without turns."""
    r = random.Random(seed)
    convs = {k: tuple((r.choice(["user", "bot"]), r.choice(["hi", "hé", "", "once more"])) for _ in range(r.randint(0, 5))) for k in range(60)}
    return convs | {k: convs[3] for k in range(100, 140)} | {-7: convs[1] + (("user", "漢字 " * 500),) * 3}


@pytest.mark.parametrize("block", [1, 3, 20_000])
def test_equals_a_trie_of_whole_conversations(spark, block):
    convs = made_conversations(block)
    df = spark.createDataFrame(list(convs.items()), "conv_id long, turns array<struct<role:string,text:string>>")
    df = df.selectExpr("conv_id", "if(size(turns) = 0, null, turns) turns", "'x' path", "1 key").repartition(3)
    assert found(prefix_trie(df, block)) == expected(convs)


def test_turns_are_ordered_and_nulls_are_empty(spark):
    rows = [(1, 2, "b", "later"), (1, None, None, "first"), (1, 2, "a", None), (2, 0, "a", "x"), (2, 0, "a", "x")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("", "first"), ("a", ""), ("b", "later")], 2: [("a", "x"), ("a", "x")]}


def test_an_empty_table_has_no_nodes(spark):
    assert found(prefix_trie(spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>"))) == []
