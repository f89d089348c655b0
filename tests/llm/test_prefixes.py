"""The conversation trie against one built in plain Python, over made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from logsift.llm.prefixes import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, path string"


def brute_force(conversations):
    """`conversations`: id -> list of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)
    rows = []
    for node, held in members.items():
        ends = ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below(node) if n)
        rows.append((min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children[node]),
                     sum(not children[n] for n in below(node)), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def table(spark, conversations):
    rows = [(c, i, r, t, "x", "y") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("shards", ["1", "3", "40"])
def test_nodes_equal_those_of_a_plain_trie(spark, shards):
    rng = random.Random(3)
    texts = ["", "yes", "no thanks", "tell me more", "ünïcode tëxt"]
    talks = {c - 50: [(rng.choice("ab"), rng.choice(texts)) for _ in range(rng.randrange(6))] for c in range(300)}
    talks |= {1000 + c: [("a", "the same"), ("b", "reply to all"), ("a", "bye")] for c in range(200)}  # a hot path
    talks[5000] = [("a", f"turn {i}") for i in range(900)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
        got = prefix_trie(table(spark, talks), ids).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((tuple(r) for r in got), key=str) == brute_force(talks)


def test_odd_rows(spark):
    df = spark.createDataFrame(
        [(1, None, None, None, None, None), (1, 0, "a", "x y", None, None), (None, 0, "a", "lost", None, None),
         (2, 0, "", "", None, None), (2, 0, "", "", None, None)], SCHEMA)
    expected = brute_force({1: [("", ""), ("a", "x y")], 2: [("", ""), ("", "")]})
    assert sorted((tuple(r) for r in prefix_trie(df).collect()), key=str) == expected
    assert prefix_trie(df.limit(0)).count() == 0
