"""Connected components against a plain union of all links, over made-up graphs."""

import random

import pytest

from logsift.llm import components


def expected_roots(links):
    """Every linked node with the smallest node it reaches."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return sorted((x, find(x)) for x in list(root))


@pytest.mark.parametrize("at_once", [components.LINKS_AT_ONCE, 50])
def test_components_equal_a_plain_union(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", at_once)
    rng = random.Random(4)
    nodes = rng.sample(range(-500, 500), 400)
    links = list(zip(nodes, nodes[1:200])) + [(nodes[200], n) for n in nodes[201:300]] + [(None, 1), (2, None), (3, 3)]
    links += [(rng.choice(nodes[300:]), rng.choice(nodes[300:])) for _ in range(60)]
    rng.shuffle(links)
    got = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(5))
    assert sorted(map(tuple, got.collect())) == expected_roots(links)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_that_one_task_reads_are_settled_at_once(spark, monkeypatch):
    """A long chain in one file takes no rounds of joins."""
    tables = []
    monkeypatch.setattr(components, "stored", lambda df, name, store=components.stored: tables.append(name) or store(df, name))
    nodes = random.Random(5).sample(range(300), 300)
    chain = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long").coalesce(1)
    assert {r.root for r in components.connected_components(chain).collect()} == {0}
    assert len(tables) <= 3
