"""Near-duplicates by MinHash against all pairs of shingle sets, over small made-up texts."""

import random
import re

import numpy as np
import pytest

from logsift.llm import minhash
from tests.llm.helpers import documents, empty, odd_texts, words
from tests.llm.test_texts import LOWER


def shingle_set(text):
    parts = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
    return {" ".join(parts[i: i + 3]) for i in range(max(1, len(parts) - 2))} if parts else set()


def expected_groups(rows):
    """doc_id, number of shingles, component and kept of every row, from all pairs."""
    sets = [shingle_set(r.text) for r in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 85 * (len(a) + len(sets[j]) - common):
                root[find(i)] = find(j)
    lowest = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            lowest[find(i)] = min(r.doc_id, lowest.get(find(i), r.doc_id))
    return sorted(((r.doc_id, len(sets[i]), c := lowest.get(find(i)) if sets[i] else r.doc_id, r.doc_id == c)
                   for i, r in enumerate(rows)), key=str)


def edited(rng, base, edits):
    base = list(base)
    for _ in range(edits):
        base[rng.randrange(len(base))] = rng.choice(["alpha", "beta", "gamma"])
    return " ".join(base)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(12)
    base = words(rng, 120)
    texts = odd_texts() + [edited(rng, base, rng.randrange(8)) for _ in range(60)]
    texts += ["a b c d e f g h i", "a b c d e f g h i j", "b c", "B\tC", "x"]
    df = documents(spark, texts)
    got = minhash.near_duplicates(df)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected_groups(df.collect())
    assert minhash.near_duplicates(empty(spark)).count() == 0


def test_large_families_are_settled_block_by_block(spark, monkeypatch):
    rng = random.Random(13)
    base = words(rng, 100)
    df = documents(spark, [edited(rng, base, rng.randrange(12)) for _ in range(250)], extra=False)
    monkeypatch.setattr(minhash, "BLOCK_DOCS", 16)
    monkeypatch.setattr(minhash, "LEAF", 20)
    got = minhash.near_duplicates(df).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected_groups(df.collect())
    assert 1 < len({r.component_id for r in got}) < 200


@pytest.mark.parametrize("share", [0.0, 0.5, 0.85, 1.0])
def test_estimates_are_close_to_the_similarity(share):
    rng = np.random.default_rng(5)
    both = rng.integers(0, 2**64, int(4000 * share), np.uint64)
    sides = [np.concatenate([both, rng.integers(0, 2**64, (4000 - len(both)) // 2, np.uint64)]) for _ in range(2)]
    a, b = (np.frombuffer(minhash.packed(minhash.minima(s)), np.uint8)[None, :] for s in sides)
    assert abs(minhash.estimated_similarity(a, b)[0, 0] - share) < 0.2
    assert minhash.least_estimate() < 0.85
