"""Ranked search against scoring every document for every item, over small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from logsift.llm import search
from tests.llm.helpers import documents, empty, odd_texts, words
from tests.llm.test_texts import LOWER


def all_scores(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    counts = [(d, Counter(terms(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        found = []
        for d, c in counts:
            m = 100 - 50 + (50 * sum(c.values()) * n_docs) // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                        * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                found.append((-score, d is None, d or 0))
        out += [(item_id, i + 1, None if gone else d, -s) for i, (s, gone, d) in enumerate(sorted(found)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("item_bytes", [1 << 23, 2000])
def test_results_equal_those_of_all_scores(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(search, "ITEM_BYTES", item_bytes)
    rng = random.Random(6)
    known = words(rng, 400)
    texts = odd_texts() + [" ".join(rng.choices(known, k=rng.randrange(1, 60))) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(known, k=rng.randrange(1, 25)))) for i in range(60)]
    items += [(60, None), (61, ""), (62, "?!"), (63, "no_such_word zzzzzzzzzz"), (None, texts[9]), (5, items[5][1])]
    docs = documents(spark, texts)
    df = spark.createDataFrame([(*i, "x", 1) for i in items], "item_id bigint, text string, doc_id string, score int")
    got = search.ranked_search(docs, df, 7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    expected = all_scores([(r.doc_id, r.text) for r in docs.collect()], items, 7)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert search.ranked_search(empty(spark), items).count() == 0
    assert search.ranked_search(documents(spark, odd_texts()), items.limit(0)).count() == 0
