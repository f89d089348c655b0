"""Leaked benchmark items against the edit distance to every stretch of every document, over made-up texts."""

import random
import re

from logsift.llm import decontaminate
from logsift.llm.decontaminate import edit_distance_within
from tests.llm.helpers import documents, empty, odd_texts, words


def plain(text):
    return re.sub(r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", " ", f" {text or ''} ").lower()


def edited(rng, text, edits):
    text = list(text)
    for at in rng.sample(range(len(text)), edits):
        text[at] = rng.choice(["", "q", text[at] + "q"])
    return "".join(text)


def test_items_of_every_length_are_found_with_their_share_of_edits(spark):
    rng = random.Random(8)
    items = [(n, " ".join(words(rng, 40))[:n].strip()) for n in (3, 4, 5, 7, 9, 12, 16, 21, 25, 31, 32, 40, 80, 200)]
    texts = odd_texts()
    for _, item in items:
        for share in (0, 0.1, 0.2, 0.3):
            texts.append(" ".join([*words(rng, 20), edited(rng, item, int(len(item) * share)), *words(rng, 20)]))
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "?!"), items[3]], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, benchmark).collect()}
    expected = set()
    for row in docs.collect():
        for item_id, item in items:
            pattern = f" {item} " if len(item) < decontaminate.EDITABLE else item
            if edit_distance_within(pattern, plain(row.text)) <= len(item) // 5:
                expected.add((row.doc_id, item_id))
    assert got <= expected
    # Long items near the limit are found with a stated chance, all others always.
    assert all(len(dict(items)[item_id]) >= decontaminate.EDITABLE for _, item_id in expected - got)
    assert len(expected - got) <= 2 and len(expected) > 35
    kept = decontaminate.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    found = {d for d, _ in got}
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.doc_id) for r in docs.collect() if r.doc_id not in found)
    assert decontaminate.benchmark_leaks(empty(spark), benchmark).count() == 0
    assert decontaminate.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
