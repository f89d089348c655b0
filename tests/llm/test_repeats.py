"""Removal of repeated strings from long made-up texts."""

import random
from collections import Counter

from logsift.llm import repeats
from tests.llm.helpers import words


def test_a_text_of_several_megabytes(spark):
    rng = random.Random(7)
    long = bytearray(" ".join(words(rng, 400_000)).encode())
    for size in (399, 400, 401, 5000, 90_000):  # passages that stand twice, one of them a byte too short
        at = rng.randrange(len(long) - size)
        to = rng.randrange(len(long) - size)
        long[to: to + size] = long[at: at + size]
    texts = [long.decode(), long[1_000_000:1_000_450].decode(), "ab" * 300, "c" * 400]
    data = [t.encode() for t in texts]
    seen = Counter(hash(t[i: i + 400]) for t in data for i in range(len(t) - 399))
    expected = []
    for number, t in enumerate(data):
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if seen[hash(t[i: i + 400])] > 1:
                gone[i: i + 400] = b"\x01" * 400
        expected.append((number, len(t), sum(gone), bytes(b for b, g in zip(t, gone) if not g)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = repeats.without_repeats(df, 400).select("doc_id", "n_bytes", "n_removed", "kept").collect()
    assert sorted((r[0], r[1], r[2], bytes(r[3])) for r in got) == expected
    assert expected[0][2] > 180_000 and expected[1][2] == 450 and expected[2][2] == 600 and expected[3][2] == 0


def test_common_passages_are_judged_by_all_tasks(spark, monkeypatch):
    """The same passage with different changes in many texts, more of them than one task compares."""
    rng = random.Random(9)
    base = " ".join(words(rng, 150))
    texts = []
    for _ in range(60):
        at = rng.randrange(len(base))
        texts.append(f"{' '.join(words(rng, 5))} {base[:at]}#{rng.randrange(30)}#{base[at + 1:]}")
    data = [t.encode() for t in texts + texts[:3]]
    seen = Counter(t[i: i + 100] for t in data for i in range(len(t) - 99))
    expected = []
    for number, t in enumerate(data):
        gone = bytearray(len(t))
        for i in range(len(t) - 99):
            if seen[t[i: i + 100]] > 1:
                gone[i: i + 100] = b"\x01" * 100
        expected.append((number, sum(gone)))
    monkeypatch.setattr(repeats, "STRINGS_AT_ONCE", 500)
    df = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(data)], "doc_id bigint, text string")
    got = repeats.without_repeats(df, 100).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, got)) == expected and 0 < expected[5][1] < len(data[5])


def test_anchors_depend_on_the_string_alone(monkeypatch):
    text = " ".join(words(random.Random(4), 400)).encode() + b"z" * 300
    at, first, last = repeats.anchors(text, 80)
    assert first[0] == 0 and last[-1] == len(text) - 80 and (first[1:] == last[:-1] + 1).all()
    for a, i, j in zip(at.tolist(), first.tolist(), last.tolist()):
        for start in (i, j):
            assert repeats.anchors(text[start: start + 80], 80)[0].tolist() == [a - start]
    monkeypatch.setattr(repeats, "STARTS_AT_ONCE", 100)
    cut = repeats.anchors(text, 80)
    assert set(cut[0].tolist()) == set(at.tolist()) and (cut[1][1:] == cut[2][:-1] + 1).all()
