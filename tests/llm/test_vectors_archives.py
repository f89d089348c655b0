"""Nearest neighbours against all pairs, and round trips through web archives."""

import base64
import hashlib
from collections import defaultdict

import numpy as np
import pytest

from logsift.llm import warc
from logsift.llm.neighbours import nearest_neighbours

PAGES = "page_id bigint, url string, html string, size string"


def _vectors(spark, seed=0, n=4000, dims=16):
    """Made-up clustered vectors, a common one, ties and unusable rows."""
    rng = np.random.default_rng(seed)
    data = rng.normal(size=(40, dims))[rng.integers(0, 40, n)] + rng.normal(size=(n, dims)) * 0.7
    data[::5] = data[0]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(data)]
    bad = [(n, None, "x"), (n + 1, [0.0] * dims, "x"), (n + 2, [float("nan")] * dims, "x"), (n + 3, [None] * dims, "x"),
           (n + 4, [float("inf")] * dims, "x"), (None, rows[0][1], "x"), rows[0], rows[-1]]
    return data, spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>, id string")


def test_neighbours_against_all_pairs(spark):
    data, df = _vectors(spark)
    found = defaultdict(list)
    for r in nearest_neighbours(df, df.where("vec_id % 40 in (0, 1)")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    unit, hits = data / np.linalg.norm(data, axis=1, keepdims=True), 0
    assert set(found) == {i for i in range(len(data)) if i % 40 in (0, 1)}
    for query, got in found.items():
        scores = unit @ unit[query]
        scores[query] = -np.inf
        order = np.lexsort((np.arange(len(data)), -np.round(scores, 12)))[:5]
        assert len(got) == 5 and all(abs(scores[v] - s) < 1e-12 for v, s in got)
        hits += len({v for v, _ in got} & set(order.tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert [v for v, _ in found[40]] == [0, 5, 10, 15, 20]  # equal vectors: the smallest ids


def test_recall_where_lists_far_outnumber_those_read_at_least(spark, monkeypatch):
    monkeypatch.setattr("logsift.llm.neighbours.LIST_SIZE", 32)
    data = np.random.default_rng(5).normal(size=(20_000, 32))  # made up, without clusters
    df = spark.createDataFrame(list(enumerate(data.tolist())), "vec_id bigint, embedding array<double>")
    found = defaultdict(set)
    for r in nearest_neighbours(df, df.where("vec_id % 100 = 0")).collect():
        found[r.query_id].add(r.vec_id)
    unit, hits = data / np.linalg.norm(data, axis=1, keepdims=True), 0
    for query in range(0, len(data), 100):
        hits += len(found[query] & set(np.argsort(-(unit @ unit[query]))[1:6].tolist()))
    assert hits >= 0.9 * 5 * 200, hits


def test_few_or_no_vectors(spark):
    _, df = _vectors(spark, n=5)
    assert nearest_neighbours(df.where("vec_id < 3"), df.where("vec_id = 1")).count() == 2
    assert nearest_neighbours(df.where("false"), df).count() == 0


def test_archived_pages_come_back(spark):
    body = "<html lang='en'><body>" + "made-up page " * 40
    data = [(i, f"http://h/{i}\r\nX: y" if i % 2 else None, body + str(i % 20), "x") for i in range(60)]
    data += [(60, "u", None, "x"), (61, "u", "", "x"), (62, "u", "é\r\n\r\n" * 300_000, "x"), (None, "u", "alone", "x"), data[3]]
    last, expected = {}, []
    for page_id, _, html, _ in data:
        last[html or ""] = max(page_id if page_id is not None else -1, last.get(html or "", -1))
    for page_id, _, html, _ in data:
        payload = (html or "").encode()
        full = page_id is None or page_id == last[html or ""]
        expected.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         "response" if full else "revisit", None if full else last[html or ""]))
    df = spark.createDataFrame(data, PAGES)
    assert sorted(map(tuple, warc.archived_pages(df).collect()), key=str) == sorted(expected, key=str)
    assert warc.archived_pages(df.where("false")).count() == 0


def _archive(*records, dictionary=b""):
    import zstandard
    options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    packer = zstandard.ZstdCompressor(**options)
    return (warc.dictionary_frame(dictionary) if dictionary else b"") + b"".join(map(packer.compress, records))


def test_archives_with_a_dictionary_and_broken_ones():
    import zstandard
    good = [warc.record(i, "u", b"made-up payload %d" % i * 50, "D", None) for i in range(300)]
    dictionary = zstandard.train_dictionary(4096, good).as_bytes()
    data = _archive(*good, dictionary=dictionary)
    assert [h["warc-record-id"] for h, _ in warc.read_archive(data)] == [f"<urn:page:{i}>" for i in range(300)]
    broken = [data[:-3], data[:100], _archive(good[0][:-1]), _archive(good[0] + b"x"), _archive(b"HTTP/1.1 200\r\n\r\n"),
              _archive(good[0].replace(b"WARC-Type", b"X-Type")), _archive(good[0].replace(b"Content-Length: 9", b"Content-Length: 8"))]
    for archive in broken:
        with pytest.raises(warc.ArchiveError):
            list(warc.read_archive(archive))
