"""The stored-table jobs and the whole pipeline over a small made-up corpus with odd rows."""

import hashlib
import random
import zlib

from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from logsift.llm import jobs
from tests.llm.helpers import documents, odd_texts, words


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A data folder with documents, a benchmark and pages; the rows of the documents; and the leaked item."""
    rng, folder = random.Random(21), str(tmp_path_factory.mktemp("corpus"))
    item, passage = " ".join(words(rng, 30)), " ".join(words(rng, 90))
    texts = odd_texts() + [" ".join(words(rng, 60)) + "\nShared LINE \n" + " ".join(words(rng, 60)) for _ in range(12)]
    texts += [" ".join(words(rng, 50)) + " " + x + " " + " ".join(words(rng, 50)) for x in (item, passage, passage)]
    docs = documents(spark, texts)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, "")], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    syllables = {"en": ["the", "ing", "wh"], "de": ["sch", "ung", "ü"]}
    pages = [(i, f"https://www.h{i % 5}.example.{lang}/x", f"<html{f' lang={lang}' if i % 4 else ''}><style>the ing</style><p>"
              + " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(30)), "x")
             for i, lang in enumerate(["en", "de"] * 40)]
    spark.createDataFrame([*pages, (90, None, None, None), pages[0]],
                          "page_id bigint, url string, html string, lang string").write.parquet(f"{folder}/pages.parquet")
    return folder, docs.collect(), len(texts) - 3


def _sorted(rows):
    return sorted(map(tuple, rows), key=str)


def test_lines_and_strings_shared_by_documents(spark, corpus):
    folder, rows, _ = corpus
    holders = Counter(k for r in rows for k in {x.strip(" \t\n\v\f\r").lower() for x in (r.text or "").split("\n")} if k)
    expected = []
    for r in rows:
        all_lines = (r.text or "").split("\n")
        kept = [x for x in all_lines if holders[x.strip(" \t\n\v\f\r").lower()] < 10]
        expected.append((r.doc_id, len(all_lines), len(all_lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert _sorted(jobs.common_lines(spark, folder).collect()) == _sorted(expected) and sum(e[2] for e in expected) >= 12

    seen, expected = Counter(), []
    data = [(r.doc_id, (r.text or "").encode()) for r in rows]
    for _, b in data:
        seen.update(b[i: i + 400] for i in range(len(b) - 399))
    for doc_id, b in data:
        kept, gone_to, spans = bytearray(), 0, 0
        starts = [i for i in range(len(b) - 399) if seen[b[i: i + 400]] > 1]
        for i in starts:
            if i > gone_to or not spans:
                kept += b[gone_to:i]
                spans += 1
            gone_to = i + 400
        kept += b[gone_to:]
        expected.append((doc_id, len(b), len(b) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    assert _sorted(jobs.repeated_text(spark, folder).collect()) == _sorted(expected)


def test_shards_and_mixture_of_the_stored_documents(spark, corpus):
    folder, rows, _ = corpus
    found = jobs.even_shards(spark, folder).collect()
    facts = [(r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode()), "bytes") for r in rows]
    assert _sorted(r[:4] for r in found) == _sorted(facts)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert max(slots) < 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    read = jobs.source_mixture(spark, folder)
    assert Counter(r.doc_id for r in read.collect()) >= Counter(r.doc_id for r in rows)


def test_pages_are_judged_by_text_markup_and_address(spark, corpus):
    found = jobs.page_languages(spark, corpus[0]).collect()
    assert len(found) == 82 and all(r.language == ["en", "de"][r.page_id % 2] for r in found if r.page_id < 80)
    assert [r.accepted for r in found if r.page_id == 90] == [False]


def test_pipeline_keeps_clean_documents_once_or_more(spark, corpus):
    folder, rows, leaked = corpus
    result = corpus_pipeline.run(spark, folder)
    got = {r.doc_id: r for r in result.collect()}
    assert set(rows[0].asDict()) <= set(result.columns)
    clean = set(range(leaked - 12, leaked)) | {leaked + 1, leaked + 2}
    assert clean <= set(got) and leaked not in got and not {0, 1, 2} & set(got)  # no text, or a benchmark item
    assert all(got[i].text == rows[i].text and got[i].weight == "x" for i in clean)
