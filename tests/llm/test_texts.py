"""Operators on document texts against brute-force versions over small made-up corpora with odd rows."""

import hashlib
import random
import re

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from logsift.llm import decontaminate, language, licenses, lines, mixing, repeats, shards, simhash
from tests.llm.helpers import documents, empty, odd_texts, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


def _simhash(text):
    parts = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
    shingles = [" ".join(parts[i: i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    df = documents(spark, odd_texts())
    data = [(r.doc_id, _simhash(r.text)) for r in df.collect()]
    group = list(range(len(data)))
    for _ in group:
        group = [min(group[j] for j, (_, b) in enumerate(data) if (a ^ b).bit_count() <= 3) for _, a in data]
    lowest = {g: min((d for (d, _), h in zip(data, group) if h == g and d is not None), default=None) for g in group}
    expected = [(d, f"{f:016x}", lowest[g]) for (d, f), g in zip(data, group)]
    got = simhash.near_duplicates(df).select("doc_id", "fingerprint", "component_id").collect()
    assert _sorted(got) == _sorted(expected)
    kept = simhash.one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(lowest.values()))
    assert simhash.near_duplicates(empty(spark)).count() == 0


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_index_finds_the_groups_of_close_codes(spark, distance):
    rng = random.Random(distance)
    codes = {rng.getrandbits(64) for _ in range(300)}
    for code in list(codes)[:40]:  # chains and dense groups of near codes, more than one leaf holds
        for _ in range(60):
            codes.add(code := code ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    values = np.array(sorted(codes), np.uint64)
    df = spark.createDataFrame([(int(c),) for c in values.view(np.int64)], "code bigint")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.code_links(df, distance).collect()]
    assert len(values) > 2 * simhash.LEAF and all((a ^ b).bit_count() <= 60 for a, b in links)

    def components(pairs):
        root = {int(c): int(c) for c in values}

        def find(x):
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x
        for a, b in pairs:
            root[find(a)] = find(b)
        groups = defaultdict(set)
        for c in root:
            groups[find(c)].add(c)
        return set(map(frozenset, groups.values()))

    close = [(int(a), int(b)) for a in values for b in values[np.bitwise_count(values ^ a) <= distance]]
    assert components(links) == components(close)


def test_common_lines_match_a_count_of_documents(spark):
    texts = odd_texts() + ["Common line \n rare %d\n\tcommon LINE" % i for i in range(4)]
    df = documents(spark, texts)
    rows = df.collect()

    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)
    counts = Counter(k for r in rows for k in {key(x) for x in (r.text or "").split("\n")})
    expected = []
    for r in rows:
        all_lines = (r.text or "").split("\n")
        kept = [x for x in all_lines if not key(x) or counts[key(x)] < 3]
        expected.append((r.doc_id, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
    got = lines.without_common_lines(df, min_docs=3, keep_first=False)
    assert _sorted(got.select("doc_id", "n_lines", "n_dropped", "kept_text").collect()) == _sorted(expected)
    assert sum(e[2] for e in expected) >= 8
    once = lines.without_common_lines(df.where("text like '%ommon line%'"), min_docs=2)
    assert sum((r.kept_text or "").lower().count("common line") for r in once.collect()) == 1
    assert lines.without_common_lines(empty(spark)).count() == 0


@pytest.mark.parametrize("keep_first", [True, False])
def test_common_rows_are_the_same_in_batches_of_any_size(keep_first):
    rng = random.Random(9)
    names = ["high", "low", "id_key", "text_key", "position", "first", "part_no"]
    for _ in range(40):
        rows = sorted((rng.choice([1, 1, 1, 2, 3, 4]), 0, rng.randrange(12), 0, rng.randrange(3)) for _ in range(50))
        rows = [(*r, int(r[:3] not in {q[:3] for q in rows[:i]}), 0) for i, r in enumerate(rows)]
        table = pa.table(dict(zip(names, (np.array(c) for c in zip(*rows)))))
        docs, least = Counter(r[0] for r in rows if r[5]), {}
        for r in rows:
            least.setdefault(r[0], r[2:5])
        expected = [r[2:5] for r in rows if docs[r[0]] >= 6 and not (keep_first and r[2:5] == least[r[0]])]
        for size in (1, 3, 7, 50):
            ends = lines._end_counts(table.to_batches(size))
            total = {(r["high"], r["low"]): r["docs"] for part in ends for r in part.to_pylist()}
            assert total == {(k, 0): docs[k] for k in (rows[0][0], rows[-1][0])}
            for known in (total, {}):
                got = lines._common_rows(table.to_batches(size), 6, keep_first, known, dict.fromkeys(known, 0))
                assert [tuple(r.values()) for part in got for r in part.to_pylist()] == expected


@pytest.mark.parametrize("length", [7, 40])
def test_repeated_strings_match_a_search_of_all_positions(spark, length):
    df = documents(spark, [t and t[:3000] for t in odd_texts()])
    rows = [(r.doc_id, (r.text or "").encode()) for r in df.collect()]
    seen = Counter(b[i: i + length] for _, b in rows for i in range(len(b) - length + 1))
    expected = []
    for doc_id, b in rows:
        gone = [any(seen[b[j: j + length]] > 1 for j in range(max(0, i - length + 1), min(i, len(b) - length) + 1))
                for i in range(len(b))]
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected.append((doc_id, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    got = repeats.without_repeats(df, length).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert _sorted(got.collect()) == _sorted(expected) and sum(e[2] for e in expected) > 1000
    assert repeats.without_repeats(empty(spark)).count() == 0


def test_smallest_capacity_matches_all_partitions():
    rng = random.Random(2)
    for _ in range(60):
        sizes, n = [rng.randint(0, 30) for _ in range(rng.randint(0, 9))], rng.randint(1, 4)

        def best(rest, k):
            if k == 1:
                return sum(rest)
            return min(max(sum(rest[:i]), best(rest[i:], k - 1)) for i in range(len(rest) + 1))
        capacity, cuts = shards.smallest_capacity(sizes, n)
        starts = [0, *cuts[:-1]]
        assert capacity == best(sizes, n) and len(cuts) == n and cuts[-1] == len(sizes)
        assert max(sum(sizes[i:j]) for i, j in zip(starts, cuts)) == capacity or not sizes


def test_shards_keep_equal_texts_together_and_number_slots(spark):
    df = documents(spark, odd_texts() * 3)
    rows = shards.balanced_shards(df, 4).collect()
    slots, of_text = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        of_text[r.text or ""].add(r["shard"])
        assert r["size"] == len((r.text or "").encode()) + 8
    assert len(rows) == df.count() and all(len(s) == 1 for s in of_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.balanced_shards(empty(spark), 4).count() == 0


@pytest.mark.parametrize("first_bits", [4, 16])
def test_largest_shard_is_as_small_as_equal_texts_allow(spark, monkeypatch, first_bits):
    monkeypatch.setattr(shards, "FIRST_BITS", first_bits)
    rng = random.Random(first_bits)
    texts = ["x" * rng.randrange(400) + str(rng.randrange(300)) for _ in range(1500)] + ["hot"] * 2000
    df = documents(spark, texts, extra=False)
    size_of = Counter()
    for r in df.selectExpr("xxhash64(text) as h", "octet_length(text) + 8 as n").collect():
        size_of[r.h] += r.n
    for n in (3, 24):
        found = {r["shard"]: r["n"] for r in shards.balanced_shards(df, n).groupBy("shard").agg({"size": "sum"})
                 .toDF("shard", "n").collect()}
        assert max(found.values()) == shards.smallest_capacity([size_of[h] for h in sorted(size_of)], n)[0]
        assert sum(found.values()) == sum(size_of.values()) and max(found) < n


def test_license_phrases_match_a_word_search(spark):
    texts = odd_texts() + ["CC-BY cc by cc, by", "GENERAL public License general public", "all rights all rights reserved.",
                           "Licensed under the Apache License, Version 2.0", "cc", "by cc"]
    # Made-up notice with one word put in, which shifts the rest of the template.
    long = next(k for k in licenses.NOTICES if k.startswith("permission is hereby")).split()
    texts.append(" ".join([*long[:12], "kindly", *long[12:]]))
    expected = []
    df = documents(spark, texts)
    for r in df.collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r.text or "").translate(LOWER))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(found))
                  if found[i: i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        expected.append((r.doc_id, len(found), len(at), min(at, default=None), max(at, default=None),
                         ",".join(sorted({label for _, label in places}))))
    got = licenses.license_mentions(df)
    assert _sorted(r[:6] for r in got.collect()) == _sorted(expected)
    labels = {r.doc_id: (r.labels, r.score) for r in got.where("doc_id is not null").collect()}
    assert labels[len(texts) - 1][0] == "mit" and 0.8 <= labels[len(texts) - 1][1] <= 1
    assert labels[len(texts) - 4] == ("apache-2.0", 1.0) and labels[0] == ("", 0.0)
    assert licenses.license_mentions(empty(spark)).count() == 0


def test_clauses_of_whole_licenses_are_labelled(spark):
    texts = licenses.license_texts()
    halves = [(label, " ".join(text.split()[len(text.split()) // 3:])) for label, text in texts.items()]
    found = {r.doc_id: r.labels for r in licenses.license_mentions(documents(spark, [t for _, t in halves])).collect()}
    assert {label for label, _ in halves} >= {"apache-2.0", "bsd", "isc", "mit"}
    assert [found[i] for i in range(len(halves))] == [label for label, _ in halves]


def test_a_passage_that_many_licenses_share_is_labelled(spark):
    shared = " ".join(words(random.Random(6), licenses.PASSAGE - 1))  # made-up wording
    texts = {label: f"{shared} {label}" for label in ("five", "four", "one", "three", "two")}
    got = licenses.license_mentions(documents(spark, ["other text", f"so {shared} it is"]), texts=texts)
    assert {r.doc_id: r.labels for r in got.collect()} == {0: "", 1: "five,four,one,three,two", None: "five,four,one,three,two"}


def test_languages_of_held_out_documents(spark):
    rng = random.Random(8)
    syllables = {"en": ["the", "ing", "wh", "th", "er"], "de": ["sch", "ung", "keit", "ü", "ei"], "fr": ["eau", "é", "oi", "ç", "que"]}

    def text(lang):
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(40))
    data = [(i, text(lang := ["en", "de", "fr"][i % 3]), lang if i < 240 else None, f"www.h{i % 7}.example.{lang}", 0)
            for i in range(300)]
    data += [(300, None, None, None, None), (301, "12 34 !!", None, "h", None), (302, text("de"), "en", "h", None)]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(
        data, "doc_id bigint, text string, lang string, source string, n_chars bigint")).collect()}
    assert all(got[i].language == ["en", "de", "fr"][i % 3] and got[i].accepted for i in range(300))
    assert not got[300].accepted and not got[301].accepted and got[302].language == "de"
    df = documents(spark, odd_texts())
    assert language.in_known_language(df).columns == df.columns
    assert language.in_known_language(df).where("text is null").count() == 0
    assert language.identify_languages(empty(spark)).count() == 0


def test_a_rare_language_is_known_beside_common_ones(spark):
    rng = random.Random(3)

    def text(syllables):
        return " ".join("".join(rng.choice(syllables) for _ in range(3)) for _ in range(40))
    data = [(i, text(["the", "ing", "wh", "er"]), "en", None, 0) for i in range(2000)]
    data += [(i, text(["ää", "kk", "uo", "yö"]), "fi", None, 0) for i in range(2000, 2004)]
    got = language.identify_languages(spark.createDataFrame(
        data, "doc_id bigint, text string, lang string, source string, n_chars bigint"), training_docs=40).collect()
    assert len(got) == len(data)
    assert all(r.accepted and r.language == ("en" if r.doc_id < 2000 else "fi") for r in got)


def test_host_and_address_decide_where_the_text_does_not(spark):
    page = spark.createDataFrame([('<!DOCTYPE html><HTML class="x" lang="FR-ca">', "https://u@News.Example.FR:80/x")], "h string, u string")
    row = page.select(language.markup_language("h").alias("l"), language.url_host("u").alias("h")).first()
    assert (row.l, row.h) == ("fr", "news.example.fr")


def test_leaks_with_edits_are_found_and_clean_documents_left(spark):
    rng = random.Random(6)
    items = [words(rng, n) for n in (9, 15, 25, 40, 60)]
    docs, planted = [], set()
    for i in range(100):
        around, k = words(rng, 80), i % 10
        if k < 5:
            copy = list(items[k])
            if i >= 50:  # one word replaced, one left out
                copy[len(copy) // 2] = "zzz"
                del copy[len(copy) // 3]
            around[30:30] = [", ".join(copy).upper()]
            planted.add((i, k)) if i < 50 or k else None
        docs.append(" ".join(around))
    df = documents(spark, docs)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(7, None), (8, "too short"), (None, "")],
                                      "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(df, benchmark).collect() if r.doc_id is not None}
    assert {p for p in planted if p[0] < 50} <= found and len(planted - found) <= 2
    assert all(i % 10 == k for i, k in found)
    clean = decontaminate.without_leaks(df, benchmark)
    assert clean.columns == df.columns
    assert {r.doc_id for r in clean.select("doc_id").collect()} == {*range(100), None} - {i for i, _ in found}
    assert decontaminate.benchmark_leaks(df, benchmark.where("false")).count() == 0
    assert decontaminate.benchmark_leaks(empty(spark), benchmark).count() == 0


@pytest.mark.parametrize("share", [0.05, 0.1, 0.2])
def test_leaks_with_scattered_edits_are_found(share):
    rng, letters = random.Random(12), "abcdefghijklmnopqrstuvwyz "
    items = [(i, " ".join(words(rng, 10 + i % 50))) for i in range(200)]
    finder, hits = decontaminate.LeakFinder(items, 0.2, 0.95), 0
    for i, item in items:  # made-up typing errors: characters replaced, left out and put in
        copy = list(item)
        for n in range(int(share * len(item))):
            at = rng.randrange(len(copy))
            copy[at: at + (n % 3 < 2)] = rng.choice(letters) if n % 3 else ""
        text = " ".join([*words(rng, 50), "".join(copy), *words(rng, 50)])
        hits += (0, i) in finder.find([text.encode()])
    assert hits >= 0.95 * len(items)


def test_short_and_unspaced_items_are_found():
    items = [(0, "Who wrote Faust?"), (1, "水的化学式是什么"), (2, "art"), (3, "太阳系中最大的行星是哪一颗" * 4), (4, "?!"),
             (5, "one two three four five six seven eight")]
    texts = ["x: WHO  wrote\nFaust", "问题水的化学式是什么呢", "a party, a start", "modern art", "有人问" + items[3][1] + "呢", "who wrote", "faust",
             *(" ".join(["word"] * n + [items[5][1], "end"]) for n in range(7))]
    found = decontaminate.LeakFinder(items, 0.2, 0.95).find([t.encode() for t in texts])
    # Numbers in `items` leave out the one without letters.
    assert found == {(0, 0): 0, (1, 1): 0, (3, 2): 0, (4, 3): 0, **{(7 + n, 4): 0 for n in range(7)}}


def test_edit_distance_matches_the_table(spark):
    rng = random.Random(1)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(0, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontaminate.edit_distance_within(a, b) == min(row)


def test_mixture_reads_every_document_and_meets_its_weights(spark):
    rng = random.Random(3)
    data = [(i, " ".join(words(rng, 20)), "en", "big" if i % 10 else ("small" if i % 20 else "tiny"), 0) for i in range(3000)]
    df = spark.createDataFrame(data + data[:2], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    rows = mixing.mixed(df, max_repeats=3.0).collect()
    assert {r.doc_id for r in rows} == set(range(3000)) and all(0 <= r.place < 1 for r in rows)
    reads, docs = Counter(r.source for r in rows), Counter(r.source for r in df.collect())
    assert reads["big"] == docs["big"] and 2.8 < max(reads[s] / docs[s] for s in docs) < 3.2
    weights = {r.source: r.weight for r in rows}
    for half in (rows_half := [r for r in rows if r.place < 0.5], [r for r in rows if r.place >= 0.5]):
        share = Counter(r.source for r in half)
        assert all(abs(share[s] / len(half) - weights[s]) < 0.03 for s in weights)
    assert abs(sum(weights.values()) - 1) < 1e-9 and rows_half
    even = {r.source: r.weight for r in mixing.mixed(df, target_entropy=0.999).collect()}
    entropy = -sum(w * np.log(w) for w in even.values()) / np.log(len(even))
    assert 0.998 < entropy < 1
    assert len({r.place for r in rows}) > 0.99 * len(rows)  # no long runs at one place
    odd = documents(spark, odd_texts())
    own = mixing.repeated(odd)
    assert own.columns == odd.columns and {r.weight for r in own.collect()} == {"x"}
    assert mixing.mixed(odd).select("doc_id").distinct().count() == len(odd_texts()) + 1
    assert mixing.mixed(empty(spark)).count() == 0
