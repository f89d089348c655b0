"""Benchmark items that leaked into documents, found by edit distance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.rows import utf8_texts
from logsift.llm.words import WORD_BYTES, text_groups

#: Characters in a compared gram, and between the starts of two grams of a document. Items are indexed at every character.
GRAM, STRIDE = 7, 2
#: Characters from which an item holds enough grams to count those that agree. A shorter one is cut into pieces, one
#: more than it may have edits, so that some piece is left whole.
EDITABLE = 32
#: Items compared with all documents in one pass; more items take more passes.
ITEMS_AT_ONCE = 20_000
#: Characters of documents, and blocks of items, compared at a time.
CHARACTERS_AT_ONCE, BLOCKS_AT_ONCE = 1 << 20, 4096
#: The same for short items, whose pieces stand in many places.
CHARACTERS_FOR_PIECES = 1 << 16
_SPACE = 32
#: Scripts from this code point on, beginning with Thai, mostly write words without spaces.
_UNSPACED = 0x0E00


def edit_distance_within(pattern: str, text: str) -> int:
    """The least edit distance between `pattern` and any stretch of `text`."""
    if not pattern:
        return 0
    at: dict[str, int] = {}
    for i, c in enumerate(pattern):
        at[c] = at.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score, best = full, 0, len(pattern), len(pattern)
    for c in text:
        match = at.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        score += bool(plus & last) - bool(minus & last)
        best = min(best, score)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
    return best


def characters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, with one space before, between and after words, and where each text's begin.

    Spaces stand for all ASCII characters other than letters and digits; A-Z are in lower case.
    """
    decoded = [t.decode("utf-8", "replace") for t in texts]
    codes = np.frombuffer("\n".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32)
    plain = np.where(WORD_BYTES[:128] == 0, _SPACE, WORD_BYTES[:128]).astype(np.uint32)
    codes = np.where(codes < 128, plain[codes & 127], codes)
    held = np.nonzero(np.concatenate([[True], (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)]))[0]
    limits = np.cumsum([0, *(len(t) + 1 for t in decoded)])
    return codes[held], np.searchsorted(held, limits)


def _grams(codes: np.ndarray, size: int, stride: int, bits: int) -> np.ndarray:
    """Hashes of `bits` bits of the stretches of `size` characters, one every `stride`."""
    n = max(0, len(codes) - size + 1)
    found = np.zeros(len(range(0, n, stride)), np.uint64)
    for i in range(size if n else 0):
        found *= np.uint64(0x9E3779B97F4A7C15)
        found += codes[i: i + n: stride]
    return (found * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(64 - bits)).astype(np.int64)


class _GramIndex:
    """Places of grams, looked up by hash."""

    def __init__(self, size: int, grams: list[np.ndarray], owners: list[int], bits: int):
        self.size, self.bits = size, bits
        keys = np.concatenate(grams)
        order = np.argsort(keys, kind="stable")
        self.first = np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=1 << bits))]).astype(np.int32)
        self.item = np.repeat(np.array(owners), [len(g) for g in grams])[order].astype(np.int32)
        self.offset = np.concatenate([np.arange(len(g)) for g in grams])[order].astype(np.int32)

    def matches(self, codes: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions in `codes`, items, and positions in these, of equal grams."""
        keys = _grams(codes, self.size, stride, self.bits)
        low = self.first[keys]
        counts = self.first[keys + 1] - low
        hit = np.nonzero(counts)[0]
        low, counts = low[hit], counts[hit]
        entry = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return np.repeat(hit * stride, counts), self.item[entry], self.offset[entry]


def least_matches(length: int, max_edits: float, recall: float) -> int:
    """Equal grams that a copy of an item with `max_edits` edits per character has with chance `recall` or more."""
    kept, taken = 1 - max_edits, max(0, length - GRAM + 1) / STRIDE
    mean = kept ** GRAM
    spread = mean * (1 - mean) + 2 * sum(kept ** (GRAM + i) - mean * mean for i in range(STRIDE, GRAM, STRIDE))
    return max(1, math.floor(taken * mean + NormalDist().inv_cdf(1 - recall) * math.sqrt(taken * spread)))


class LeakFinder:
    """Finds the given items in texts, up to a share of edited characters."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float, recall: float):
        self.items, held = [], []
        for item_id, text in items:
            codes = characters([text.encode("utf-8", "replace")])[0].tobytes().decode("utf-32-le").strip(" ")
            if codes:
                self.items.append((item_id, codes))
                held.append(np.frombuffer(codes.encode("utf-32-le"), np.uint32))
        self.lengths = np.array([len(c) for c in held], np.int64)
        self.limits = (self.lengths * max_edits).astype(np.int64)
        self.needed = np.array([least_matches(n, max_edits, recall) for n in self.lengths.tolist()], np.int64)
        bits = min(24, max(16, int(self.lengths.sum()).bit_length() + 4))
        sizes: dict[int, list[int]] = {}
        for k, n in enumerate(self.lengths.tolist()):
            sizes.setdefault(0 if n >= EDITABLE else min(n, GRAM), []).append(k)
        edited = sizes.pop(0, [])
        self.edited = _GramIndex(GRAM, [_grams(held[k], GRAM, 1, bits) for k in edited], edited, bits) if edited else None
        self.verbatim = [_GramIndex(size, [_grams(held[k], size, 1, bits)[:1] for k in short], short, bits)
                         for size, short in sizes.items()]
        pieces: dict[int, list[int]] = {}
        for short in sizes.values():
            for k in short:
                if self.limits[k]:
                    pieces.setdefault(int(self.lengths[k] // (self.limits[k] + 1)), []).append(k)
        self.pieces = [_GramIndex(size, [_grams(held[k], size, 1, bits)[::size][: self.limits[k] + 1] for k in short],
                                  short, bits) for size, short in pieces.items()]
        self.short = np.zeros((len(held), EDITABLE), np.uint32)
        # For each 64 characters of an item, the places of each character. Some characters share one of 64 rows.
        blocks = -(-self.lengths // 64)
        self.first_block = np.cumsum(blocks) - blocks
        self.places = np.zeros((blocks.sum(), 64), np.uint64)
        for k, codes in enumerate(held):
            self.short[k, : len(codes)] = codes[:EDITABLE]
            at = np.arange(len(codes))
            np.bitwise_or.at(self.places, (self.first_block[k] + at // 64, codes & 63),
                             np.uint64(1) << (at % 64).astype(np.uint64))

    def _block_distances(self, rows: np.ndarray, item: np.ndarray, start: np.ndarray, number: int) -> np.ndarray:
        """At most the edit distance between the items' blocks of this number and the passages from `start`."""
        size = np.minimum(64, self.lengths[item] - 64 * number)
        place, at, last = (self.first_block[item] + number) * 64, start + 64 * number, (size - 1).astype(np.uint64)
        up, down, one = np.full(len(item), ~np.uint64(0)), np.zeros(len(item), np.uint64), np.uint64(1)
        score, best, flat = size.copy(), size.copy(), self.places.ravel()
        for step in range(int((size + 2 * self.limits[item]).max()) + 2):
            match = flat[place + rows.take(at + step, mode="clip")]
            diagonal = (((match & up) + up) ^ up) | match | down
            plus, minus = down | ~(diagonal | up), up & diagonal
            score += (plus >> last & one).view(np.int64) - (minus >> last & one).view(np.int64)
            np.minimum(best, score, out=best)
            plus, minus = plus << one, minus << one
            up, down = minus | ~(diagonal | plus), plus & diagonal
        return best

    def _near(self, codes: np.ndarray, item: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Numbers of the passages whose distances to the blocks of their item add up to no more than its limit."""
        rows, left = (codes & 63).astype(np.int64), np.argsort(self.limits[item], kind="stable")
        total, near, number = np.zeros(len(item), np.int64), [], 0
        while len(left):
            for i in range(0, len(left), BLOCKS_AT_ONCE):
                part = left[i: i + BLOCKS_AT_ONCE]
                total[part] += self._block_distances(rows, item[part], start[part], number)
            left, number = left[total[left] <= self.limits[item[left]]], number + 1
            done = self.lengths[item[left]] <= 64 * number
            near.append(left[done])
            left = left[~done]
        return np.concatenate([np.zeros(0, np.int64), *near])

    def _passages(self, codes: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text numbers, items, and starts of passages that may hold the item with edits.

        Offsets between a copy and its item differ by no more than the edits, so two neighbouring bands of
        offsets, each one wider than that, hold all equal grams of a copy.
        """
        overlap = int((self.lengths + 2 * self.limits).max()) + 2
        for at in range(0, len(codes), CHARACTERS_AT_ONCE):
            position, item, offset = self.edited.matches(codes[at: at + CHARACTERS_AT_ONCE + overlap], STRIDE)
            position += at
            text = np.searchsorted(firsts, position, "right") - 1
            band = (position - firsts[text] - offset + self.lengths[item]) // (self.limits[item] + 1)
            keys, counts = np.unique((text * len(self.items) + item) << 32 | band, return_counts=True)
            follows = np.append(keys[1:] == keys[:-1] + 1, False)[: len(keys)]
            counts = counts + np.where(follows, np.roll(counts, -1), 0)
            keys = keys[counts >= self.needed[(keys >> 32) % len(self.items)]]
            text, item = np.divmod(keys >> 32, len(self.items))
            start = firsts[text] + (keys & 0xFFFFFFFF) * (self.limits[item] + 1) - self.lengths[item]
            near = self._near(codes, item, start)
            yield from zip(text[near].tolist(), item[near].tolist(), start[near].tolist())

    def _short_passages(self, codes: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text numbers, short items, and starts of passages that hold a piece of the item and maybe the rest, edited."""
        for index in self.pieces:
            for at in range(0, len(codes), CHARACTERS_FOR_PIECES):
                position, item, piece = index.matches(codes[at: at + CHARACTERS_FOR_PIECES + index.size - 1], 1)
                text = np.searchsorted(firsts, position + at, "right") - 1
                start = np.maximum(position + at - piece * index.size - self.limits[item], firsts[text])
                text, item, start = np.unique(np.stack([text, item, start]), axis=1)
                near = self._near(codes, item, start)
                yield from zip(text[near].tolist(), item[near].tolist(), start[near].tolist())

    def _pattern(self, k: int) -> str:
        """The item's characters. A short one has to stand as whole words, so the spaces around it count too."""
        text = self.items[k][1]
        if len(text) >= EDITABLE:
            return text
        return " " * (ord(text[0]) < _UNSPACED) + text + " " * (ord(text[-1]) < _UNSPACED)

    def _copies(self, codes: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Text numbers and items of the short items that stand in the texts verbatim and as whole words."""
        for index in self.verbatim:
            position, item, _ = index.matches(codes, 1)
            text = np.searchsorted(firsts, position, "right") - 1
            end = position + self.lengths[item]
            same = end <= firsts[text + 1]
            for i in range(EDITABLE):
                same &= (self.lengths[item] <= i) | (codes.take(position + i, mode="clip") == self.short[item, i])
            inside = (codes != _SPACE) & (codes < _UNSPACED)
            for edge in (position, end):
                same &= ~(inside.take(edge - 1, mode="clip") & inside.take(edge, mode="clip"))
            yield from zip(text[same].tolist(), item[same].tolist())

    def find(self, texts: list[bytes]) -> dict[tuple[int, int], int]:
        """Edit distances by (text number, item number) for every item found."""
        codes, firsts = characters(texts)
        found = dict.fromkeys(self._copies(codes, firsts), 0)
        for text, k, start in chain(self._passages(codes, firsts) if self.edited else (),
                                    self._short_passages(codes, firsts)):
            if found.get((text, k)) == 0:
                continue
            limit = int(self.limits[k])
            i, j = max(firsts[text], start - 1), min(firsts[text + 1] + 1, start + int(self.lengths[k]) + 2 * limit + 2)
            passage = codes[i:j].tobytes().decode("utf-32-le")
            if (distance := edit_distance_within(self._pattern(k), passage)) <= limit:
                found[text, k] = min(distance, found.get((text, k), distance))
        return found


def _finders(benchmark: DataFrame, max_edits: float, recall: float) -> Iterator[LeakFinder]:
    """A finder for each block of items. Blocks are dealt by hash, so each has a bounded expected size."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = math.ceil(items.count() / ITEMS_AT_ONCE)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield LeakFinder([tuple(r) for r in part.collect()], max_edits, recall)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, recall: float = 0.95) -> DataFrame:
    """Documents that hold a benchmark item, in full and up to `max_edits` edits per character of it.

    Letter case, ASCII punctuation and spacing are ignored. Passages that share enough grams of characters with
    an item are checked by exact edit distance. `recall` is the chance that a copy with `max_edits` edits at
    random places shares enough of them; fewer edits leave more. An item under `EDITABLE` characters has to stand
    as whole words, and is always found within its share of edits, however short it is.

    Returns `doc_id`, `item_id`, `edits` and `similarity`, one row per row of `docs` and item found in it.
    Null texts hold nothing. Empty tables give an empty result. Extra columns are not read.
    """
    schema = "doc_id long, item_id long, edits int, similarity double"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    result = docs.sparkSession.createDataFrame([], schema)
    for finder in _finders(benchmark, max_edits, recall):
        shared = docs.sparkSession.sparkContext.broadcast(finder)

        def batches(parts: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in parts:
                ids = part.column(0).to_pylist()
                for first, texts in text_groups(utf8_texts(part.column(1))):
                    found = [(ids[first + t], *shared.value.items[k][:2], d)
                             for (t, k), d in shared.value.find(texts).items()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
                         pa.array([f[3] for f in found], pa.int32()),
                         pa.array([1 - f[3] / len(f[2]) for f in found], pa.float64())],
                        ["doc_id", "item_id", "edits", "similarity"])

        result = result.union(rows.mapInArrow(batches, schema))
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, recall: float = 0.95) -> DataFrame:
    """`docs` without the documents that `benchmark_leaks` reports."""
    for finder in _finders(benchmark, max_edits, recall):
        shared = docs.sparkSession.sparkContext.broadcast(finder)

        def clean(parts: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in parts:
                keep = np.ones(len(part), bool)
                for first, texts in text_groups(utf8_texts(part.column("text"))):
                    keep[[first + t for t, _ in shared.value.find(texts)]] = False
                yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
