"""Removal of long byte strings that stand more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.rows import id_key, stored, text_key, utf8_texts
from logsift.llm.words import prefix_sums, stretch_hashes

#: Starts of strings whose anchors are sought at a time, which bounds memory on very long texts.
STARTS_AT_ONCE = 1 << 22
#: Strings around one anchor's text that a task compares by itself. Those of a more common anchor are sorted by all tasks.
STRINGS_AT_ONCE = 1 << 18
_KEY = ["id_key", "text_key"]


def gram_length(length: int) -> int:
    return max(1, length // 4)


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of every string of `length` bytes: of the grams of a quarter of that length, the one with the least hash.

    Equal strings have their anchors at the same offset, wherever they stand. Returns each anchor's position and the
    first and last start of the strings that it belongs to. Neighbouring strings mostly share one.
    """
    gram, parts = gram_length(length), []
    wide = length - gram + 1
    for at in range(0, len(text) - length + 1, STARTS_AT_ONCE):
        data = np.frombuffer(text[at: at + STARTS_AT_ONCE + length - 1], np.uint8)
        starts = np.arange(len(data) - gram + 1)
        # The low bits hold the position, so that the first of equal grams counts.
        keys = stretch_hashes(prefix_sums(data), starts, starts + gram) >> np.uint64(24) << np.uint64(24)
        keys |= starts.astype(np.uint64)
        rows = np.append(keys, np.full(-len(keys) % wide, 2**64 - 1, np.uint64)).reshape(-1, wide)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(data) - length + 1
        least = np.minimum(behind[:n], ahead[wide - 1: wide - 1 + n]) & np.uint64((1 << 24) - 1)
        first = np.nonzero(np.append(True, least[1:] != least[:-1]))[0]
        parts.append((least[first].astype(np.int64) + at, first + at, np.append(first[1:], n) - 1 + at))
    return tuple(np.concatenate(c) for c in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3


def _names(strings: list[bytes]) -> np.ndarray:
    """128-bit hashes of strings, in rows of two halves."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, strings)), np.int64).reshape(-1, 2)


def _repeated(named: DataFrame) -> DataFrame:
    """The rows whose `name` and `check` stand more than once.

    Names are sorted, not collected, so a task holds one batch and the row before it.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, last = None, None  # the row before this batch, if it isn't out yet, and its name
        for part in parts:
            if not len(part):
                continue
            names = np.stack([part.column("name").to_numpy(), part.column("check").to_numpy()], axis=1)
            same = np.concatenate([[last is not None and bool((names[0] == last).all())],
                                   (names[1:] == names[:-1]).all(axis=1)])
            if same[0] and waiting is not None:
                yield waiting
            again = same | np.append(same[1:], False)
            if again.any():
                yield part.filter(pa.array(again))
            waiting, last = None if again[-1] else part.slice(len(part) - 1), names[-1]

    ordered = named.repartition("name", "check").sortWithinPartitions("name", "check")
    return ordered.mapInArrow(batches, named.schema)


def _joined(spans: DataFrame) -> DataFrame:
    """The union of each document's spans (`start`, `end`): one row with the sorted lists `starts` and `ends`.

    Spans are sorted and joined as they pass, so a list holds no more than the gaps between them.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = [*_KEY, "start", "end"], np.zeros((0, 4), np.int64)
        for part in parts:
            rows = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in part.columns], axis=1)])
            if len(rows):
                document = np.append(0, np.cumsum((rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
                reached = np.maximum.accumulate(document << 40 | rows[:, 3])
                first = np.nonzero(np.append(True, reached[:-1] < (document << 40 | rows[:, 2])[1:]))[0]
                joined = rows[first]
                joined[:, 3] = reached[np.append(first[1:], len(rows)) - 1] & (1 << 40) - 1
                held = joined[-1:]
                yield pa.RecordBatch.from_arrays([pa.array(c.copy()) for c in joined[:-1].T], names)
        yield pa.RecordBatch.from_arrays([pa.array(c.copy()) for c in held.T], names)

    ordered = spans.select(*_KEY, "start", "end").repartition(*_KEY).sortWithinPartitions(*_KEY, "start", "end")
    whole = ordered.mapInArrow(batches, "id_key long, text_key long, start long, end long")
    return whole.groupBy(*_KEY).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("s")).select(
        *_KEY, F.col("s.start").alias("starts"), F.col("s.end").alias("ends"))


def _anchor_names(rows: DataFrame, length: int) -> DataFrame:
    """One row per anchor: the name of its gram, and the first and last start of its strings."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, texts = part.column(0).to_numpy(), part.column(1).to_numpy()
            for number, text in enumerate(utf8_texts(part.column(2))):
                at, first, last = anchors(text, length)
                names = _names([text[i: i + gram_length(length)] for i in at.tolist()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[:, 0].copy()), pa.array(np.zeros(len(at), np.int8)),
                     pa.array(np.full(len(at), ids[number])), pa.array(np.full(len(at), texts[number])),
                     pa.array(first), pa.array(last)], ["name", "check", *_KEY, "first", "last"])

    return rows.mapInArrow(batches, "name long, check byte, id_key long, text_key long, first long, last long")


def _compared(contexts: DataFrame, length: int) -> DataFrame:
    """Spans of strings that repeat among the `context`s of the same anchor `name`, which come sorted.

    Strings that a task can't judge by itself come out with their `name` and `check`, for all tasks to sort.
    """
    names = ["name", "check", *_KEY, "start", "end"]

    def rows(places: np.ndarray, named: np.ndarray | None = None) -> pa.RecordBatch:
        halves = [pa.nulls(len(places), pa.int64())] * 2 if named is None else [pa.array(c.copy()) for c in named.T]
        return pa.RecordBatch.from_arrays([*halves, *(pa.array(c.copy()) for c in places.T)], names)

    def strings(held: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        counts = np.array([len(c) - length + 1 for *_, c in held])
        places = np.repeat(np.array([(i, t, f, f + length) for i, t, f, _ in held], np.int64), counts, axis=0)
        places[:, 2:] += (np.arange(len(places)) - np.repeat(np.cumsum(counts) - counts, counts))[:, None]
        return places, _names([c[i: i + length] for *_, c in held for i in range(len(c) - length + 1)])

    def judged(held: list[tuple]) -> pa.RecordBatch:
        places, named = strings(held)
        order = np.lexsort(named.T)
        same = (named[order[1:]] == named[order[:-1]]).all(axis=1)
        found = np.sort(order[np.append(same, False) | np.append(False, same)])
        # Strings that start side by side give one span.
        runs = places[found]
        first = np.nonzero(np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1) | (np.diff(runs[:, 2]) != 1)))[0]
        spans = runs[first] if len(runs) else runs
        spans[:, 3] = runs[np.append(first[1:], len(runs)) - 1, 3] if len(runs) else 0
        return rows(spans)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, name, common, previous = [], 0, None, False, None
        for part in parts:
            copies = []
            for this, id_, text, first, context in zip(*(c.to_pylist() for c in part.columns)):
                if this != name:
                    # Different anchors have no strings in common, so several are judged together.
                    if held and common:
                        yield rows(*strings(held))
                    if common or size > STRINGS_AT_ONCE // 4:
                        if held and not common:
                            yield judged(held)
                        held, size = [], 0
                    name, common, previous = this, False, None
                if previous is not None and context == previous[3]:
                    copies += [(i, t, f, f + len(context)) for i, t, f, _ in (previous, (id_, text, first, None))]
                    continue
                previous = (id_, text, first, context)
                held.append(previous)
                size += len(context) - length + 1
                if size > STRINGS_AT_ONCE:
                    yield rows(*strings(held))
                    held, size, common = [], 0, True
            yield rows(np.array(copies, np.int64).reshape(-1, 4))
        if held:
            yield rows(*strings(held)) if common else judged(held)

    ordered = contexts.repartition("name").sortWithinPartitions("name", "context")
    return ordered.select("name", *_KEY, "first", "context").mapInArrow(
        batches, "name long, check long, id_key long, text_key long, start long, end long")


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove each byte covered by a string of `length` bytes that also starts anywhere else.

    Every string has an anchor that depends on its bytes alone, so equal strings meet at equal anchors. First only the
    anchors' names are brought together, about one for 150 strings. Around those that stand more than once, the text
    is cut out and its strings are compared. Strings are judged on the input, overlaps count, and no string crosses a
    document.

    Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans` (runs of removed bytes), `kept` (the remaining bytes)
    and `kept_sha256`, one row per row of `docs`. Null texts count as empty. Repeated rows are copies of each
    other. An empty table gives an empty result. Extra columns are not read.
    """
    if length < 1:
        raise ValueError("strings must have at least one byte")
    rows = docs.select(id_key().alias("id_key"), text_key().alias("text_key"), "text")
    places = _repeated(_anchor_names(rows.where(F.octet_length("text") >= length), length))
    by_document = places.groupBy(*_KEY).agg(F.collect_set(F.struct("first", "last", "name")).alias("anchors"))
    suspects = rows.join(by_document, _KEY).select(*_KEY, "text", "anchors")

    def cut_out(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, texts = part.column(0).to_numpy(), part.column(1).to_numpy()
            for number, text in enumerate(utf8_texts(part.column(2))):
                found = part.column(3)[number].values
                first, last, name = (found.field(i) for i in range(3))
                pieces = [text[i: j + length] for i, j in zip(first.to_pylist(), last.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [name, pa.array(np.full(len(name), ids[number])), pa.array(np.full(len(name), texts[number])),
                     first, pa.array(pieces, pa.binary())], ["name", *_KEY, "first", "context"])

    contexts = suspects.mapInArrow(cut_out, "name long, id_key long, text_key long, first long, context binary")
    compared = stored(_compared(contexts, length), "repeated-strings")
    common = _repeated(compared.where("name is not null"))
    removed = _joined(compared.where("name is null").union(common))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            out = []
            for text, starts, stops in zip(utf8_texts(batch.column(1)), *(c.to_pylist() for c in batch.columns[2:])):
                starts, stops = starts or [], stops or []
                kept = b"".join(text[i:j] for i, j in zip([0, *stops], [*starts, len(text)]))
                out.append((len(text), len(text) - len(kept), len(starts), kept, hashlib.sha256(kept).hexdigest()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", id_key().alias("id_key"),
                        text_key().alias("text_key"))
    return keyed.join(removed, _KEY, "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
