"""Removal of lines that many documents share."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.rows import id_key, stored, text_key, utf8_texts
from logsift.plans.workspace import cut_lineage

BLANKS = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes:
    """What makes lines the same: their text without blanks at the ends, A-Z in lower case."""
    return line.strip(BLANKS).lower()


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line whose key is long enough: a 128-bit key hash, the document and the position.

    `first` marks a key's first line in its document, so a sum of it counts documents.
    """
    names = ["high", "low", "id_key", "text_key", "position", "first"]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, texts = part.column(0).to_numpy(), part.column(1).to_numpy()
            for row, text in enumerate(utf8_texts(part.column(2))):
                keys = [(i, k) for i, line in enumerate(text.split(b"\n")) if len(k := line_key(line)) >= min_chars
                        and (min_chars < 2 or len(k.decode()) >= min_chars)]
                if not keys:
                    continue
                halves = np.frombuffer(b"".join(xxhash.xxh3_128_digest(k) for _, k in keys), ">i8").astype("<i8")
                halves = halves.reshape(-1, 2)
                first = np.zeros(len(keys), np.int8)
                first[np.unique(halves, axis=0, return_index=True)[1]] = 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.ascontiguousarray(halves[:, 0])), pa.array(np.ascontiguousarray(halves[:, 1])),
                     pa.array(np.full(len(keys), ids[row])), pa.array(np.full(len(keys), texts[row])),
                     pa.array(np.array([i for i, _ in keys], np.int32)), pa.array(first)], names)

    rows = docs.select(id_key().alias("id_key"), text_key().alias("text_key"), "text")
    return rows.mapInArrow(batches, "high long, low long, id_key long, text_key long, position int, first byte")


def _runs(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key hashes of sorted rows, the start of each run of equal ones, and the documents in each run."""
    keys = np.stack([part["high"].to_numpy(), part["low"].to_numpy()], axis=1)
    starts = np.concatenate(([0], np.nonzero((keys[1:] != keys[:-1]).any(axis=1))[0] + 1))
    return keys, starts, np.add.reduceat(part["first"].to_numpy().astype(np.int64), starts)


def _end_counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last key of a sorted partition and how many of its documents hold them."""
    ends: list[list] = []
    for part in parts:
        if not len(part):
            continue
        keys, starts, counts = _runs(part)
        for at in sorted({0, len(starts) - 1}):
            key = keys[starts[at]].tolist()
            if ends and ends[-1][1] == key:
                ends[-1][2] += int(counts[at])
            else:
                ends[1:] = [[part["part_no"][0].as_py(), key, int(counts[at])]]
    if ends:
        yield pa.RecordBatch.from_arrays(
            [pa.array([e[0] for e in ends], pa.int32()), pa.array([e[1][0] for e in ends], pa.int64()),
             pa.array([e[1][1] for e in ends], pa.int64()), pa.array([e[2] for e in ends], pa.int64())],
            ["part_no", "high", "low", "docs"])


def _common_rows(parts: Iterator[pa.RecordBatch], min_docs: int, keep_first: bool, total: dict[tuple, int],
                 first_part: dict[tuple, int]) -> Iterator[pa.RecordBatch]:
    """The rows of a sorted partition whose keys are common, less each key's first occurrence if that stays.

    Batches are read one after the other. Of the key still open at the end of one, only its count and first
    place are carried over, and its rows as long as fewer than `min_docs` documents hold it. `total` and
    `first_part` tell of the keys that other partitions may hold too.
    """
    place_of = ["id_key", "text_key", "position"]
    held, open_key, open_docs, open_place = None, None, 0, None
    for part in parts:
        if not len(part):
            continue
        rows = pa.Table.from_batches([part])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        keys, starts, counts = _runs(rows)
        places = np.stack([rows[c].to_numpy().astype(np.int64) for c in place_of])
        firsts, spares = places[:, starts], np.full(len(starts), keep_first)
        if tuple(keys[0].tolist()) == open_key:  # its earlier rows are decided
            counts[0] += open_docs
            firsts[:, 0] = open_place
        open_key, open_docs, open_place = tuple(keys[-1].tolist()), int(counts[-1]), firsts[:, -1].copy()
        for i in {0, len(starts) - 1}:
            key = tuple(keys[starts[i]].tolist())
            if key in total:
                counts[i] = total[key]
                spares[i] &= first_part[key] == part["part_no"][0].as_py()
        run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
        drop = counts[run] >= min_docs
        if keep_first:  # equal rows share the first occurrence
            drop &= ~(spares[run] & (places == firsts[:, run]).all(axis=0))
        yield from rows.select(place_of).filter(pa.array(drop)).combine_chunks().to_batches()
        held = None
        if counts[-1] < min_docs:
            held, open_key = rows.slice(int(starts[-1])).combine_chunks(), None


def keep_bitmaps(docs: DataFrame, min_docs: int = 2, keep_first: bool = True, min_chars: int = 1) -> DataFrame:
    """Which lines of each document stay when a line found in `min_docs` documents or more is removed.

    Line hashes are range-partitioned with document and position as secondary order, so a very common line
    spreads over several partitions. Each partition is then read in order, one batch at a time. Only its first and last key can
    continue elsewhere; their counts, two for each partition, are added up on the driver and sent back.
    `keep_first` leaves each line's first occurrence in that order in place.

    Returns `id_key`, `text_key` and `dropped`, a zlib-compressed bitmap with a set bit for each dropped
    line, for the documents that lose any. Keys with fewer than `min_chars` characters are never removed.
    """
    order = ["high", "low", "id_key", "text_key", "position"]
    lines = stored(_hashed_lines(docs, min_chars), "lines")
    ordered = cut_lineage(lines.repartitionByRange(*order).sortWithinPartitions(*order))
    ordered = ordered.withColumn("part_no", F.spark_partition_id())

    total, first_part = {}, {}
    for part_no, high, low, n in sorted(ordered.mapInArrow(_end_counts, "part_no int, high long, low long, docs long").collect()):
        total[high, low] = total.get((high, low), 0) + n
        first_part.setdefault((high, low), part_no)

    def dropped(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _common_rows(parts, min_docs, keep_first, total, first_part)

    positions = ordered.mapInArrow(dropped, "id_key long, text_key long, position int")

    @F.pandas_udf("binary")
    def bitmap(lists):
        def pack(positions) -> bytes:
            bits = np.zeros(max(positions) + 1, np.uint8)
            bits[np.asarray(positions)] = 1
            return zlib.compress(np.packbits(bits).tobytes(), 1)
        return lists.map(pack)

    return (positions.groupBy("id_key", "text_key").agg(F.collect_set("position").alias("positions"))
            .select("id_key", "text_key", bitmap("positions").alias("dropped")))


def without_common_lines(docs: DataFrame, min_docs: int = 2, keep_first: bool = True,
                         min_chars: int = 1) -> DataFrame:
    """Remove common lines (see `keep_bitmaps`) and return each document's remaining text with its counts.

    Returns `doc_id`, `n_lines`, `n_dropped`, `kept_text` and `kept_sha256`, one row per row of `docs`. Lines
    end at a line feed; a null or empty text is one empty line. Every row counts as a document of its own,
    repeated rows too. An empty table gives an empty result. Extra columns of `docs` are not read.
    """
    maps = keep_bitmaps(docs, min_docs, keep_first, min_chars)
    keyed = docs.select("doc_id", "text", id_key().alias("id_key"), text_key().alias("text_key"))
    joined = keyed.join(maps, ["id_key", "text_key"], "left").select(F.col("doc_id").cast("long"), "text", "dropped")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            lines_in, lost, texts, digests = [], [], [], []
            for text, packed in zip(utf8_texts(part.column(1)), part.column(2).to_pylist()):
                lines, gone = text.split(b"\n"), 0
                if packed:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=len(lines))
                    gone = int(bits.sum())
                    text = b"\n".join(line for line, bit in zip(lines, bits.tolist()) if not bit)
                lines_in.append(len(lines))
                lost.append(gone)
                texts.append(text)
                digests.append(hashlib.sha256(text).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(lines_in, pa.int64()), pa.array(lost, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_text", "kept_sha256"])

    return joined.mapInArrow(batches, "doc_id long, n_lines long, n_dropped long, kept_text string, kept_sha256 string")
