"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.components import connected_components, spanning_links
from logsift.llm.rows import id_key, stored, text_key, utf8_texts

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Fingerprints in one leaf of the index, and in one of the nodes directly above single fingerprints.
LEAF, NODE = 1024, 32
#: Shingle hashes whose bits are counted at a time, which bounds memory on very long texts.
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text: a bit is set when over half of the shingle hashes have it.

    Words are runs of non-blank bytes after lower-casing A-Z. A text with fewer words than a shingle is
    one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        stretch = zip(starts[at: at + HASHES_AT_ONCE], ends[at: at + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[i:j], SEED) for i, j in stretch], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id`, `text_key` and the SimHash `fingerprint` (as a signed long) of every document."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            codes = np.fromiter((simhash(t, shingle_words) for t in utf8_texts(part.column(2))), np.uint64, len(part))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(codes.view(np.int64))],
                                             ["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return rows.mapInArrow(batches, "doc_id long, text_key long, fingerprint long")


def _gray_rank(code: Column) -> Column:
    """Position of a code in Gray order, shifted so that signed order is the order of ranks."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(2**63)))


def _common(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of codes: the bits on which all agree, and their values there."""
    ones = np.bitwise_and.reduce(codes, axis=-1)
    return ones | ~np.bitwise_or.reduce(codes, axis=-1), ones


def _nodes(codes: np.ndarray) -> np.ndarray:
    """Codes in rows of `NODE`; the last one repeats to fill its row."""
    return np.concatenate([codes, np.repeat(codes[-1:], -len(codes) % NODE)]).reshape(-1, NODE)


def close_pairs(left: np.ndarray, right: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of codes that differ in at most `max_distance` bits.

    Codes come in Gray order, so neighbours share most bits. Those shared bits are compared once per pair
    of nodes; the difference found there rules out whole nodes, and carries over to the single codes,
    which are compared on the remaining bits only.
    """
    a, b = _nodes(left), _nodes(right)
    (fixed_a, ones_a), (fixed_b, ones_b) = _common(a), _common(b)
    shared = fixed_a[:, None] & fixed_b[None, :]
    apart = np.bitwise_count((ones_a[:, None] ^ ones_b[None, :]) & shared)
    i, j = np.nonzero(apart <= max_distance)
    found = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(i), 256):
        u, v = i[at: at + 256], j[at: at + 256]
        rest = np.bitwise_count((a[u][:, :, None] ^ b[v][:, None, :]) & ~shared[u, v][:, None, None])
        n, x, y = np.nonzero(rest + apart[u, v][:, None, None] <= max_distance)
        found.append(np.stack([u[n] * NODE + x, v[n] * NODE + y]))
    x, y = np.concatenate(found, axis=1)
    real = (x < len(left)) & (y < len(right))
    return x[real], y[real]


def _leaves(codes: DataFrame, max_distance: int) -> DataFrame:
    """The leaves of the index: runs of codes in Gray order, once for each of `max_distance` + 1 rotations.

    Two codes within the distance agree on at least one of that many blocks of bits. Each rotation puts
    another block in front, so the two stand in the same run of equal leading bits there.
    """
    tables = max_distance + 1
    width = 64 // tables
    turned = [F.struct(F.lit(t).alias("turn"),
                       F.shiftleft("code", t * width).bitwiseOR(
                           F.shiftrightunsigned("code", 64 - t * width) if t else F.lit(0)).alias("turned"))
              for t in range(tables)]
    ranked = (codes.select("code", F.explode(F.array(*turned)).alias("t")).select("t.turn", "t.turned")
              .withColumn("rank", _gray_rank(F.col("turned"))))
    ordered = ranked.repartitionByRange("turn", "rank").sortWithinPartitions("turn", "rank")

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, held, part_no, serial = None, np.zeros(0, np.uint64), 0, 0

        def leaf(run: np.ndarray) -> pa.RecordBatch:
            nonlocal serial
            serial += 1
            fixed, ones = _common(run)
            ends = np.array([run[0], run[-1]]) >> np.uint64(64 - width)
            return pa.RecordBatch.from_pylist([{
                "leaf": (part_no << 32) + serial, "turn": turn, "first_run": int(ends[0]), "last_run": int(ends[1]),
                "fixed": int(fixed.astype(np.int64)), "ones": int(ones.astype(np.int64)), "codes": run.tobytes()}],
                schema=leaf_schema)

        for part in parts:
            turns = part.column(0).to_numpy()
            values = part.column(1).to_numpy().view(np.uint64)
            for t in np.unique(turns):
                if t != turn:
                    if len(held):
                        yield leaf(held)
                    turn, held = int(t), held[:0]
                part_no = part.column(2)[0].as_py()
                held = np.concatenate([held, values[turns == t]])
                while len(held) >= LEAF:
                    yield leaf(held[:LEAF])
                    held = held[LEAF:]
        if len(held):
            yield leaf(held)

    leaf_schema = pa.schema([("leaf", pa.int64()), ("turn", pa.int32()), ("first_run", pa.int64()),
                             ("last_run", pa.int64()), ("fixed", pa.int64()), ("ones", pa.int64()),
                             ("codes", pa.binary())])
    return stored(ordered.select("turn", "turned", F.spark_partition_id().alias("part_no")).mapInArrow(
        cut, "leaf long, turn int, first_run long, last_run long, fixed long, ones long, codes binary"), "leaves")


def code_links(codes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links `a`, `b` that connect all codes (distinct long column `code`) within the distance of each other.

    Every leaf is compared with itself and with the leaves that hold codes of the same leading bits, unless
    their common bits already differ too much. Only links that join something new leave a task, at most one
    for each code and pair of leaves.
    """
    leaves = _leaves(codes, max_distance)
    runs = leaves.select("*", F.explode(F.array_distinct(F.array("first_run", "last_run"))).alias("run"))
    left, right = runs.alias("l"), runs.alias("r")
    differing = F.col("l.ones").bitwiseXOR(F.col("r.ones")).bitwiseAND(F.col("l.fixed")).bitwiseAND(F.col("r.fixed"))
    across = (left.join(right, (F.col("l.turn") == F.col("r.turn")) & (F.col("l.run") == F.col("r.run"))
                        & (F.col("l.leaf") < F.col("r.leaf")) & (F.bit_count(differing) <= max_distance))
              .select("l.turn", F.col("l.codes").alias("a"), F.col("r.codes").alias("b")))
    width = 64 // (max_distance + 1)

    def link(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for turn, a, b in zip(*(c.to_pylist() for c in part.columns)):
                a = np.frombuffer(a, np.uint64)
                b = a if b is None else np.frombuffer(b, np.uint64)
                x, y = close_pairs(a, b, max_distance)
                both = a if b is a else np.concatenate([a, b])
                u, v = spanning_links(both, x, y if b is a else y + len(a))
                back = np.uint64(turn * width)
                u, v = ((c >> back | c << (np.uint64(64) - back) if turn else c).view(np.int64) for c in (u, v))
                yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["a", "b"])

    pairs = leaves.select("turn", F.col("codes").alias("a"), F.lit(None).cast("binary").alias("b")).union(across)
    return pairs.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most `max_distance` differing bits.

    Returns one row per document: `doc_id`, `fingerprint` (16 hex digits), `component_id` (the smallest
    `doc_id` reachable over any chain of links, the document's own included), `text_key` and `group_code`,
    which names the group even where no document has an id. Null and empty
    texts have fingerprint 0 and link like any other. Repeated rows give repeated results; a group in which
    every id is null has a null `component_id`. Copies meet as one fingerprint, so a group of any size costs
    one index entry. An empty table gives an empty result. Extra columns of `docs` are not read.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    codes = stored(prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first_id")), "codes")
    nodes = connected_components(code_links(codes.select("code"), max_distance))
    rooted = (codes.join(nodes, codes.code == nodes.node, "left")
              .select("code", "first_id", F.coalesce("root", "code").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = rooted.join(lowest, "root").select("code", "component_id", F.col("root").alias("group_code"))
    return prints.join(grouped, prints.fingerprint == grouped.code).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
        "text_key", "group_code")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                  max_distance: int = MAX_DISTANCE) -> DataFrame:
    """`docs` with one document of each near-duplicate group, the one with the smallest id.

    Of rows that share this id, one stays. A document without an id stays only if its whole group has none.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), id_key().alias("id_key"), "text_key"))
    kept = (groups.groupBy("group_code").agg(first.alias("first"))
            .select(F.col("first.id_key").alias("kept_id"), F.col("first.text_key").alias("kept_text")))
    keyed = docs.withColumns({"__id_key": id_key(), "__text_key": text_key()})
    return (keyed.join(kept, (F.col("__id_key") == F.col("kept_id")) & (F.col("__text_key") == F.col("kept_text")),
                       "left_semi")
            .dropDuplicates(["__id_key", "__text_key"]).drop("__id_key", "__text_key"))
