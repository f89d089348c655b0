"""Near-duplicate documents by b-bit MinHash signatures, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.components import connected_components, spanning_links
from logsift.llm.rows import id_key, stored, text_key, utf8_texts
from logsift.llm.words import mix
from logsift.plans.workspace import cut_lineage

SHINGLE_WORDS = 3
#: Percent of the union of two shingle sets that must be common to link their documents.
SIMILARITY = 85
#: Bands of a signature and minima in each. At 85 % similarity two sets share no band once in 120,000 pairs.
BANDS, ROWS = 20, 5
#: Low bits kept of each minimum.
BITS = 2
#: Standard errors below the wanted similarity at which an estimate still counts as close.
MARGIN = 4.5
#: Sets of one bucket that are estimated against each other at a time.
LEAF = 2048
#: Documents, and bytes of their text, that are confirmed against each other at a time. A longer text stands alone.
BLOCK_DOCS, BLOCK_BYTES = 512, 1 << 24

_RANDOM = np.random.default_rng(20)
_FLIPS = _RANDOM.integers(0, 2**64, BANDS * ROWS, np.uint64)
_FACTORS = _RANDOM.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, k: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of `k` words. Fewer words are one run; no words give none.

    Words are runs of non-blank bytes after lower-casing A-Z.
    """
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in text.lower().split()], np.uint64)
    if not len(words):
        return words
    k = min(k, len(words))
    runs = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        runs = mix(runs ^ words[i: len(runs) + i]) + np.uint64(1)
    return np.unique(runs)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of a set under each of the random orders."""
    lowest = np.full(len(_FLIPS), 2**64 - 1, np.uint64)
    for at in range(0, len(hashes), 1024):
        np.minimum(lowest, ((hashes[at: at + 1024, None] ^ _FLIPS) * _FACTORS).min(axis=0), out=lowest)
    return lowest


def packed(lowest: np.ndarray) -> bytes:
    """The low `BITS` bits of each minimum, one plane of bits after the other."""
    planes = lowest[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None] & np.uint64(1)
    return np.packbits(planes.astype(np.uint8), axis=1).tobytes()


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of every packed signature in `left` with every one in `right` (rows of bytes).

    Minima of different sets agree in their low bits by chance once in 2 ** `BITS`; the share of equal ones is
    corrected for that.
    """
    width = left.shape[1] // BITS
    differing = np.zeros((len(left), len(right)), np.uint16)
    for byte in range(width):
        apart = left[:, byte, None] ^ right[None, :, byte]
        for plane in range(1, BITS):
            apart |= left[:, plane * width + byte, None] ^ right[None, :, plane * width + byte]
        differing += np.bitwise_count(apart)
    chance = 0.5**BITS
    return ((1 - differing / len(_FLIPS)) - chance) / (1 - chance)


def least_estimate(similarity: int = SIMILARITY) -> float:
    """The lowest estimate at which two sets may still reach the wanted similarity."""
    chance = 0.5**BITS
    equal = chance + (1 - chance) * similarity / 100
    return similarity / 100 - MARGIN * (equal * (1 - equal) / len(_FLIPS)) ** 0.5 / (1 - chance)


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The number of shingles, a 128-bit hash of the shingle set, the packed signature and the bands of each row."""
    names = ["doc_id", "id_key", "text_key", "n_bytes", "n_shingles", "set_high", "set_low", "signature", "bands"]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes, sets, packs, bands = [], [], [], []
            for text in utf8_texts(part.column(4)):
                hashes = shingles(text, shingle_words)
                lowest = minima(hashes)
                sizes.append(len(hashes))
                sets.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                packs.append(packed(lowest))
                key = np.arange(BANDS, dtype=np.uint64)
                for row in lowest.reshape(BANDS, ROWS).T:
                    key = mix(key ^ row) + np.uint64(1)
                bands.append(key.view(np.int64))
            halves = np.frombuffer(b"".join(sets), "<i8").reshape(-1, 2)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS),
                                             pa.array(np.concatenate([np.zeros(0, np.int64), *bands])))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:4], pa.array(sizes, pa.int64()), pa.array(halves[:, 0].copy()),
                 pa.array(halves[:, 1].copy()), pa.array(packs, pa.binary()), lists], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), id_key().alias("id_key"),
                       text_key().alias("text_key"), F.octet_length("text").cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(batches, "doc_id long, id_key long, text_key long, n_bytes long, n_shingles long, "
                                    "set_high long, set_low long, signature binary, bands array<long>")


def close_sets(sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Links `a`, `b` that join all sets (`node`, `signature`, `bands`) which share a band and look similar enough.

    Bucket members are sorted by band and node over all partitions, so a hot bucket spreads over several. Within a
    task, buckets are estimated against themselves. A bucket that doesn't fit one leaf, or that goes on in another
    partition, is joined as a whole instead: the links name groups to confirm, never results.
    """
    lowest = least_estimate(similarity)
    rows = sets.select(F.explode("bands").alias("band"), "node", "signature")
    ordered = cut_lineage(rows.repartitionByRange("band", "node").sortWithinPartitions("band", "node"))
    ordered = ordered.withColumn("part_no", F.spark_partition_id())

    def ends(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for part in parts:
            if len(part):
                first = first or part.slice(0, 1)
                last = part.slice(len(part) - 1)
        if first:
            yield from (first, last)

    firsts: dict[int, int] = {}
    seen: dict[int, set] = {}
    for part_no, band, node in sorted(map(tuple, ordered.select("part_no", "band", "node").mapInArrow(
            ends, "part_no int, band long, node long").collect())):
        firsts[band] = min(node, firsts.get(band, node))
        seen.setdefault(band, set()).add(part_no)
    # two bands for each partition at most; the first node of a split band ties its parts together
    split = {band: firsts[band] for band, parts in seen.items() if len(parts) > 1}

    def links(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def link(band: int, nodes: np.ndarray, signs: np.ndarray, hub: int | None) -> pa.RecordBatch | None:
            if hub is not None:
                nodes = nodes[nodes != hub]
                a, b = nodes, np.full(len(nodes), hub)
            elif len(nodes) > 1:
                x, y = np.nonzero(np.triu(estimated_similarity(signs, signs) >= lowest, 1))
                a, b = spanning_links(nodes, x, y)
            else:
                return None
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        band, held, hub = None, [], None

        def done() -> pa.RecordBatch | None:
            return link(band, np.concatenate([n for n, _ in held]), np.concatenate([s for _, s in held]), hub)

        for part in parts:
            bands, nodes = part.column(0).to_numpy(), part.column(1).to_numpy()
            width = len(part.column(2)[0].as_py()) if len(part) else 1
            signs = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(-1, width)
            cuts = np.concatenate(([0], np.nonzero(bands[1:] != bands[:-1])[0] + 1, [len(bands)]))
            for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if i == j:
                    continue
                if bands[i] != band:
                    if held and (found := done()):
                        yield found
                    band, held, hub = int(bands[i]), [], split.get(int(bands[i]))
                held.append((nodes[i:j], signs[i:j]))
                if sum(len(n) for n, _ in held) > LEAF:
                    hub = int(held[0][0][0]) if hub is None else hub
                    yield done()
                    held = []
        if held and (found := done()):
            yield found

    return ordered.select("band", "node", "signature").mapInArrow(links, "a long, b long").distinct()


def confirmed_pairs(left: list[np.ndarray], right: list[np.ndarray],
                    similarity: int = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of shingle sets that reach `similarity` percent, counted on the whole sets."""
    sizes = np.array([len(s) for s in (*left, *right)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, name, times = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    shared = times[name] > 1
    owner, column = owner[shared], column[name[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        i, j = np.searchsorted(column, [first, first + 4096])
        held = np.zeros((len(sizes), min(4096, int(column[-1]) + 1 - first)), np.float32)
        held[owner[i:j], column[i:j] - first] = 1
        common += held[: len(left)] @ held[len(left):].T
    common = common.astype(np.int64)
    union = sizes[: len(left), None] + sizes[None, len(left):] - common
    return np.nonzero((100 * common >= similarity * union) & (common > 0))


def _dealt(members: DataFrame) -> DataFrame:
    """`members` (with `family`, `node`, `n_bytes`) with the block of their family they go to. Blocks stay small."""
    size = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_bytes") / BLOCK_BYTES), F.lit(1)).alias("blocks"))
    return members.join(size, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).drop("blocks")


def _gathered(members: DataFrame) -> DataFrame:
    """One row per block: `family`, `block`, `nodes`, `texts`."""
    return (members.groupBy("family", "block").agg(F.collect_list(F.struct("node", "text")).alias("held"))
            .select("family", "block", F.col("held.node").alias("nodes"), F.col("held.text").alias("texts")))


def _compared(pairs: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Links between the documents of paired blocks that join the same documents as all confirmed pairs do."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in range(len(part)):
                a, b = (part.column(i)[row].values.to_numpy() for i in (0, 2))
                left = [shingles(t, shingle_words) for t in utf8_texts(part.column(1)[row].values)]
                same = np.array_equal(a, b)
                right = left if same else [shingles(t, shingle_words) for t in utf8_texts(part.column(3)[row].values)]
                x, y = confirmed_pairs(left, right, similarity)
                u, v = spanning_links(np.concatenate([a, b]), x, y if same else y + len(a))
                yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["a", "b"])

    return pairs.mapInArrow(batches, "a long, b long").where("a <> b")


def _paired(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    return left.alias("l").join(right.alias("r"), (F.col("l.family") == F.col("r.family")) & condition).select(
        "l.nodes", "l.texts", F.col("r.nodes").alias("other_nodes"), F.col("r.texts").alias("other_texts"))


def confirmed_links(members: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Links that join all members (`family`, `block`, `node`, `text`) whose shingle sets reach `similarity` percent.

    Each block of a family is compared with itself and with the family's first block. Whoever isn't in the family's
    largest group by then is compared with every block. That settles all pairs that could still join two groups,
    without comparing all members of the largest group with each other.
    """
    blocks = stored(_gathered(members), "blocks")
    alone = blocks.select("nodes", "texts", F.col("nodes").alias("other_nodes"), F.lit(None).cast("array<string>")
                          .alias("other_texts"))
    first = _paired(blocks, blocks, F.expr("r.block = 0 and l.block <> 0"))
    links = stored(_compared(alone.union(first), shingle_words, similarity), "confirmed-links")
    large = blocks.where("block > 0").select("family").distinct()
    if large.isEmpty():
        return links
    large = stored(blocks.join(large, "family", "left_semi"), "large-families")
    nodes = large.select("family", F.explode("nodes").alias("member"))
    groups = nodes.join(connected_components(links), F.col("member") == F.col("node"), "left").select(
        "family", "member", F.coalesce("root", "member").alias("root"))
    largest = (groups.groupBy("family", "root").count()
               .groupBy("family").agg(F.max_by("root", F.struct("count", "root")).alias("largest")))
    rest = groups.join(largest, "family").where("root <> largest").select("member")
    texts = large.select("family", F.explode(F.arrays_zip("nodes", "texts")).alias("m")).select(
        "family", F.col("m.nodes").alias("node"), F.col("m.texts").alias("text"))
    rest = texts.join(rest, F.col("node") == F.col("member"), "left_semi")
    others = _gathered(_dealt(rest.withColumn("n_bytes", F.octet_length("text"))))
    return links.union(_compared(_paired(others, large, F.lit(True)), shingle_words, similarity))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose sets of distinct word shingles are linked by at least `similarity` percent.

    Equal sets are handled once. Sets that share a band of minima are candidates, their b-bit signatures rule out
    most false ones, and the rest are confirmed on whole sets.

    Returns one row per row of `docs`: `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` reachable over
    any chain of links, the document's own included) and `kept`, true for the document that gives a group its id.
    Null, empty and blank texts have no shingles and link with nothing. Repeated rows give repeated results. In a
    group in which every id is null, `component_id` is null and all are kept. An empty table gives an empty result.
    Extra columns of `docs` are not read.
    """
    prints = stored(signatures(docs, shingle_words), "signatures")
    sets = stored(prints.where("n_shingles > 0").groupBy("set_high", "set_low").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("id_key", "text_key", "n_bytes")).alias("example"),
        F.min("signature").alias("signature"), F.min("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "sets")
    families = connected_components(close_sets(sets, similarity)).select(F.col("node").alias("member"),
                                                                        F.col("root").alias("family"))
    wanted = _dealt(sets.join(families, F.col("node") == F.col("member"))
                    .select("family", "node", "example.*"))
    texts = docs.select(id_key().alias("id_key"), text_key().alias("text_key"), "text")
    members = texts.join(wanted, ["id_key", "text_key"]).dropDuplicates(["id_key", "text_key"])
    nodes = connected_components(confirmed_links(members, shingle_words, similarity)).withColumnRenamed("node", "linked")
    rooted = sets.join(nodes, F.col("node") == F.col("linked"), "left").select(
        "set_high", "set_low", "first_id", F.coalesce("root", "node").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("lowest"))
    found = rooted.join(lowest, "root").select("set_high", "set_low", "lowest")
    own = prints.join(found, ["set_high", "set_low"], "left")
    return own.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("lowest"))
                      .otherwise(F.col("doc_id")).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
