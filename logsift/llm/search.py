"""Exact ranked word search of a set of queries over all documents, with bounds on whole groups of both."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.rows import stored, utf8_texts
from logsift.llm.words import WORD_BYTES

#: Items in a node of their hierarchy; documents in a leaf of theirs, and in the node above.
ITEMS, LEAF, NODE = 16, 32, 1024
#: Bytes of item text that are searched together, which bounds what every task holds of the items.
ITEM_BYTES = 1 << 23
#: One document in so many, chosen by its text, gives the scores below which no result can lie.
PILOT = 64
#: Sorts after every id; stands for a missing one.
LAST = 2**63 - 1

_WORD_TABLE = bytes(b or 32 for b in WORD_BYTES.tolist())


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_WORD_TABLE).split()


def term_weight(n_docs: int, doc_frequency: int) -> int:
    """Weight of a term in thousandths: the logarithm of how rare it is."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_frequency + 1)))


def saturated(counts: np.ndarray, length: int, n_docs: int, total_length: int) -> np.ndarray:
    """What a term's occurrences are worth in a text of `length` terms: ever less for more, and less in long texts."""
    relative = 50 + 50 * length * n_docs // total_length
    return 10**9 * counts // (1000 * counts + 20 * relative)


def _found(text: bytes, vocabulary: dict[bytes, int]) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of terms in a text, and which of the vocabulary it holds how often."""
    words = terms(text)
    known = [i for i in map(vocabulary.get, words) if i is not None]
    return len(words), *np.unique(np.array(known, np.int64), return_counts=True)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the runs that begin at `starts`, over the last axis. No run is empty."""
    return np.add.reduceat(values, starts, axis=-1)


def _runs(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([len(x) for x in lists])
    return np.concatenate(lists), np.concatenate(([0], ends[:-1]))


class Search:
    """Keeps the `k` best documents of every item while documents pass in groups.

    `items` holds the vocabulary numbers of each item's terms, at least one each. Documents that score under `least`
    for an item are of no interest to it.
    """

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, k: int, least: np.ndarray):
        order = sorted(range(len(items)), key=lambda i: items[i][np.argsort(weights[items[i]])][:8].tolist())
        self.order, self.weights, self.k = np.array(order), weights, k
        self.items = [items[i] for i in order]
        self.nodes = [np.unique(np.concatenate(self.items[i: i + ITEMS])) for i in range(0, len(items), ITEMS)]
        self.node_terms, self.node_starts = _runs(self.nodes)
        self.least = np.maximum(least[self.order], 1)  # the score that an item's next result has to reach
        self.weakest = np.minimum.reduceat(self.least, np.arange(0, len(items), ITEMS))
        self.best = [np.zeros(0, np.int64)] * 3
        self.fresh: list[tuple[np.ndarray, ...]] = []
        self.column = np.full(len(weights), -1)

    def add(self, docs: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
        """Search documents, each given as its id, its vocabulary terms and what these are worth in it."""
        docs = [(d, t, v) for d, t, v in docs if len(t)]
        docs.sort(key=lambda doc: int(doc[1][doc[2].argmax()]))  # documents with the same strongest term stand together
        leaves = [docs[i: i + LEAF] for i in range(0, len(docs), LEAF)]
        for at in range(0, len(leaves), NODE // LEAF):
            group = leaves[at: at + NODE // LEAF]
            open_nodes = self._reached(np.arange(len(self.nodes)), [d for leaf in group for d in leaf])
            for leaf in group if len(open_nodes) else []:
                near = self._reached(open_nodes, leaf)
                if len(near):
                    self._score(near, leaf)
        if sum(len(f[0]) for f in self.fresh) > max(4096, len(self.best[0])):
            self._settle()

    def _maxima(self, docs: list[tuple]) -> np.ndarray:
        """The greatest worth that each term has in any of the documents."""
        greatest = np.zeros(len(self.weights), np.int64)
        for _, held, worth in docs:
            greatest[held] = np.maximum(greatest[held], worth)
        return greatest

    def _reached(self, nodes: np.ndarray, docs: list[tuple]) -> np.ndarray:
        """Item nodes for which some document of the group may still give a result.

        No item of a node scores more than all terms of the node together at their greatest worth in the group.
        """
        greatest = self._maxima(docs)
        if len(nodes) == len(self.nodes):
            bounds = _sums(greatest[self.node_terms], self.node_starts)
        else:
            bounds = np.array([greatest[self.nodes[n]].sum() for n in nodes.tolist()], np.int64)
        return nodes[bounds >= self.weakest[nodes]]

    def _score(self, nodes: np.ndarray, docs: list[tuple]) -> None:
        greatest = self._maxima(docs)
        items = (nodes[:, None] * ITEMS + np.arange(ITEMS)).ravel()
        items = items[items < len(self.items)]
        held, starts = _runs([self.items[i] for i in items.tolist()])
        items = items[_sums(greatest[held], starts) >= self.least[items]]
        if not len(items):
            return
        held, starts = _runs([self.items[i] for i in items.tolist()])
        present = np.nonzero(greatest)[0]
        self.column[present] = np.arange(len(present))
        worth = np.zeros((len(docs), len(present) + 1), np.int64)  # the last column stands for absent terms
        for row, (_, t, v) in enumerate(docs):
            worth[row, self.column[t]] = v
        scores = _sums(worth[:, self.column[held]], starts)
        self.column[present] = -1
        doc, item = np.nonzero(scores >= self.least[items])
        ids = np.array([d for d, _, _ in docs], np.int64)
        self.fresh.append((items[item], scores[doc, item], ids[doc]))

    def _settle(self) -> None:
        """Keep each item's best results and raise what the next one has to reach."""
        item, score, doc = (np.concatenate(c) for c in zip(self.best, *self.fresh))
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        first = np.searchsorted(item, item)
        kept = np.arange(len(item)) - first < self.k
        self.best, self.fresh = [item[kept], score[kept], doc[kept]], []
        last = np.nonzero(np.arange(len(item)) - first == self.k - 1)[0]
        self.least[item[last]] = np.maximum(self.least[item[last]], score[last])
        self.weakest = np.minimum.reduceat(self.least, np.arange(0, len(self.items), ITEMS))

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the item, score and document of all results."""
        if self.fresh:
            self._settle()
        item, score, doc = self.best
        return self.order[item] if len(item) else item, score, doc


def _search(docs: DataFrame, items: list[bytes], k: int) -> DataFrame:
    """`item`, `score` and `doc_id` of each item's `k` best documents in every task, and maybe others."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for item in items for t in terms(item)}))}
    numbers = [np.unique([vocabulary[t] for t in terms(item)]) for item in items]

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["term", "n", "doc_id", "held", "times"]
        n_docs, total, frequency = 0, 0, np.zeros(len(vocabulary), np.int64)
        for part in parts:
            pilots = []
            for doc_id, text in zip(part.column(0).to_pylist(), utf8_texts(part.column(1))):
                length, held, times = _found(text, vocabulary)
                n_docs, total = n_docs + (length > 0), total + length
                frequency[held] += 1
                if len(held) and zlib.crc32(text) % PILOT == 0:
                    pilots.append((None, length, doc_id, held.tobytes(), times.tobytes()))
            if pilots:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pilots), counted)], names)
        seen = np.nonzero(frequency)[0]
        sums = [np.concatenate([[-1, -2], seen]), np.concatenate([[n_docs, total], frequency[seen]])]
        absent = [pa.nulls(len(seen) + 2, f.type) for f in list(counted)[2:]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, sums), *absent], names)

    counted = pa.schema([("term", pa.int64()), ("n", pa.int64()), ("doc_id", pa.int64()), ("held", pa.binary()),
                         ("times", pa.binary())])
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), "text")
    counts = stored(rows.mapInArrow(count, "term long, n long, doc_id long, held binary, times binary"), "term-counts")
    sums = {r.term: r.n for r in counts.where("term is not null").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n_docs, total = sums.get(-1, 0), sums.get(-2, 0)
    weights = np.array([term_weight(n_docs, sums.get(i, 0)) for i in range(len(vocabulary))], np.int64)

    def searched(groups: Iterator[list[tuple]], least: np.ndarray) -> Iterator[pa.RecordBatch]:
        search = Search(numbers, weights, k, least)
        for group in groups:
            search.add([(d, held, weights[held] * saturated(times, length, n_docs, total))
                        for d, length, held, times in group])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in search.results()], ["item", "score", "doc_id"])

    def pilot(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from searched(([(d, n, np.frombuffer(held, np.int64), np.frombuffer(times, np.int64))
                              for n, d, held, times in zip(*(c.to_pylist() for c in part.columns))] for part in parts),
                            np.zeros(len(items), np.int64))

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from searched(([(d, *_found(text, vocabulary)) for d, text in
                              zip(part.column(0).to_pylist(), utf8_texts(part.column(1)))] for part in parts), least)

    schema = "item long, score long, doc_id long"
    sample = counts.where("term is null").select("n", "doc_id", "held", "times").mapInArrow(pilot, schema)
    least = np.zeros(len(items), np.int64)
    for r in _ranked(sample, k).where(F.col("rank") == k).collect():
        least[r["item"]] = r["score"]
    return rows.mapInArrow(search, schema)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The `k` documents that score highest for each item, by the words they share.

    A shared term counts by its rarity and by how often it stands in the document for the document's length, all in
    integers, so results are the same everywhere. Documents that share nothing of weight are no results.

    In each task, documents and items form hierarchies whose nodes know the greatest worth of each term. A pair of
    nodes that can't reach the weakest of the results so far is passed over as a whole, which loses nothing. Items
    whose text takes more than `ITEM_BYTES` together are searched in several rounds.

    Returns `item_id`, `rank` (from 1), `doc_id` and `score`, equal scores by `doc_id`, documents without one last.
    Null and empty texts find nothing and aren't found. Repeated items get results of their own, repeated documents
    take a rank each. An empty table on either side gives an empty result. Extra columns are not read.
    """
    items = items.select("item_id", "text").where(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds, found = math.ceil(size / ITEM_BYTES), None
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    for number in range(rounds):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == number).collect()
        block = [r for r in block if terms(r.text.encode())]
        if not block:
            continue
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"item long, item_id {id_type}")
        best = _ranked(_search(docs, [r.text.encode() for r in block], k), k).join(F.broadcast(names), "item")
        found = best if found is None else found.union(best)
    if found is None:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return found.select("item_id", "rank", F.when(F.col("doc_id") < LAST, F.col("doc_id")).alias("doc_id"), "score")
