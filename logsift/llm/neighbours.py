"""Approximate nearest neighbours over balanced posting lists."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logsift.llm.rows import stored

#: Vectors wanted in a posting list, and the most lists, which bounds the centroids held in memory.
LIST_SIZE, MAX_LISTS = 512, 1 << 14
#: Sampled vectors per list from which the centroids are taken, as an expected number.
SAMPLED_PER_LIST = 32
#: A vector joins every list whose centroid is at most this many times as far as its nearest one.
BOUNDARY_RATIO, MAX_COPIES = 1.10, 4
#: Share of the true neighbours of sampled queries that the lists read must hold.
RECALL = 0.97
#: The ratio of distances at which the search for a fitting one ends. Vectors far apart in every direction need less.
WIDEST = 16.0
#: Queries compared with all vectors to find how far around a query lists are read.
TRIALS = 200
#: Vectors and queries that meet in one task at a time; longer lists are dealt to several.
PIECE = 8192


def usable(embedding: str) -> Column:
    """True for vectors without nulls, non-finite components or zero length."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 3) -> np.ndarray:
    """Centres of `lists` equally large parts of the sample, found by halving it along its two means."""
    chance = np.random.default_rng(seed)

    def split(part: np.ndarray, n: int) -> list[np.ndarray]:
        if n == 1 or len(part) < 2:
            return [part.mean(axis=0)]
        a, b = part[chance.choice(len(part), 2, replace=False)]
        left = n // 2
        for _ in range(6):
            order = np.argsort(part @ (b - a), kind="stable")
            cut = max(1, len(part) * left // n)
            a, b = part[order[:cut]].mean(axis=0), part[order[cut:]].mean(axis=0)
        return split(part[order[:cut]], left) + split(part[order[cut:]], n - left)

    centres = np.array(split(sample, lists))
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


class CentroidGraph:
    """Centroids linked to their nearest ones and a few far ones, searched from hop to hop."""

    def __init__(self, centroids: np.ndarray, degree: int = 16, far: int = 4):
        self.centroids, n = centroids.astype(np.float32), len(centroids)
        chance, near = np.random.default_rng(7), []
        for at in range(0, n, 1024):
            close = self.centroids[at: at + 1024] @ self.centroids.T
            near.append(np.argpartition(-close, min(degree, n - 1), axis=1)[:, : degree + 1])
        self.links = np.concatenate([np.concatenate(near), chance.integers(0, n, (n, far))], axis=1)
        self.entries = chance.choice(n, min(n, 32), replace=False)

    def search(self, vectors: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The `wanted` nearest centroids found for each unit vector, nearest first, and their distances.

        Keeps the best centroids seen and follows the links of the nearest ones not yet followed, a few at a
        time, until all kept ones are. Missing places have an infinite distance.
        """
        width, rows = min(max(wanted, 8), len(self.centroids)), np.arange(len(vectors))[:, None]
        vectors = vectors.astype(np.float32)

        def best(ids: np.ndarray, followed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            # Of equal ids the followed one comes first and stays.
            order = np.argsort(ids * 2 + ~followed, axis=1)
            ids, followed = ids[rows, order], followed[rows, order]
            cosines = np.matmul(self.centroids[ids], vectors[:, :, None])[:, :, 0]
            cosines[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
            order = np.argsort(-cosines, axis=1, kind="stable")[:, :width]
            cosines = cosines[rows, order]
            return ids[rows, order], followed[rows, order] | np.isneginf(cosines), cosines

        start = np.tile(self.entries, (len(vectors), 1))
        held, followed, cosines = best(start, np.zeros(start.shape, bool))
        while not followed.all():
            step = np.argsort(followed, axis=1, kind="stable")[:, :8 if width < 64 else 16]
            followed[rows, step] = True
            beyond = self.links[held[rows, step]].reshape(len(vectors), -1)
            held, followed, cosines = best(np.concatenate([held, beyond], axis=1),
                                           np.concatenate([followed, np.zeros(beyond.shape, bool)], axis=1))
        return held[:, :wanted], np.sqrt(np.maximum(0.0, 2 - 2 * cosines[:, :wanted].astype(np.float64)))

    def within(self, vectors: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """The centroids at most `ratio` times as far from each unit vector as its nearest one, as `search` finds them.

        Returns row numbers and centroids. Rows for which the search wasn't wide enough are searched again.
        """
        rows, found, wanted = np.arange(len(vectors)), [], 64
        while len(rows):
            lists, far = self.search(vectors[rows], wanted)
            near = np.isfinite(far) & (far <= far[:, :1] * ratio + 1e-6)
            done = ~near[:, -1] | (lists.shape[1] < wanted) | (wanted >= len(self.centroids))
            i, j = np.nonzero(near & done[:, None])
            found.append((rows[i], lists[i, j]))
            rows, wanted = rows[~done], wanted * 4
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _joined(graph: CentroidGraph, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists that unit vectors join, as row numbers and lists."""
    lists, far = graph.search(vectors, MAX_COPIES)
    i, j = np.nonzero(np.isfinite(far) & (far <= far[:, :1] * BOUNDARY_RATIO + 1e-6))
    return i, lists[i, j]


def _lists_of(vectors: DataFrame, graph, choose) -> DataFrame:
    """`id`, `vector` and `list`, one row for each list that `choose` gives."""
    def assign(parts):
        for part in parts:
            for at in range(0, len(part), 256):
                rows = part.iloc[at: at + 256]
                i, lists = choose(graph.value, _unit(np.stack(rows["vector"]).astype(np.float64)))
                yield pd.DataFrame({"id": rows["id"].to_numpy()[i], "vector": rows["vector"].to_numpy()[i], "list": lists})

    return vectors.mapInPandas(assign, "id long, vector array<double>, list int")


def reading_ratio(base: DataFrame, asked: DataFrame, graph: CentroidGraph, k: int) -> float:
    """How many times as far as its nearest centroid those of the lists are that a query has to read.

    Sampled queries are compared with all vectors. Within the ratio lie lists with `RECALL` of their `k` true
    neighbours.
    """
    trials = asked.orderBy(F.xxhash64("id", F.lit(2)), "id").limit(TRIALS).collect()
    if not trials:
        return 1.0
    own, queries = np.array([r.id for r in trials]), _unit(np.array([r.vector for r in trials]))

    def nearest(parts):
        for part in parts:
            part = part.drop_duplicates("id")
            if len(part):
                scores = queries @ _unit(np.stack(part["vector"]).astype(np.float64)).T
                scores[own[:, None] == part["id"].to_numpy()] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                top = np.take_along_axis(scores, best, 1)
                i, j = np.nonzero(np.isfinite(top))
                yield pd.DataFrame({"trial": i, "id": part["id"].to_numpy()[best[i, j]], "score": top[i, j],
                                    "vector": part["vector"].to_numpy()[best[i, j]]})

    order = Window.partitionBy("trial").orderBy(F.desc("score"), "id")
    found = (base.mapInPandas(nearest, "trial int, id long, score double, vector array<double>")
             .dropDuplicates(["trial", "id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
             .select("trial", "vector").collect())
    if not found:
        return 1.0
    trial, (i, lists) = np.array([r.trial for r in found]), _joined(graph, _unit(np.array([r.vector for r in found])))
    ratio, held = 1.0, 0.0
    while held < RECALL and ratio < WIDEST:
        ratio = 1 + (ratio - 1) * 1.15 + 0.005
        query, read = graph.within(queries, ratio)
        reached = np.zeros((len(queries), len(graph.centroids)), bool)
        reached[query, read] = True
        held = len(np.unique(i[reached[trial[i], lists]])) / len(found)
    return ratio


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The `k` nearest vectors of each query by cosine, found in the posting lists around it.

    All vectors are indexed. Lists come from a random sample cut into equal parts; vectors near a boundary
    stand in several lists. A query searches the graph of centroids and reads the lists that are not much
    farther than its nearest one. The ratio is fitted to the true neighbours of a sample of queries, so recall
    does not fall as the table grows.
    Long lists, such as those of very common vectors, are dealt to several tasks. Cosines are exact, in
    double precision on the vectors as given.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`. Ties go to the smaller id. A query never finds
    its own id, and an id is found once, also if its row is repeated. Vectors that are null, zero, or hold
    nulls or non-finite components take no part, nor do those of another length than most. Empty tables give
    an empty result. Extra columns are not read.
    """
    def taken(df: DataFrame) -> DataFrame:
        return df.where(F.col(id_column).isNotNull() & usable(embedding)).select(
            F.col(id_column).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"))

    spark, base, asked = vectors.sparkSession, taken(vectors), taken(queries)
    lengths = base.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    base, asked = (df.where(F.size("vector") == usual.length) for df in (base, asked))
    lists = min(MAX_LISTS, math.ceil(usual.n / LIST_SIZE))
    share = min(1.0, lists * SAMPLED_PER_LIST / usual.n)
    # One of each set of equal vectors, so that a very common one doesn't take over the sample.
    sample = (base.where((F.xxhash64("vector", F.lit(1)) / 2.0**63 + 1) / 2 <= share)
              .select("vector").distinct().select(F.transform("vector", lambda x: x / F.array_max(F.transform("vector", F.abs)))
                                                  .cast("array<float>").alias("vector")).toArrow()["vector"].combine_chunks())
    sample = (sample.flatten().to_numpy().reshape(len(sample), -1) if len(sample)
              else np.array([base.select("vector").first()[0]]))
    centroids = CentroidGraph(balanced_centroids(_unit(sample), lists))
    graph, ratio = spark.sparkContext.broadcast(centroids), reading_ratio(base, asked, centroids, k)

    postings = stored(_lists_of(base, graph, _joined), "postings")
    reads = stored(_lists_of(asked, graph, lambda held, rows: held.within(rows, ratio)), "reads")

    def pieces(df: DataFrame) -> Column:
        """How many tasks each list is dealt to; at most `MAX_LISTS` counts."""
        counts = [1] * lists
        for at, n in df.groupBy("list").count().collect():
            counts[at] = math.ceil(n / PIECE)
        return F.array(*[F.lit(n) for n in counts])[F.col("list")] if max(counts) > 1 else F.lit(1)

    rows, columns = pieces(postings), pieces(reads)
    part = F.pmod(F.xxhash64("id"), rows).cast("int")
    block = F.pmod(F.xxhash64("id"), columns).cast("int")

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))

    held = postings.withColumn("part", part).withColumn("block", every(columns))
    wanted = reads.withColumn("block", block).withColumn("part", every(rows))

    def nearest(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(found):
            found = found.drop_duplicates("id").sort_values("id")
            ids, m = found["id"].to_numpy(), np.stack(found["vector"])
            norms = np.sqrt((m * m).sum(axis=1))
            for at in range(0, len(queries), 256):
                asking = queries.iloc[at: at + 256]
                q = np.stack(asking["vector"])
                scores = q @ m.T / np.sqrt((q * q).sum(axis=1))[:, None] / norms
                own = asking["id"].to_numpy()
                scores[own[:, None] == ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                top = np.take_along_axis(scores, best, 1)
                i, j = np.nonzero(np.isfinite(top))
                out.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[best[i, j]], "score": top[i, j]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ("list", "part", "block")
    candidates = wanted.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(
        nearest, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
