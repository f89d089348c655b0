"""Connected components of a distributed link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.rows import stored

#: Links that a task joins at a time.
LINKS_AT_ONCE = 1 << 20


def spanning_links(codes: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same codes as the pairs (x, y) do, at most one for each code."""
    label = np.arange(len(codes))
    while True:
        low = np.minimum(label[x], label[y])
        after = label.copy()
        np.minimum.at(after, label[x], low)
        np.minimum.at(after, label[y], low)
        after = after[after]
        if (after == label).all():
            break
        label = after
    moved = np.nonzero(label != np.arange(len(codes)))[0]
    return codes[moved], codes[label[moved]]


def _fewer_links(links: DataFrame) -> DataFrame:
    """Links that join the same nodes as `links`, each task having tied what it read to the smallest nodes it can."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def joined() -> np.ndarray:
            nodes, ends = np.unique(np.concatenate(held, axis=1), return_inverse=True)
            return np.stack(spanning_links(nodes, *ends.reshape(2, -1)))

        for part in parts:
            held.append(np.stack([part.column(0).to_numpy(), part.column(1).to_numpy()]))
            size += len(part)
            if size >= LINKS_AT_ONCE:
                held = [joined()]
                size = held[0].shape[1]
                if size > LINKS_AT_ONCE // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(end) for end in held[0]], ["a", "b"])
                    held, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array(end) for end in joined()], ["a", "b"])

    return links.mapInArrow(batches, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of `links` (long columns `a`, `b`) to the smallest node it can reach.

    Each task first joins the links it reads, which leaves few of them. Then two steps alternate until no node has
    two smaller neighbours or a smaller neighbour that has one itself: every node ties its larger neighbours to its
    smallest neighbour, then ties its smaller neighbours together the same way. The number of rounds grows with the
    logarithm of the longest chain. A node with very many links is only ever aggregated to a minimum and joined, so
    Spark can split it. Nodes without links, null ends and links from a node to itself give no rows.

    Returns `node`, `root` for every linked node, roots included.
    """
    while True:
        links = stored(_fewer_links(stored(links.select("a", "b").where("a <> b"), "links")), "fewer-links")
        # `a` is the larger end of each link from here on
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), "b"),
                                              F.struct(F.col("b").alias("node"), "b"))).alias("end")).select("end.*")
        lowest = stored(ends.groupBy("node").agg(F.min("b").alias("root"), F.max("b").alias("other")), "lowest")
        if not lowest.where("root <> other").agg(F.count("*")).first()[0]:
            return lowest.select("node", "root")
        outward = links.join(lowest, F.col("b") == F.col("node")).select("a", F.col("root").alias("b")).union(
            lowest.where("root < node").select("node", "root"))
        least = outward.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        inward = outward.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = inward.union(least.select("node", "low"))
