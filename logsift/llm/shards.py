"""Even shards of a corpus by a minimax contiguous partition."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.rows import id_key, stored, text_key

#: Bytes that every document takes in a shard besides its text.
ROW_BYTES = 8
#: Leading bits of a text's hash that name its bucket at first, and further bits in each pass that parts them.
#: All passes together use up the 64 bits.
FIRST_BITS, MORE_BITS = 16, 6
#: Cells per shard in which slots are counted, so that no task numbers a whole shard.
CELLS = 1 << 10


def _filled(ends: list[int], whole: list[bool], shards: int, capacity: int) -> list[int]:
    """The group with which each shard's successor begins, if each shard is filled as far as it goes.

    `ends` are the running sums of the ordered groups. Groups that aren't `whole` may be cut anywhere.
    """
    found, at = [], 0
    for _ in range(shards):
        i = bisect_right(ends, at + capacity)
        at = at + capacity if i < len(ends) and not whole[i] else (ends[i - 1] if i else 0)
        found.append(i)
    return found


def smallest_capacity(sizes: list[int], shards: int, whole: list[bool] | None = None) -> tuple[int, list[int]]:
    """The least capacity at which the ordered `sizes` fit into `shards` contiguous shards, and the cuts.

    Bisects the capacity; each candidate is checked by filling one shard after the other as far as it goes.
    Cut `i` is the index of the first group after shard `i`. Groups that aren't `whole` may be cut anywhere;
    by default all are.
    """
    ends, whole = list(accumulate(sizes)), whole or [True] * len(sizes)
    low, high = max([0, *(s for s, w in zip(sizes, whole) if w)]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        fits = _filled(ends, whole, shards, middle)[-1] == len(sizes)
        low, high = (low, middle) if fits else (middle + 1, high)
    return low, _filled(ends, whole, shards, low)


def shard_bounds(texts: DataFrame, shards: int) -> list[int]:
    """The least text hash of each shard but the first, so that the largest shard is as small as can be.

    `texts` has a `hash` and a `size` per document. Equal hashes stay together; nothing else has to. Sizes are
    first added up by the leading bits of the hash. The true capacity lies between that of buckets which may be
    cut anywhere and that of whole buckets. Only buckets in which a shard may end between these two are parted
    further, until they hold one hash each, so few sums reach the driver at any size. Shards left over at the
    end are empty and have no bound.
    """
    def sums(rows: DataFrame, bits: int) -> dict[int, tuple[int, bool, int]]:
        """Size of each bucket, whether it holds one hash only, and its name, by its least hash."""
        found = rows.groupBy(F.shiftright("hash", 64 - bits).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("least"), F.max("hash").alias("most"))
        return {r.least: (r.size, r.least == r.most, r.bucket) for r in found.collect()}

    bits, buckets = FIRST_BITS, sums(texts, FIRST_BITS)
    while True:
        order = sorted(buckets)
        sizes, whole = [buckets[h][0] for h in order], [buckets[h][1] for h in order]
        ends = list(accumulate(sizes))
        most, cuts = smallest_capacity(sizes, shards)
        least, _ = smallest_capacity(sizes, shards, whole)
        early, late = _filled(ends, [True] * len(ends), shards, least), _filled(ends, whole, shards, most)
        parted = {i for a, b in zip(early, late) for i in range(a, min(b + 1, len(order))) if not whole[i]}
        if not parted:
            return [order[at] for at in cuts[:-1] if at < len(order)]
        inside = texts.where(F.shiftright("hash", 64 - bits).isin([buckets.pop(order[i])[2] for i in parted]))
        bits += MORE_BITS
        buckets |= sums(inside, bits)


def _size(text: str) -> Column:
    return F.coalesce(F.octet_length(text).cast("long"), F.lit(0).cast("long")) + ROW_BYTES


def balanced_shards(docs: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """`docs` with `size`, `shard` and `slot`: contiguous runs of text groups, the largest shard as small as can be.

    Sizes are UTF-8 bytes of the text plus 8. Documents with equal texts are never parted, so a text with
    more copies than fit an even shard makes its shard larger. Slots number each shard's documents from 0
    without gaps, by cell and then id. Null texts count as empty. Repeated rows get slots of their own. An
    empty table gives an empty result. The columns `size`, `shard` and `slot` replace any of the same name.
    """
    texts = stored(docs.select(text_key(text).alias("hash"), _size(text).alias("size")), "text-sizes")
    later = (F.when(text_key(text) >= least, 1).otherwise(0) for least in shard_bounds(texts, shards))
    shard = sum(later, F.lit(0)).cast("int")
    cell = F.pmod(F.xxhash64(id_key(), text_key(text)), F.lit(CELLS)).cast("int")
    placed = docs.withColumns({"size": _size(text), "shard": shard, "__cell": cell, "__id": id_key(),
                               "__text": text_key(text)})
    counts = placed.groupBy("shard", "__cell").agg(F.count("*").alias("__n"))
    before = F.expr("coalesce(sum(__n) over (partition by shard order by __cell "
                    "rows between unbounded preceding and 1 preceding), 0)")
    starts = counts.select("shard", "__cell", before.alias("__start"))
    within = F.expr("row_number() over (partition by shard, __cell order by __id, __text) - 1")
    return (placed.withColumn("__within", within).join(starts, ["shard", "__cell"])
            .withColumn("slot", (F.col("__start") + F.col("__within")).cast("long"))
            .select(*[c for c in docs.columns if c not in ("size", "shard", "slot")], "size", "shard", "slot"))
