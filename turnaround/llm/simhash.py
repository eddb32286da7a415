"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits, and two documents are linked if theirs differ in at
most ``radius``. To find every such pair, the bits are cut into ``radius + 1``
blocks: some block of a pair is equal, and some other differs in one bit at most.
Each block has two vantage-point trees, fitted on a bounded sample, that part
fingerprints by the Hamming distance of their block to chosen vantage values. For
each ordered pair of blocks, a leaf of the first one's outer tree and a leaf of
the second one's inner tree make a shard. A fingerprint belongs to one shard of
each pair and visits those others that the triangle inequality can't rule out, so
each pair meets in a shard, where the distance of the whole fingerprints decides.
Both trees grow with the input, so shards keep their size: from a million to ten
billion fingerprints, about a thousand belong to each.
Equal fingerprints count as one from the start, and a shard returns a linked
group as a star, so that large groups of copies don't turn into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnaround.llm.common import join_spread, read, stored
from turnaround.llm.components import connected_components

#: Fingerprints that the trees are fitted on, and the aim for those of a shard.
SAMPLE, SHARD = 20_000, 1_500
#: Least leaves of an inner tree, and most that an outer one is asked for.
INNER, OUTER = 4, 4_096


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text: A-Z in lower case, words between ASCII white space,
    every run of ``shingle`` words (or all words, if fewer) hashed with XXH64. A
    bit is 1 if over half the hashes have it; no words give 0."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and ``print``, the fingerprint as a signed 64-bit integer."""

    def of(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of, "doc_id long, print long")


def fit_tree(values: np.ndarray, leaves: int) -> np.ndarray:
    """A vantage-point tree with about ``leaves`` leaves. Row i is (vantage value,
    distance, inner child, outer child); a child below 0 is leaf ``-1 - child``."""
    nodes, ends, least = [], 0, max(2, len(values) // max(1, leaves))

    def grow(own: np.ndarray) -> int:
        nonlocal ends
        best = None
        if len(own) > least:
            for vantage in np.unique(own)[:: max(1, len(np.unique(own)) // 12)]:
                far = np.bitwise_count(own ^ vantage)
                cut = int(np.median(far)) - (np.median(far) == far.max())
                if (far <= cut).any() and (best is None or far.var() > best[0]):
                    best = far.var(), int(vantage), cut, far <= cut
        if best is None:
            ends += 1
            return -ends
        at = len(nodes)
        nodes.append(None)
        nodes[at] = (best[1], best[2], grow(own[best[3]]), grow(own[~best[3]]))
        return at

    root = grow(values)
    return np.array(nodes if root == 0 else [(0, 64, root, root)], np.int64)


def shards(tree: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, leaf and whether it is the row's own leaf, for every leaf that
    each value belongs to or has to visit. Of two values within ``radius``, one
    belongs to a leaf that the other belongs to or visits."""
    row, node, own = np.arange(len(values)), np.zeros(len(values), np.int64), np.ones(len(values), bool)
    out = []
    while len(row):
        vantage, cut, inner, outer = tree[node].T
        far = np.bitwise_count(values[row] ^ vantage.astype(values.dtype)).astype(np.int64)
        into, visits = far <= cut, far <= cut + radius
        beyond = ~into | ~own & (far > cut - radius)  # values outside look for partners inside; visitors look on both sides
        row = np.concatenate([row[visits], row[beyond]])
        node = np.concatenate([inner[visits], outer[beyond]])
        own = np.concatenate([(own & into)[visits], (own & ~into)[beyond]])
        end = node < 0
        out.append((row[end], -1 - node[end], own[end]))
        row, node, own = row[~end], node[~end], own[~end]
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (row, node, own)


def linked(own: np.ndarray, visitors: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs that connect every own fingerprint with all within ``radius`` of it.
    Each connected group is a star, so the pairs grow with its members."""
    every = np.concatenate([own, visitors])
    active = np.zeros(len(every), bool)
    step = max(1, (1 << 21) // max(1, len(every)))
    for at in range(0, len(own), step):
        near = np.bitwise_count(own[at : at + step, None] ^ every) <= radius
        near[np.arange(len(near)), at + np.arange(len(near))] = False
        active |= near.any(axis=0)
        active[at : at + len(near)] |= near.any(axis=1)
    count, every, pairs = int(active[: len(own)].sum()), every[active], []
    done = np.zeros(count, bool)
    for seed in range(count):
        if done[seed]:
            continue
        free = np.concatenate([~done, np.ones(len(every) - count, bool)])
        free[seed], done[seed], queue = False, True, [seed]
        rest = np.flatnonzero(free)
        while queue and len(rest):
            near = np.bitwise_count(every[rest] ^ every[queue.pop()]) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                pairs += [(every[seed], every[i]) for i in found]
                inside = found[found < count]
                done[inside] = True
                queue += inside.tolist()
    return pairs


def parts(values: np.ndarray, blocks: int) -> list[np.ndarray]:
    """The bits of unsigned 64-bit ``values``, cut into ``blocks`` numbers."""
    edges = [64 * b // blocks for b in range(blocks + 1)]
    return [values >> np.uint64(low) & np.uint64((1 << high - low) - 1) for low, high in zip(edges, edges[1:])]


class Router:
    """Sends fingerprints to their shards. ``sample`` stands for ``total`` of them."""

    def __init__(self, sample: np.ndarray, total: int, radius: int):
        self.blocks = radius + 1
        needed = -(-total // SHARD)
        inner = max(INNER, -(-needed // OUTER))
        cut = parts(sample, self.blocks)
        self.outer = [fit_tree(part, -(-needed // inner)) for part in cut]
        self.inner = [fit_tree(part, inner) for part in cut]

    def routes(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Shard, row number and whether it is the row's own shard, for each
        ordered pair of blocks."""
        cut, homes = parts(values, self.blocks), []
        for tree, part in zip(self.outer, cut):
            row, leaf, _ = shards(tree, part, 0)
            homes.append(leaf[np.argsort(row)])
        for second, (tree, part) in enumerate(zip(self.inner, cut)):
            row, leaf, own = shards(tree, part, 1)
            for first, home in enumerate(homes):
                if first != second:
                    yield ((home[row] * len(tree) * 2 + leaf) * self.blocks + first) * self.blocks + second, row, own


def near_pairs(prints: DataFrame, total: int, radius: int = 4) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct ``print`` values within
    ``radius`` bits (1 or more) of each other. ``total`` is their number."""
    sample = prints.orderBy(F.xxhash64("print"), "print").limit(SAMPLE).toPandas()["print"].to_numpy(np.int64)
    router = Router(sample.view(np.uint64), total, radius)

    def route(batches):
        for batch in batches:
            values = batch["print"].to_numpy()
            for shard, row, own in router.routes(values.view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(values[row]), pa.array(own)], names=["shard", "print", "own"])

    def links(group: pa.Table) -> pa.Table:
        values, own = group["print"].to_numpy().view(np.uint64), group["own"].to_numpy()
        found = np.array(linked(values[own], values[~own], radius), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    routed = prints.select("print").mapInArrow(route, "shard long, print long, own boolean")
    return routed.groupBy("shard").applyInArrow(links, "a long, b long")


def _rooted(docs: DataFrame, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprints of ``docs``; and for each different one its least doc_id,
    ``first``, and the ``root`` of its component."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    values = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = connected_components(near_pairs(values, values.count(), radius))
    joined = values.join(roots.withColumnRenamed("node", "print"), "print", "left")
    return prints, joined.withColumn("root", F.coalesce("root", "print"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row
    of ``docs`` (doc_id, text; other columns are ignored).

    component_id is the least doc_id that the document reaches over links of
    ``radius`` bits or fewer, itself included. Null and empty texts share the
    fingerprint zero. A null doc_id never names a component unless all its
    members have none."""
    prints, joined = _rooted(docs, shingle, radius)
    least = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(joined.join(least, "root").select("print", "component_id"), "fingerprints")
    found = join_spread(prints, named, ["print"])
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))


def without_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each component: the one with the least doc_id, or any if
    none has one. Different texts that share a doc_id or have none all stay."""
    prints, rooted = _rooted(docs, shingle, radius)
    least = rooted.groupBy("root").agg(F.min(F.struct(F.col("first").isNull().alias("none"), "first", "print")).alias("least"))
    kept = stored(least.select(F.col("least.first").alias("_kept"), F.col("least.print").alias("_print")), "fingerprints")
    shared = stored(prints.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("_shared")), "fingerprints")
    if shared.isEmpty():
        return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")

    def printed(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints, pa.int64())], names=[*batch.schema.names, "_own"])

    # a doc_id of several rows doesn't tell which of them to keep, so their texts do
    alone = kept.join(shared, kept["_kept"].eqNullSafe(shared["_shared"]), "left_anti")
    single = docs.join(alone, docs["doc_id"].eqNullSafe(alone["_kept"]), "left_semi")
    several = docs.join(shared, docs["doc_id"].eqNullSafe(shared["_shared"]), "left_semi")
    several = several.mapInArrow(printed, T.StructType([*docs.schema.fields, T.StructField("_own", T.LongType())]))
    same = several["doc_id"].eqNullSafe(kept["_kept"]) & (several["_own"] == kept["_print"])
    return single.unionByName(several.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_own"]).drop("_own"))
