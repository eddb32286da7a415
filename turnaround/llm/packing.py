"""Pack tokenized documents into as few fixed-length sequences as possible.

Minimum bin slack: a sequence starts with the longest piece left, and a
subset-sum bitset over the lengths still available finds the fullest
combination for the rest of it, which is then taken out. Only the number of
pieces of each length matters for this, so the search runs on a table of at
most ``capacity`` counts whatever the corpus size: a combination stays the
fullest until one of its lengths runs out, and is taken as often as that
allows. Spark then deals the pieces of each length out to the places found.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnaround.llm.common import read, stored
from turnaround.llm.tokens import encoder, tokenizer_path

#: Each length is numbered in so many groups, so that a very common one spreads over tasks.
GROUPS = 64


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: its ids and ``end_id``, cut every
    ``capacity`` ids. A null or empty text is the end id alone. ``with_ids``
    adds the ids, as little-endian unsigned 32-bit integers."""
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[: 5 + with_ids])
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                                             [pa.array([], k) for _, k in zip(names, kinds)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def fullest(room: int, lengths: list[int], counts: np.ndarray) -> dict[int, int]:
    """The lengths, with how many of each, whose sum comes closest to ``room``
    from below; ``lengths`` are those available, longest first."""
    full, reach, steps = 1 << room, 1, []
    for a in lengths:
        left, k = min(int(counts[a]), room // a), 1
        while left > 0 and not reach & full:
            k = min(k, left)
            steps.append((a, k, reach))
            reach |= (reach << a * k) & (2 * full - 1)
            left, k = left - k, 2 * k
        if reach & full:
            break
    best, chosen = reach.bit_length() - 1, {}
    for a, k, before in reversed(steps):
        if not before >> best & 1:
            chosen[a] = chosen.get(a, 0) + k
            best -= a * k
    return chosen


def places(counts: np.ndarray) -> tuple[dict[int, np.ndarray], int]:
    """Where the pieces of each length go, and the number of sequences.

    ``counts[n]`` is the number of pieces of length n, up to the capacity.
    Each row of a length's table is (first piece, pieces per sequence, first
    sequence, offset): its pieces from there on fill those places in turn."""
    counts, capacity, sequences = counts.copy(), len(counts) - 1, 0
    used, table = np.zeros_like(counts), {}
    lengths = [int(n) for n in np.flatnonzero(counts)[::-1]]
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        chosen = fullest(capacity - longest, [n for n in lengths if n <= capacity - longest and counts[n]], counts)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(int(counts[n]) // k for n, k in chosen.items()), 0
        for n, k in sorted(chosen.items(), reverse=True):
            table.setdefault(n, []).append((used[n], k, sequences, offset))
            used[n] += times * k
            counts[n] -= times * k
            offset += n * k
        sequences += times
        lengths = [n for n in lengths if counts[n]]
    return {n: np.array(rows, np.int64) for n, rows in table.items()}, sequences


def pack(cut: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored :func:`pieces`; the pieces
    of a sequence follow one another from offset 0. Other columns stay."""
    # a full piece is a sequence by itself, numbered below zero where it lies
    full = cut.filter(F.col("length") == capacity).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(GROUPS)).cast("int")
    rest = cut.filter(F.col("length") < capacity).withColumn("_group", group)
    sizes = rest.groupBy("_group", "length").count().toPandas()  # GROUPS * capacity rows at most
    counts = np.zeros((GROUPS, capacity + 1), np.int64)
    counts[sizes["_group"], sizes["length"]] = sizes["count"]
    before = np.cumsum(counts, axis=0) - counts
    table, _ = places(counts.sum(axis=0))
    own, names = cut.columns, full.columns

    def place(batches):
        for batch in batches:
            lengths = batch["length"].to_numpy()
            rank = before[batch["_group"].to_numpy(), lengths] + batch["_rank"].to_numpy() - 1
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            order = np.argsort(lengths, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(lengths) else []:
                n = int(lengths[at[0]])
                first, per, begin, shift = table[n][np.searchsorted(table[n][:, 0], rank[at], "right") - 1].T
                sequence[at] = begin + (rank[at] - first) // per
                offset[at] = shift + (rank[at] - first) % per * n
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in own], pa.array(sequence), pa.array(offset)], names=names)

    numbered = rest.withColumn("_rank", F.row_number().over(
        Window.partitionBy("_group", "length").orderBy("doc_id", "piece", "ids_crc32")))
    return numbered.mapInArrow(place, full.schema).unionByName(full)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Every document's pieces and their places in sequences of at most
    ``capacity`` ids."""
    return pack_texts(read(spark, data_dir, "documents"), tokenizer, capacity)


def pack_texts(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text; other columns are ignored), store the
    pieces and pack them."""
    return pack(stored(pieces(docs, tokenizer or tokenizer_path("word_bpe_49k.json"), capacity), "packing"), capacity)
