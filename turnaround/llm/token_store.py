"""Store the token ids of a corpus as compressed planes, and read them back.

Documents are range-partitioned by doc_id. Each partition is a shard: the ids
of its documents run on from one another and are cut into blocks of a fixed
size. A block is transposed into byte planes (all lowest bytes, then all second
bytes, ...) or bit planes, and zstandard compresses each plane by itself, since
the high planes of token ids repeat far more than the low ones.

A store is a Parquet data set with one row per block:

==========  =====================================================================
shard       number of the shard; shards are in ascending order of doc_id
block       number of the block in its shard
first       ids of the shard before the block
n_ids       ids in the block
planes      the compressed planes, lowest first
documents   index of the documents that begin in the block: doc_id, start (ids of
            the shard before it) and n_tokens
==========  =====================================================================

The index can be read without the planes. Spark's committed writes make the
store whole after lost executors, on any file system that Spark reaches.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnaround.llm.common import read
from turnaround.llm.tokens import encoder, tokenizer_path
from turnaround.operators.common import fresh_folder

BLOCK_IDS = 1 << 16
_INDEX = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())]))
_BLOCK = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()),
                    ("planes", pa.list_(pa.binary())), ("documents", _INDEX)])
_SCHEMA = ("shard int, block int, first long, n_ids int, planes array<binary>, "
           "documents array<struct<doc_id:long,start:long,n_tokens:long>>")


def to_planes(ids: bytes, bits: bool = False) -> list[bytes]:
    """The planes of little-endian 32-bit ids: four of bytes, or 32 of bits."""
    table = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    if bits:
        return [p.tobytes() for p in np.packbits(np.unpackbits(table, axis=1, bitorder="little").T, axis=1)]
    return [p.tobytes() for p in table.T]


def from_planes(planes: list[bytes], n_ids: int) -> bytes:
    """The ids whose planes :func:`to_planes` made."""
    table = np.array([np.frombuffer(p, np.uint8) for p in planes], np.uint8)
    if len(planes) == 32:
        return np.packbits(np.unpackbits(table, axis=1)[:, :n_ids].T, axis=1, bitorder="little").tobytes()
    return table.T.tobytes()


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, block_ids: int = BLOCK_IDS, bits: bool = False) -> None:
    """Encode ``docs`` (doc_id, text; other columns are ignored) with
    ``end_id`` after each document and write the store to ``path``. A null text
    is empty; a null doc_id comes first; rows that share a doc_id follow one
    another in the order of their texts' hashes."""
    end, size = end_id.to_bytes(4, "little"), 4 * block_ids

    def blocks(batches):
        import zstandard
        from pyspark import TaskContext

        shard, press = TaskContext.get().partitionId(), zstandard.ZstdCompressor(level=3).compress
        encode, held, total, number, index = encoder(tokenizer).encode, bytearray(), 0, 0, []

        def block(ids: bytes) -> pa.RecordBatch:
            nonlocal number, index
            began = (number + 1) * block_ids
            here, index = [d for d in index if d["start"] < began], [d for d in index if d["start"] >= began]
            row = {"shard": shard, "block": number, "first": number * block_ids, "n_ids": len(ids) // 4,
                   "planes": [press(p) for p in to_planes(ids, bits)], "documents": here}
            number += 1
            return pa.RecordBatch.from_pylist([row], _BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                index.append({"doc_id": doc_id, "start": total, "n_tokens": len(ids) // 4})
                total += len(ids) // 4
                held += ids
                whole = len(held) // size * size
                for at in range(0, whole, size):
                    yield block(bytes(held[at : at + size]))
                del held[:whole]
        if held:
            yield block(bytes(held))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(blocks, _SCHEMA).write.option("compression", "none").parquet(path)


def read_documents(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before
    it), n_tokens and the checksum of its ids; ``with_ids`` adds the ids."""
    store = spark.read.schema(_SCHEMA).parquet(path)
    sizes = store.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per shard
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("base"))

    def documents(batches):
        import zstandard

        expand = zstandard.ZstdDecompressor().decompress
        shard, open_ = None, []  # documents whose ids go on in the next block
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                if row["shard"] != shard:
                    shard, open_ = row["shard"], []
                ids = from_planes([expand(p) for p in row["planes"]], row["n_ids"])
                last = row["first"] + row["n_ids"]
                open_ += [d | {"shard": shard, "ids_crc32": 0, "ids": []} for d in row["documents"]]
                for d in open_:
                    stop = d["start"] + d["n_tokens"]
                    part = ids[4 * max(0, d["start"] - row["first"]) : 4 * (min(stop, last) - row["first"])]
                    d["ids_crc32"] = zlib.crc32(part, d["ids_crc32"])
                    if with_ids:
                        d["ids"].append(part)
                    if stop <= last:
                        out.append(d | {"ids": b"".join(d["ids"])})
                open_ = [d for d in open_ if d["start"] + d["n_tokens"] > last]
            yield pa.RecordBatch.from_pylist(out, kinds)

    kinds = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                       ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * with_ids)
    schema = "shard int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    found = store.repartitionByRange("shard").sortWithinPartitions("shard", "block").mapInArrow(documents, schema)
    return found.join(F.broadcast(bases), "shard").withColumn("start", F.col("start") + F.col("base")).drop("shard", "base")


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the ids of every document to a store and return what it holds."""
    path = out_dir or fresh_folder(spark, "token-store")
    write_store(read(spark, data_dir, "documents"), path, tokenizer or tokenizer_path("byte_bpe_50k.json"))
    return read_documents(spark, path)
