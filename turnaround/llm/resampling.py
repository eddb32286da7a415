"""Draw the documents that are most like a target collection of texts.

The features of a text are its runs of one or more words, hashed into a fixed
number of buckets. A bucket's gain is the logarithm of how much more often the
target has it than the documents have. A document's weight is the mean gain of its
features. Random noise, which depends on the doc_id alone, is added to the weights,
and the highest sums are drawn: that samples documents by weight without
replacement, the same ones in every run.

A batch of texts is joined into one, with a separator behind each that no text can
hold. One pass of a regular expression finds all words and separators, and a search
in the offsets of the separators tells whose the words are, so that runs which reach
into the next text can be left out before everything is counted at once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.llm.common import read, stored
from turnaround.operators.positions import with_position

#: A byte that UTF-8 never has.
_END = b"\xff"
#: Digits, small letters and everything beyond ASCII; or a separator.
_WORD = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
#: Bytes of text that are joined at a time; a longer text is joined alone.
JOINED = 1 << 21


def features(texts: list[bytes], buckets: int, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text; and for every run of up to ``longest``
    words, the number of its text and its bucket."""
    found, ends = _WORD.findall(b" ".join([part for text in texts for part in (text, _END)]).lower()), []
    for _ in texts:
        ends.append(found.index(_END, ends[-1] + 1 if ends else 0))
    owner, word = np.searchsorted(ends, np.arange(len(found)), "left"), np.ones(len(found), bool)
    word[ends] = False
    hashes, owners, places = list(map(crc32, found)), [owner[word]], []
    places.append(np.array(hashes, np.int64)[word] % buckets)
    for more in range(1, longest):
        hashes = [crc32(b" " + last, run) for run, last in zip(hashes, found[more:])]
        inside = word[more:] & (owner[: len(hashes)] == owner[more:])
        owners.append(owner[more:][inside])
        places.append(np.array(hashes, np.int64)[inside] % buckets)
    return np.bincount(owner[word], minlength=len(texts)), np.concatenate(owners), np.concatenate(places)


def _joined(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch in lists of bounded size, each with its first row."""
    first, held, size = 0, [], 0
    for text in batch["text"]:
        text = text.as_py() or b""
        if held and size + len(text) > JOINED:
            yield first, held
            first, held, size = first + len(held), [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def bucket_counts(texts: DataFrame, buckets: int, longest: int = 1) -> np.ndarray:
    """How many features of all ``texts`` each bucket has. A task sends one row
    for each bucket, whatever it reads."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, held in _joined(batch):
                total += np.bincount(features(held, buckets, longest)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    found, counts = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas(), np.zeros(buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often the target has each
    bucket, rounded down; every bucket counts once more than it was seen."""
    n, total, wanted = len(documents), float(documents.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (total + n) / ((s + 1.0) * (wanted + n))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a draw from the Gumbel distribution, fixed by the doc_id."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def drawn_by_likeness(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000,
                      longest: int = 1, seed: int = 2024) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs`` (doc_id,
    text; other columns are ignored). ``rank`` counts the drawn documents from the
    highest score on, and is null for the others. ``percent`` of those with at
    least ``min_words`` words are drawn; of equal scores the smaller doc_id first.

    Null and empty texts have no features and weight 0. Rows without a doc_id share
    their noise and come last among equals. Rows that share a doc_id are ranked one
    by one. An empty ``target`` leaves the rarest features with the highest gain."""
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    def weigh(batches):
        for batch in batches:
            for first, held in _joined(batch):
                words, owner, bucket = features(held, buckets, longest)
                n = np.bincount(owner, minlength=len(held))
                weight = np.bincount(owner, gain[bucket], len(held)).astype(np.int64) // np.maximum(n, 1)
                ids = batch["doc_id"].slice(first, len(held))
                score = weight + np.array([noise(i, seed) for i in ids.to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (words.astype(np.int64), n.astype(np.int64), weight, score))],
                                                 names=["doc_id", "n_words", "n_features", "weight", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    scored = stored(texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long, score long"), "resampling")
    enough = F.col("n_words") >= min_words
    most = scored.filter(enough).count() * percent // 100
    ranked = with_position(scored.filter(enough), [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank", kind="long")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= most, F.col("rank")).alias("rank")).unionByName(
        scored.filter(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they are like the benchmark."""
    return drawn_by_likeness(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
