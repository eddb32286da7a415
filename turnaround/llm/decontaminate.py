"""Find documents that contain benchmark items, exactly or nearly.

Texts are compared by their runs of five words (lower case, without
punctuation). A window as long as an item slides over each document word by
word, and is looked at in three steps:

1. Two windows of n runs with similarity s share at least ``2ns / (1 + s)`` of
   them. A window with fewer runs known from items of its length can't match.
2. The window's SimHash is looked up in an index of the items' fingerprints. Both
   are cut into blocks; fingerprints within the radius agree in some block up to
   ``radius // blocks`` bits, and the index lists every item under all those
   values of its blocks, so the lookup misses none.
3. The items found are compared exactly: the weighted Jaccard similarity of the
   runs, each weighing as often as it occurs.

Documents are read once and never shuffled. The items go to the tasks in
portions of bounded size, one reading of the documents for each.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.llm.common import read

_WORD = re.compile(r"[^\W_]+")
_BITS, _BLOCKS = 64, 8
_SCHEMA = "doc_id long, item_id long, similarity double, start long, n_words long, n_bits int"


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total = (total ^ words[i : i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total


def simhash(hashes: np.ndarray) -> int:
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of hashes."""
    (a, n), (b, m) = np.unique(one, return_counts=True), np.unique(other, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    both = int(np.minimum(n[i], m[j]).sum())
    return both / (len(one) + len(other) - both)


class ItemIndex:
    """The runs and fingerprints of a portion of the benchmark. Items of fewer
    than ``shingle`` words are one run of all their words."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, least: float, radius: int):
        self.least, self.radius, self.words = least, radius, _WordHashes()
        self.items: list[tuple[int, int, np.ndarray, int]] = []
        for item_id, text in items:
            words = self.hashed(text)
            if len(words):
                size = min(shingle, len(words))
                runs = run_hashes(words, size)
                self.items.append((item_id, size, runs, simhash(runs)))
        #: For each run size, the lengths of the items that have a run.
        self.known: dict[int, dict[int, set[int]]] = {}
        for _, size, runs, _ in self.items:
            known = self.known.setdefault(size, {})
            for run in runs.tolist():
                known.setdefault(run, set()).add(len(runs))
        self.marks = {size: np.zeros(1 << 20, bool) for size in self.known}
        for size, known in self.known.items():
            self.marks[size][[run & 0xFFFFF for run in known]] = True
        width = _BITS // _BLOCKS
        near = [sum(1 << b for b in bits) for n in range(radius // _BLOCKS + 1) for bits in combinations(range(width), n)]
        self.blocks: list[dict[int, list[int]]] = [{} for _ in range(_BLOCKS)]
        for number, (_, _, _, print_) in enumerate(self.items):
            for block, table in enumerate(self.blocks):
                value = print_ >> width * block & (1 << width) - 1
                for flip in near:
                    table.setdefault(value ^ flip, []).append(number)

    def hashed(self, text: str | None) -> np.ndarray:
        return np.frombuffer(array("Q", map(self.words.__getitem__, _WORD.findall((text or "").lower()))), np.uint64)

    def lookup(self, print_: int) -> set[int]:
        """The items whose fingerprints are within the radius of this one."""
        width = _BITS // _BLOCKS
        some = set().union(*(t.get(print_ >> width * b & (1 << width) - 1, ()) for b, t in enumerate(self.blocks)))
        return {i for i in some if (self.items[i][3] ^ print_).bit_count() <= self.radius}

    def matches(self, text: str | None) -> Iterator[tuple[int, float, int, int, int]]:
        """item_id, similarity, first word, words and differing bits of the best
        window for every item in a text; the first of equal ones."""
        words = self.hashed(text)
        for size, known in self.known.items():
            runs = run_hashes(words, size)
            marked = np.flatnonzero(self.marks[size][(runs & np.uint64(0xFFFFF)).astype(np.int64)])
            held = {at: known[run] for at, run in zip(marked.tolist(), runs[marked].tolist()) if run in known}
            best: dict[int, tuple] = {}
            for length in sorted(set().union(*held.values())):
                hits = np.zeros(len(runs) + 1, np.int64)
                hits[[at + 1 for at, lengths in held.items() if length in lengths]] = 1
                before = np.cumsum(hits)
                n = min(length, len(runs))  # a shorter document is one window
                need = self.least * (length + n) / (1 + self.least) - 1e-9
                for at in np.flatnonzero(before[n:] - before[:-n] >= need).tolist():
                    window = runs[at : at + n]
                    print_ = simhash(window)
                    for i in self.lookup(print_):
                        item_id, own, item, other = self.items[i]
                        if own == size and (alike := similarity(window, item)) >= self.least and alike > best.get(i, (0, 0.0))[1]:
                            best[i] = (item_id, alike, at, n + size - 1, (print_ ^ other).bit_count())
            yield from best.values()


def _portions(items: DataFrame, most: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in lists of about ``most`` characters."""
    held, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        held.append((item_id, text))
        size += len(text or "")
        if size >= most:
            yield held
            held, size = [], 0
    yield held


def contaminated(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least: float = 0.8, radius: int = 20,
                 portion_chars: int = 8_000_000) -> DataFrame:
    """One row for each document row and benchmark item that it holds: doc_id,
    item_id, similarity (``least`` or more), start (first word of the best
    window), n_words and n_bits (by which the fingerprints differ).

    The default radius lies three standard deviations above the bits by which
    fingerprints of windows of similarity 0.8 differ. Null and empty texts hold
    nothing and are held by nothing; other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(portion: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(portion)

        def of(batches):
            index = ItemIndex(shared.value, shingle, least, radius)
            for batch in batches:
                rows = [(doc_id, *found) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]) for found in index.matches(text.as_py())]
                columns = list(zip(*rows)) or [[]] * 6
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["doc_id", "item_id", "similarity", "start", "n_words", "n_bits"])

        return texts.mapInArrow(of, _SCHEMA)

    return reduce(DataFrame.unionByName, map(search, _portions(benchmark, portion_chars)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item. Rows without a doc_id
    can't be told apart and go together."""
    leaks = contaminated(docs, benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_leak"]), "left_anti")
