"""Group the spelling variants of words.

Two words are near if they differ by one letter that was inserted, deleted or
replaced. A rare word with a far more common one near it is taken for a variant of
that word.

Near words are found with a trie over letter counts. The letters are divided into
groups, and each level of the trie parts the words by how many letters of one group
they have. A word and a near one have the same counts, but for one letter too many
in one group and one too few in another, so a search walks down depth first and may
spend one surplus and one deficit on its way. The words in the leaves it reaches are
compared letter by letter.

The upper levels of the trie are its shards. They are as many as it takes to keep
each shard small, whatever the number of words. A word is sent to its own shard and
to those that it can reach; of two words, only one is sent to the other's.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnaround.llm.common import stored

#: Groups of letters with about the same share of usual texts; all others are one more group.
GROUPS = ["e", "a", "n", "i", "t", "r", "s", "o", "l", "du", "cm", "hp", "gb", "vfy"]
#: The most words of its own that a shard should have, and those of a leaf.
SHARD, LEAF = 10_000, 6
_GROUP = np.full(256, len(GROUPS))
for _number, _letters in enumerate(GROUPS):
    _GROUP[list(_letters.encode("latin-1"))] = _number
#: What a group's letters and each letter of a word add to the number of a shard.
_WEIGHTS = np.random.default_rng(1).integers(1, 2**63, len(GROUPS) + 2, np.uint64) | np.uint64(1)


def words_of(docs: DataFrame, least: int = 7, held: int = 300_000) -> DataFrame:
    """``word`` and ``n``: how often all texts have each unbroken run of ``least``
    or more letters A-Z, a-z and À-ÿ, with A-Z in lower case."""
    word = re.compile(f"[a-zÀ-ÿ]{{{least},}}")

    def count(batches):
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    counts.update(word.findall(text.as_py().lower().decode()))
                if len(counts) > held:
                    yield rows()
                    counts.clear()
        yield rows()

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row for each word, with its number of letters of each group."""
    lengths = np.array([len(word) for word in words], np.int64)
    row, wide = np.repeat(np.arange(len(words)), lengths), len(GROUPS) + 1
    place = row * wide + _GROUP[np.frombuffer(b"".join(words), np.uint8)]
    return np.bincount(place, minlength=len(words) * wide).reshape(-1, wide)


def shard_numbers(counts: np.ndarray, depth: int) -> np.ndarray:
    """The shard of each word if the trie's first ``depth`` levels, below one for
    the length of words, are divided into shards."""
    return counts[:, :depth].astype(np.uint64) @ _WEIGHTS[:depth] + counts.sum(axis=1).astype(np.uint64) * _WEIGHTS[-1]


def reachable(depth: int) -> np.ndarray:
    """What to add to a word's shard to get all shards with near words that don't
    look for it themselves: words longer by one, and words as long that have more
    letters in the first group in which they differ."""
    one = _WEIGHTS[:depth]
    replaced = (one[:, None] - one)[np.triu_indices(depth, 1)]
    return np.concatenate([one, replaced, _WEIGHTS[-1:], one + _WEIGHTS[-1]])


def near(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which words of ``others`` are near which of ``own``, for two tables of letters
    whose words are as long or, in ``others``, shorter by one."""
    short = others.shape[1]
    if short == own.shape[1]:
        return np.count_nonzero(own[:, None] != others, axis=2) == 1
    ahead = np.logical_and.accumulate(own[:, None, :short] == others, axis=2).sum(axis=2)
    behind = np.logical_and.accumulate(own[:, None, :0:-1] == others[:, ::-1], axis=2).sum(axis=2)
    return ahead + behind >= short


def search(words: list[bytes], own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of near words, each pair once: one of the words marked ``own``, all as
    long, and another of these or of those that look for them."""
    counts, lengths = letter_counts(words), np.array([len(word) for word in words])

    def letters(rows: np.ndarray) -> np.ndarray:
        return np.frombuffer(b"".join([words[i] for i in rows.tolist()]), np.uint8).reshape(len(rows), -1)

    def walk(inside: np.ndarray, asking: np.ndarray, spent: np.ndarray, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not len(asking):
            return
        if len(inside) <= LEAF or level == counts.shape[1]:
            table = letters(inside)
            for length in np.unique(lengths[asking]):
                some = asking[lengths[asking] == length]
                step = max(1, (1 << 22) // (len(inside) * int(length)))
                for at in range(0, len(some), step):
                    block = some[at : at + step]
                    a, b = np.nonzero(near(table, letters(block)))
                    once = ~own[block[b]] | (inside[a] < block[b])
                    yield inside[a][once], block[b][once]
            return
        here, there = counts[inside, level], counts[asking, level]
        for n in np.unique(here):
            more = there - n  # a surplus of one spends the first bit, a deficit the second
            price = np.where(more == 1, 1, np.where(more == -1, 2, 0))
            may = (np.abs(more) <= 1) & (price & spent == 0)
            yield from walk(inside[here == n], asking[may], (spent | price)[may], level + 1)

    mine = np.flatnonzero(own)
    if len(mine):
        yield from walk(mine, np.arange(len(words)), np.zeros(len(words), np.int64), 0)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``n``, how often the other one occurs, for all near
    words of ``words`` (word, n), in both directions."""

    def sizes(batches):
        for batch in batches:
            counts = letter_counts([w.encode("latin-1") for w in batch["word"].to_pylist()])
            for depth in range(len(GROUPS) + 1):
                number, n = np.unique(shard_numbers(counts, depth), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), depth)), pa.array(number.view(np.int64)), pa.array(n)], names=["depth", "shard", "n"])

    largest = words.select("word").mapInArrow(sizes, "depth long, shard long, n long").groupBy("depth", "shard").agg(F.sum("n").alias("n"))
    fits = [r["depth"] for r in largest.groupBy("depth").agg(F.max("n").alias("n")).collect() if r["n"] <= SHARD]
    depth = min(fits, default=len(GROUPS))
    steps = reachable(depth)

    def send(batches):
        for batch in batches:
            shard = shard_numbers(letter_counts([w.encode("latin-1") for w in batch["word"].to_pylist()]), depth)
            for step in [np.uint64(0), *steps]:
                own = pa.array(np.full(len(shard), step == 0))
                yield pa.RecordBatch.from_arrays([pa.array((shard + step).view(np.int64)), batch["word"], batch["n"], own], names=["shard", "word", "n", "own"])

    def pairs(shard: pa.Table) -> pa.Table:
        words, n = shard["word"].to_pylist(), shard["n"].to_numpy()
        found = list(search([w.encode("latin-1") for w in words], shard["own"].to_numpy()))
        one, other = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))
        left, right = np.concatenate([one, other]), np.concatenate([other, one])
        named = pa.array(words, pa.string())
        return pa.table({"word": named.take(pa.array(left)), "other": named.take(pa.array(right)), "n": n[right]})

    sent = words.select("word", "n").mapInArrow(send, "shard long, word string, n long, own boolean")
    return sent.groupBy("shard").applyInArrow(pairs, "word string, other string, n long")


def spelling_forms(docs: DataFrame, least: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of ``docs`` (text; other
    columns are ignored) that has ``least`` or more letters and occurs ``min_count``
    times or more.

    ``form`` is the most common near word, the first in code-point order of equally
    common ones, if it is at least ``times`` as common as the word; else null.
    ``root`` is where the forms lead: the form's form and so on. Null and empty texts
    have no words; without any words there are no rows."""
    words = stored(words_of(docs, least).filter(F.col("n") >= min_count), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "other")).alias("best"))
    enough = -F.col("best.n") >= times * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("best.n")).alias("form_n")), "words")
    # each pass follows twice as many forms; they end, as each is more common than the one before
    roots, moved = formed.filter("form is not null").select("word", F.col("form").alias("root")), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "words")
        moved, roots = not roots.filter("moved").isEmpty(), roots.drop("moved")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
