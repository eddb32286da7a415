"""SimHash components, shared lines and benchmark leaks against brute force."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from samples import documents, odd_documents, prose
from turnaround.llm import simhash
from turnaround.llm.components import connected_components
from turnaround.llm.decontaminate import contaminated, without_benchmark
from turnaround.llm.line_dedup import LineRuns, drop_shared_lines, long_lines


def components(prints, radius):
    """Least index that each fingerprint reaches, by comparing all pairs."""
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= radius and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def test_fingerprint_counts_repeated_shingles_and_ignores_case():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("A b\tC\nd e") == simhash.fingerprint("a b c d E")
    assert simhash.fingerprint("É b c d") != simhash.fingerprint("é b c d")  # only A-Z change
    assert simhash.fingerprint("one two") == simhash.fingerprint(" one  two ") != 0


def test_near_pairs_connect_all_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 20)  # many small shards, so that links cross their borders
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**63, 60)
    prints = set(map(int, seeds))
    for seed in map(int, seeds):  # chains of steps of one to five bits
        for _ in range(4):
            for bit in rng.choice(63, rng.integers(1, 6), replace=False):
                seed ^= 1 << int(bit)
            prints.add(seed)
    prints = sorted(prints)
    found = connected_components(simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "print long"), len(prints)))
    named = {r["node"]: r["root"] for r in found.collect()}
    assert [named.get(p, p) for p in prints] == [prints[r] for r in components(prints, 4)]


def test_shards_keep_their_size_as_fingerprints_grow_in_number():
    rng = np.random.default_rng(6)
    sample, some = (rng.integers(0, 2**64, n, dtype=np.uint64) for n in (simhash.SAMPLE, 50_000))
    first, second = simhash.parts(some, 5)[:2]

    def crowd(leaves):  # the share of all values that a value meets in its leaf
        return ((np.bincount(leaves) / len(leaves)) ** 2).sum()

    for total, most_copies in [(10**6, 50), (10**7, 50), (10**8, 80), (10**9, 200)]:
        router = simhash.Router(sample, total, 4)
        _, inner, own = simhash.shards(router.inner[1], second, 1)
        size = total * crowd(simhash.shards(router.outer[0], first, 0)[1]) * crowd(inner[own])
        assert 300 < size < 1_500
        assert sum(len(row) for _, row, _ in router.routes(some)) < most_copies * len(some)


def test_components_of_documents(spark):
    base = prose(1, 400)
    texts = [base, base + " end", prose(2, 300), None, "", base.upper(), prose(2, 300), prose(3, 300)]
    rows = simhash.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    prints = [simhash.fingerprint(t) for t in texts]
    assert [r["fingerprint"] for r in rows] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in rows] == [r + 1 for r in components(prints, 4)]
    kept = simhash.without_near_duplicates(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in rows})


def test_different_texts_without_an_id_or_with_a_shared_one_stay(spark):
    rows = [(None, 1), (None, 2), (None, 1), (7, 3), (7, 4), (5, 3), (8, 5), (8, 5), (9, 6)]
    docs = spark.createDataFrame([(i, prose(seed, 80)) for i, seed in rows], "doc_id long, text string")
    left = [(r["doc_id"], r["text"]) for r in simhash.without_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == sorted([(i, prose(seed, 80)) for i, seed in [(None, 1), (None, 2), (5, 3), (7, 4), (8, 5), (9, 6)]], key=str)


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in connected_components(chain).collect()} == {0}
    assert connected_components(chain.limit(0)).count() == 0


def without_shared(texts, min_docs=5, min_chars=40):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    held = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    gone = lambda line, i: len(key(line)) >= min_chars and len(held[key(line)]) >= min_docs and max(held[key(line)]) != i
    return ["\n".join(line for line in (text or "").split("\n") if not gone(line, i)) for i, text in enumerate(texts)]


def test_shared_lines_go_from_all_but_the_last_document(spark):
    lines = ["This line is shared by many of the documents Ä", "short line", "Held by exactly five documents, no more and no less", "Held by four documents, which is not enough to go"]
    texts = [None, "", "\n\n", lines[0]]
    for i in range(40):
        own = [f"{lines[0]}  ", lines[1], prose(i, 12)]
        own += [lines[2].upper()] * (i % 8 == 0) + [lines[3]] * (i < 4) + [f"\t{lines[0].lower()}"] * (i % 3 == 0)
        texts.append("\n".join(own))
    rows = drop_shared_lines(documents(spark, texts), batches=7).orderBy("doc_id").collect()
    want = without_shared(texts)
    assert [r["text"] for r in rows] == want
    assert [r["n_lines"] for r in rows] == [len((t or "").split("\n")) for t in texts]
    assert all(r["n_dropped"] == 0 or r["n_dropped"] == len((t or "").split("\n")) - (len(w.split("\n")) if w else 0)
               for r, t, w in zip(rows, texts, want))


def test_runs_are_merged_level_by_level(spark):
    runs = LineRuns(spark, min_docs=3, fanout=2)
    lines = long_lines(documents(spark, [f"{prose(0, 10)}\n{prose(i, 10)}" for i in range(7)]), 40)
    for doc_id in range(7, 0, -1):
        runs.add(lines.filter(F.col("doc_id") == doc_id))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    settled = runs.settled().collect()
    assert len(settled) == 1 and settled[0]["keeper"] == 7 and settled[0]["n"] == 3  # later copies take no room


def test_benchmark_items_are_found_exactly_and_nearly(spark):
    items = [prose(100 + i, 30) for i in range(8)] + ["two words", None, ""]
    near = items[1].split()
    near[0] = "changed"
    half = " ".join(items[2].split()[:15])
    texts = [f"{prose(1, 50)} {items[0].upper()}! {prose(2, 50)}", f"{prose(3, 20)} {' '.join(near)} {prose(4, 20)}", f"{half} {prose(5, 60)}",
             prose(6, 500), None, "", f"{prose(7, 9)}\n\n{items[3].replace(' ', ',  ')}", "Some two words here", items[4]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r for r in contaminated(docs, bench, portion_chars=300).collect()}
    assert set(found) == {(1, 0), (2, 1), (7, 3), (8, 8), (9, 4)}
    assert found[1, 0]["similarity"] == 1.0 and found[1, 0]["start"] == 50 and 0.8 <= found[2, 1]["similarity"] < 1
    assert sorted(r["doc_id"] for r in without_benchmark(docs, bench).collect()) == [3, 4, 5, 6]


@pytest.mark.parametrize("empty", [False, True])
def test_odd_and_empty_tables(spark, empty):
    docs = odd_documents(spark)
    docs = docs.limit(0) if empty else docs
    n = docs.count()
    assert simhash.near_duplicates(docs).count() == n
    assert simhash.without_near_duplicates(docs).columns == docs.columns
    kept = drop_shared_lines(docs)
    assert kept.count() == n and kept.agg(F.sum("n_dropped")).first()[0] in (0, None)
    bench = spark.createDataFrame([(1, prose(2, 80)), (None, None)], "item_id long, text string")
    leaks = contaminated(docs, bench)
    assert [r["doc_id"] for r in leaks.collect()] == ([] if empty else [3])
    assert contaminated(docs, bench.limit(0)).count() == 0
    assert without_benchmark(docs, bench).columns == docs.columns
