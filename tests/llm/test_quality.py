"""The learned classifier by held-out accuracy, the quality rules against brute force."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from samples import SCHEMA, documents, odd_documents, prose
from turnaround.llm.quality_model import BUCKETS, score_text, scored, train
from turnaround.llm.quality_rules import judged


def shouting(seed, n):
    """Made-up junk: words in capitals with signs."""
    return " ".join(w.upper() + random.Random(seed).choice("!$#") * 2 for w in prose(seed, n).split())


def test_classifier_learns_quality_on_held_out_documents(spark):
    texts = [(shouting if i % 3 == 0 else prose)(i, 20 + i % 50) for i in range(300)]
    docs = documents(spark, texts, 0)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)] + [(0, 0), (1, None), (2, 0)], "doc_id long, quality int")
    rows = scored(docs, train(docs, labels)).orderBy("doc_id").collect()
    assert all(r["predicted"] == int(r["doc_id"] % 3 != 0) for r in rows[200:])
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_long_texts_score_like_their_parts():
    weights = np.random.default_rng(0).normal(size=BUCKETS + 1).astype(np.float32)
    assert abs(score_text(prose(1, 200_000), weights) - score_text(prose(1, 20_000), weights)) < 0.05
    assert score_text(None, weights) == score_text("", weights)


def test_without_labels_every_document_scores_one_half(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in scored(docs, train(docs, labels)).collect()} == {0.5}
    assert scored(docs.limit(0), train(docs.limit(0), labels)).count() == 0


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(spark):
    pick = random.Random(3)
    texts = [" ".join(pick.choice(["a", "b", "c\n", "\n", "a$b", "漢字|", "\t"]) for _ in range(pick.randrange(40))) for _ in range(300)]
    docs = documents(spark, [*texts, None, "a a a a", "a b c a b c"]).unionByName(odd_documents(spark).select(*SCHEMA.names))
    want = Counter((r["doc_id"], *counts(r["text"])) for r in docs.collect())
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter(tuple(r[c] for c in names) for r in judged(docs).collect()) == want


def test_outliers_of_a_group_are_rejected_and_others_kept(spark):
    texts = [prose(i, 60 + i % 90) for i in range(400)] + [shouting(i, 80).replace(" ", " #|%$ ") for i in range(40)]
    rows = judged(documents(spark, texts, 0)).collect()
    assert all(r["kept"] == (r["doc_id"] < 400) for r in rows)
    assert not any(r["base_failed"] for r in rows)


def test_many_copies_of_junk_are_rejected(spark):
    junk = shouting(1, 80).replace(" ", " #|%$ ")
    rows = judged(documents(spark, [prose(i, 60 + i % 90) for i in range(200)] + [junk] * 100, 0)).collect()
    assert all(r["kept"] == (r["doc_id"] < 200) for r in rows)


def test_repeated_lines_alone_reject_a_text(spark):
    pick = random.Random(2)
    listed = "\n".join(pick.choice(prose(7, 20).split()) for _ in range(100))
    last = judged(documents(spark, [prose(i, 60 + i % 90) for i in range(200)] + [listed], 0)).filter("doc_id = 200 or not kept").collect()
    assert [(r["doc_id"], r["kept"], r["base_failed"]) for r in last] == [(200, False, False)]
    assert last[0]["n_dup_lines"] >= 75 and last[0]["n_repeat_words"] < 10


def test_rules_on_an_empty_table_and_a_group_of_equal_texts(spark):
    assert judged(odd_documents(spark).limit(0)).count() == 0
    same = judged(documents(spark, [prose(1, 60)] * 9))
    assert same.filter("kept").count() == 9
    assert same.agg(F.max("distance")).first()[0] == 0
