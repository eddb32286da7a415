"""Repeated passages, compared with a look at every run of words. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from samples import ODD_TEXTS, documents, odd_documents, prose
from turnaround.llm import repeated_spans
from turnaround.llm.repeated_spans import repeated_places, without_repeated_spans


def plain(texts, span):
    """What is left of each text, and how many words go."""
    seen, left = set(), []
    for text in texts:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - span + 1):
            run = tuple(words[i : i + span])
            if run in seen:
                gone[i : i + span] = [True] * span
            seen.add(run)
        left.append((b" ".join(w for w, g in zip(words, gone) if not g).decode(), len(words), sum(gone)))
    return left


def corpus():
    pick = random.Random(4)
    passages = [prose(500 + i, pick.randrange(15, 60)) for i in range(12)]
    texts = [*ODD_TEXTS]
    for i in range(150):
        parts = [prose(i, pick.randrange(25))]
        for _ in range(pick.randrange(3)):
            passage = pick.choice(passages).split()
            if pick.random() < 0.4:  # a near copy, or a part of the passage
                passage[pick.randrange(len(passage))] = "changed"
            passage = passage[pick.randrange(4) :]
            parts += [" ".join(passage), prose(2000 + i, pick.randrange(8))]
        texts.append("\n".join(parts))
    # the same word or two over and over, a text that repeats itself, copies
    return texts + ["again " * 90, "to and fro " * 40, "again " * 30, f"{passages[0]} {passages[0]}", texts[20], texts[20], prose(9, 19), prose(9, 20), prose(9, 21)]


@pytest.mark.parametrize("often", [1, 100, 10**9])  # no anchor, some or all are taken apart at once
@pytest.mark.parametrize("chunk", [1 << 23, 2000])
def test_what_is_left_equals_a_look_at_every_run(spark, monkeypatch, chunk, often):
    monkeypatch.setattr(repeated_spans, "CHUNK", chunk)
    monkeypatch.setattr(repeated_spans, "OFTEN", often)
    texts = corpus()
    rows = without_repeated_spans(documents(spark, texts).repartition(4)).orderBy("doc_id").collect()
    assert [(r["text"], r["n_words"], r["n_removed"]) for r in rows] == plain(texts, 20)


def test_other_lengths(spark):
    texts = corpus()
    rows = without_repeated_spans(documents(spark, texts), span=12, anchor=5).orderBy("doc_id").collect()
    assert [(r["text"], r["n_words"], r["n_removed"]) for r in rows] == plain(texts, 12)


def test_long_copies_are_found_as_whole_paths(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "OFTEN", 1)
    found = repeated_places(documents(spark, [prose(1, 2000)] * 3)).agg(F.count("*"), F.sum("size")).first()
    assert found[1] == 2 * 1981 and found[0] < found[1] / 4


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    kept = without_repeated_spans(docs)
    assert kept.count() == docs.count() and set(kept.columns) == {*docs.columns, "n_words", "n_removed"}
    assert {r["doc_id"]: r["n_removed"] for r in kept.collect() if r["n_removed"]} == {10: 5000}
    assert without_repeated_spans(docs.limit(0)).count() == 0
