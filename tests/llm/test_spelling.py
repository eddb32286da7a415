"""Spelling variants, compared with all pairs of words. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from samples import documents, odd_documents
from turnaround.llm import spelling
from turnaround.llm.spelling import near_words, spelling_forms


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def altered(word, pick):
    i, letter = pick.randrange(len(word)), pick.choice("abcdeéßnrstÿ")
    return pick.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])


def vocabulary(n):
    pick = random.Random(n)
    words = {"".join(pick.choices("etaoinshrdlucmfwypvbgkéüß", k=pick.randrange(6, 13))) for _ in range(n)}
    for _ in range(4):
        words |= {altered(w, pick) for w in sorted(words)[:n]}
    return sorted(w for w in words if len(w) >= 7) + ["x" * 3000, "x" * 2999, "aaaaaaaa", "aaaaaaab", "aaaaaaa"]


@pytest.mark.parametrize("shard", [10_000, 30])
def test_near_words_equal_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(spelling, "SHARD", shard)
    words = vocabulary(150)
    found = [(r["word"], r["other"]) for r in near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if a != b and is_near(a, b)}


def plain_forms(texts, least=7, min_count=2, times=10):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= least)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    rows = {}
    for word, n in counts.items():
        others = [(-counts[o], o) for o in counts if o != word and is_near(word, o)]
        best = min(others, default=None)
        form = best and -best[0] >= times * n and best[1] or None
        rows[word] = [form, None, n, len(others), counts[form] if form else None]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
    return {w: tuple(r) for w, r in rows.items()}


def test_forms_and_roots_equal_all_pairs(spark):
    pick = random.Random(2)
    words = vocabulary(40)
    # chains of variants, each ten times as common as the one before
    texts = ["anchored " * 2000 + "ancored " * 200, "ancoredd " * 20 + "ancoreddé " * 2, "Straßen " * 30 + "STRAßEN strasßen strasßen Àbcdefg àbcdefg àbcdefg"]
    texts += [" ".join(pick.choice(words) * 1 for _ in range(60)) for _ in range(60)] + [None, "", "short words"]
    found = {r["word"]: tuple(r)[1:] for r in spelling_forms(documents(spark, texts)).collect()}
    assert found == plain_forms(texts)
    assert found["ancoreddé"][:2] == ("ancoredd", "anchored")


def test_letter_counts_add_up():
    counts = spelling.letter_counts([b"", b"eat", "Éee".lower().encode("latin-1")])
    assert counts.sum(axis=1).tolist() == [0, 3, 3] and counts[2, 0] == 2 and counts[2, -1] == 1
    assert len(np.unique(spelling.reachable(5))) == 5 + 10 + 1 + 5


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert spelling_forms(docs).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling_forms(docs).count() > 0 and spelling_forms(docs.limit(0)).count() == 0
