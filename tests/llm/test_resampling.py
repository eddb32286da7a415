"""Importance resampling, compared with a plain count of every text by itself. All texts are made up."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from samples import ODD_TEXTS, documents, odd_documents, prose
from turnaround.llm import resampling
from turnaround.llm.resampling import drawn_by_likeness, features


def plain_features(text, buckets, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(run.encode()) % buckets for run in runs)


@pytest.mark.parametrize("longest", [1, 3])
def test_joined_texts_have_the_features_of_each_text(longest):
    texts = [*ODD_TEXTS, "A b_c-d E9", "x", "", "y z"]
    words, owner, bucket = features([(t or "").encode() for t in texts], 97, longest)
    for i, text in enumerate(texts):
        assert (words[i], Counter(bucket[owner == i].tolist())) == plain_features(text, 97, longest)


def plain_draw(texts, target, percent, min_words, buckets, longest):
    own, wanted = [plain_features(t, buckets, longest) for t in texts], [plain_features(t, buckets, longest) for t in target]
    s, t = sum((c for _, c in own), Counter()), sum((c for _, c in wanted), Counter())
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
    rows = {}
    for i, (n_words, counts) in enumerate(own, 1):
        n = counts.total()
        weight = sum(gain(b) * k for b, k in counts.items()) // n if n else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = n_words, n, weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    enough = sorted((-score, i) for i, (n_words, _, _, score) in rows.items() if n_words >= min_words)
    ranks = {i: rank for rank, (_, i) in enumerate(enough[: len(enough) * percent // 100], 1)}
    return {i: (n, weight, score, ranks.get(i)) for i, (_, n, weight, score) in rows.items()}


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_count(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "JOINED", 3000)  # several lists of texts in a batch
    texts = [*ODD_TEXTS, *[prose(i % 50, 5 + i % 40) for i in range(200)]]
    target = [prose(1000 + i, 30) for i in range(5)] + [prose(7, 40), None]
    found = drawn_by_likeness(documents(spark, texts).repartition(3), documents(spark, target), 30, 20, 500, longest).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == plain_draw(texts, target, 30, 20, 500, longest)


def test_documents_like_the_target_are_drawn_more_often(spark):
    like, other = "amber harbour lantern orchard".split(), "gravel tunnel engine basket".split()
    pick = np.random.default_rng(0)
    texts = [" ".join(pick.choice(like if i % 10 == 0 else other, 40)) for i in range(1000)]
    drawn = drawn_by_likeness(documents(spark, texts, 0), documents(spark, [" ".join(like * 50)]), 10).filter("rank is not null").collect()
    assert len(drawn) == 100 and sum(r["doc_id"] % 10 == 0 for r in drawn) > 50


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert drawn_by_likeness(docs, docs).count() == docs.count()
    assert drawn_by_likeness(docs, docs.limit(0)).filter("rank is null").count() > 0
    assert drawn_by_likeness(docs.limit(0), docs).count() == 0
