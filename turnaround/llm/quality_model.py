"""A document quality classifier from learned word and character n-gram vectors.

Each word, pair of words, and run of three or four bytes has a vector in a hashed
table. A document is the mean of its vectors, and a softmax layer turns the
mean into class probabilities. Stochastic gradient descent in numpy learns the
table and the layer together on a bounded sample of labelled documents, in one
task. For two classes the layer can be applied to each vector beforehand, so the
scoring tasks get one number per bucket and read each text once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.llm.common import read

BUCKETS = 1 << 17
#: Labelled documents of each class that the model learns from, at most.
PER_CLASS = 2_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PORTION = 1 << 19


def _bucket(values: np.ndarray) -> np.ndarray:
    return ((values * _MIX) >> np.uint64(47)).astype(np.int32)


def features(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, words and pairs of words in some bytes, and where
    each begins. All pairs of equal words share a bucket."""
    wide = text.astype(np.uint64)
    found, places, gram = [], [], wide
    for n in (2, 3, 4):
        if len(text) < n:
            break
        gram = gram[:-1] | wide[n - 1 :] << np.uint64(8 * (n - 1))
        if n > 2:
            found.append(_bucket(gram + np.uint64(n << 40)))
            places.append(np.arange(len(gram)))
    inside = np.concatenate([[False], text > 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(starts):
        # a word's hash is the difference of two prefix sums, moved to a common exponent
        at = np.arange(len(text)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(text)]])))
        powers = np.cumprod(np.full(int(at.max()) + 1, np.uint64(1_000_003)))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((wide + np.uint64(1)) * powers[at])])
        words = sums[ends] - sums[starts]
        found += [_bucket(words ^ np.uint64(1 << 63)), _bucket(words[1:] ^ words[:-1])]
        places += [starts, starts[1:]]
    return (np.concatenate(found), np.concatenate(places)) if found else (np.zeros(0, np.int32), np.zeros(0, np.int64))


def fit(texts: list[str], labels: np.ndarray, dim: int = 8, epochs: int = 4, rate: float = 0.5, seed: int = 0) -> np.ndarray:
    """For each bucket, the learned difference of the classes' logits; the last
    number is the layer's own. Labels are 0 and 1."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    layer, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    counted = []
    for text in texts:
        ids, counts = np.unique(features(np.frombuffer(text.encode(), np.uint8))[0], return_counts=True)
        counted.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    steps, step = max(1, epochs * len(texts)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            ids, share = counted[i]
            mean = share @ table[ids]
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            error *= rate * (1 - step / steps)
            step += 1
            back = layer @ error
            layer -= np.outer(mean, error)
            bias -= error
            table[ids] -= np.outer(share, back) * 20  # each vector gets a small share of the document's error
    return np.append(table @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0]).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> np.ndarray:
    """The model for ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    At most ``per_class`` documents of each class are learned from, those with
    the least hashes of their doc_id. Documents with differing labels are left
    out. Without labels every document scores one half."""
    agreed = labels.groupBy(F.col("doc_id").alias("_id")).agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
    agreed = agreed.filter("quality = _most and quality in (0, 1)")
    ids = [agreed.filter(F.col("quality") == q).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for q in (0, 1)]
    chosen = F.broadcast(ids[0].unionByName(ids[1]))
    sample = docs.join(chosen, docs["doc_id"] == chosen["_id"]).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "quality")

    def learn(batches):
        rows = sorted((r for b in batches for r in zip(b["doc_id"].to_pylist(), b["text"].to_pylist(), b["quality"].to_pylist())))
        weights = fit([r[1] for r in rows], np.array([r[2] for r in rows], np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], names=["weights"])

    found = sample.dropDuplicates(["doc_id"]).repartition(1).mapInArrow(learn, "weights binary").first()
    return np.frombuffer(found["weights"], np.float32) if found else np.zeros(BUCKETS + 1, np.float32)


def score_text(text: str | None, weights: np.ndarray) -> float:
    """Probability of class 1. Long texts are read in overlapping portions."""
    data, total, count = np.frombuffer((text or "").encode(), np.uint8), 0.0, 0
    for at in range(0, len(data), _PORTION):
        ids, places = features(data[at : at + _PORTION + 3])
        ids = ids[places < _PORTION]
        total, count = total + float(weights[ids].sum(dtype=np.float64)), count + len(ids)
    logit = total / max(1, count) + float(weights[-1])
    return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def scored(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 if the score is ``threshold``
    or more). A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(lambda t: score_text(t, shared.value)).astype("float64")

    return docs.withColumn("score", score(F.col("text").cast("string"))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out() -> F.Column:
    """True for the quarter of documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned without the held-out labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    weights = train(docs, read(spark, data_dir, "labels").filter(~held_out()))
    return scored(docs, weights).select("doc_id", held_out().alias("held_out"), "score", "predicted")
