"""Drop lines that many documents share, with an index of line hashes that
grows batch by batch.

The index is made of sorted runs. Each batch of documents looks its line
hashes up in the runs by a merge join that keeps those not settled yet, and
adds what is left as a run of its own. A hash is settled once enough documents
hold it: its lines go, and later copies take no more room. When a level has
``fanout`` runs, they are merged into one run of the next level, so that an
index of n batches has about ``fanout * log(n)`` runs.

Batches come in descending order of doc_id, so the document that keeps a line
is known when the line's hash is settled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.llm.common import BLANKS, join_spread, let, read, stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH = ["h", "g"]


class LineRuns:
    """Levelled sorted runs of line hashes: for each hash the number of
    documents that hold it and the largest doc_id of these."""

    def __init__(self, spark: SparkSession, min_docs: int = 5, fanout: int = 4):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*_HASH).agg(F.sum("n").alias("n"), F.max("keeper").alias("keeper"))

    def settled(self) -> DataFrame | None:
        """Hashes that enough documents hold, or None before the first batch."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).filter(F.col("n") >= self.min_docs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of ``lines`` (doc_id and the hash columns)."""
        new = lines.groupBy(*_HASH).agg(F.countDistinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
        known = self.settled()
        if known is not None:
            new = new.join(known.hint("merge"), _HASH, "left_anti")
        self.levels[0].append(stored(new.sortWithinPartitions(*_HASH), "line-runs"))
        for depth, level in enumerate(self.levels):
            if len(level) == self.fanout:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(stored(self._merged(level).sortWithinPartitions(*_HASH), "line-runs"))
                level.clear()


def line_key(line: Column) -> Column:
    """What makes two lines equal: no blanks at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), _UPPER, _UPPER.lower())


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Place and 96-bit hash of every line whose key has ``min_chars`` code
    points or more. ``body`` tells apart texts that share a doc_id."""
    keys = F.transform(F.split("text", "\n"), line_key)
    places = docs.filter("doc_id is not null").select("doc_id", F.xxhash64("text").alias("body"), F.posexplode(keys).alias("at", "key"))
    return places.filter(F.char_length("key") >= min_chars).select("doc_id", "body", "at", F.xxhash64("key").alias("h"), F.hash("key").alias("g"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 5) -> DataFrame:
    """``docs`` with every line gone whose key has at least ``min_chars`` code
    points and is in at least ``min_docs`` documents, but for the largest doc_id
    holding it. Adds ``n_lines`` (before) and ``n_dropped``.

    Rows that share a doc_id count as one document and each keep their own
    lines. A null text is one empty line; a row without a doc_id isn't counted
    and loses nothing. Other columns stay as they are."""
    lines = stored(long_lines(docs, min_chars), "line-hashes")
    edges = lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    edges = [None, *sorted({int(e) for e in edges}, reverse=True), None]
    runs = LineRuns(docs.sparkSession, min_docs)
    for high, low in zip(edges, edges[1:]):
        batch = lines if high is None else lines.filter(F.col("doc_id") <= high)
        runs.add(batch if low is None else batch.filter(F.col("doc_id") > low))
    settled = runs.settled()
    gone = join_spread(lines, stored(settled.select(*_HASH, "keeper"), "line-hashes"), _HASH).filter("doc_id <> keeper")
    gone = gone.groupBy(F.col("doc_id").alias("_doc"), F.col("body").alias("_body")).agg(F.collect_set("at").alias("_gone"))
    text = F.coalesce("text", F.lit(""))
    found = docs.join(gone, (docs["doc_id"] == gone["_doc"]) & (F.xxhash64(docs["text"]) == gone["_body"]), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), F.col("_gone"))
    joined = let(F.split(text, "\n"), lambda all_: F.array_join(F.transform(kept, lambda i: all_[i]), "\n"))
    found = found.withColumn("n_lines", F.size(F.split(text, "\n")).cast("long")).withColumns({
        "n_dropped": F.coalesce(F.size("_gone"), F.lit(0)).cast("long"),
        "text": F.when(F.col("_gone").isNull(), text).otherwise(joined)})
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return found.select(*own, "n_lines", "n_dropped")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and the checksum of what is left of every document."""
    kept = drop_shared_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
