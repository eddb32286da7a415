"""Quality rules for texts: counts, hard limits, and robust outlier rejection.

The counts of a text become a vector of shares. For each language and source the
minimum covariance determinant estimates where most vectors lie: it looks for
the part of the documents with the tightest covariance by starting from a robust
centre and, again and again, taking the nearest documents by Mahalanobis
distance and estimating anew. Documents far from their group's estimate are
rejected. Outliers can't hide by shifting the estimate, as they never enter it.

Everything is built from SQL functions. Each text is read once; the estimates
run on its stored counts, by aggregates with partial sums, so that a source
with most documents is no heavier than others.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.llm.common import BLANKS, common_keys, join_spread, let, read, stored

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GROUP = ["lang", "source"]
#: Part of the documents that the estimate rests on, and the median of the
#: chi-squared distribution with four degrees of freedom that belongs to it. With
#: half of them, outliers stay out as long as they are the smaller half.
CORE, CORE_CHI2 = 0.5, 3.357
#: Least fall of the covariance's log determinant that counts as a change of the
#: core: smaller ones are within the error of the approximate percentiles.
CHANGE = 1e-3
#: The least standard deviation of each share: smaller differences don't count.
FLOORS = [0.06, 0.045, 0.2, 0.12]
#: The greatest robust distance kept: the root of the 97.5th percentile of the same
#: chi-squared distribution. Each share can exceed it alone.
FARTHEST = 3.338


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _repeated(words: Column) -> Column:
    """Words in runs of three that occur twice or more.

    Each run is one positive number: the upper bits of its hash, and its place in
    the lower ones. Sorted, equal runs are neighbours that differ in the lower bits
    only, and these bits tell their places."""

    def runs(words: Column) -> Column:
        size = F.size(words)
        room = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(size)).cast("int"))
        mask = F.lit((1 << 63) - 1).bitwiseXOR(room - 1)
        return let(F.struct(room.alias("room"), mask.alias("mask")), lambda bits: let(F.sort_array(F.transform(
            F.sequence(F.lit(0), size - 3),
            lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]).bitwiseAND(bits["mask"]) + i)), lambda found: places(found, bits["room"])))

    def places(found: Column, room: Column) -> Column:
        same = F.filter(found, lambda x, i: (x.bitwiseXOR(F.get(found, i - 1)) < room) | (x.bitwiseXOR(F.get(found, i + 1)) < room))
        return let(F.sort_array(F.transform(same, lambda x: x.bitwiseAND(room - 1))), covered)

    def covered(at: Column) -> Column:
        """Words covered by runs of three beginning at these places."""
        gaps = F.transform(at, lambda x, i: F.least(F.get(at, i + 1) - x, F.lit(3)))  # the last has no next one: 3
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(words, runs))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the counts of each text and ``n_lines`` (lines with a
    word). A null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    split = docs.select("doc_id", *GROUP, text.alias("text"))
    return split.select(
        "doc_id", *GROUP,
        let(_words(F.col("text")), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated(words).alias("n_repeat_words"))).alias("w"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
    ).select("doc_id", *GROUP, "w.*", "n_symbols", "l.*")


def shares() -> list[Column]:
    """The transformed counts: word length (its logarithm), symbols per character,
    repeated lines and repeated words, the last three as square roots."""
    per = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    return [F.log(F.greatest(per("word_chars", "n_words"), F.lit(1.0))), F.sqrt(per("n_symbols", "word_chars")),
            F.sqrt(per("n_dup_lines", "n_lines")), F.sqrt(per("n_repeat_words", "n_words"))]


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of v0, v1, ... by forward substitution with
    the Cholesky factor in the columns f_i_j."""
    solved: list[Column] = []
    for i in range(size):
        rest = F.col(f"v{i}") - F.col(f"m{i}")
        for j, x in enumerate(solved):
            rest = rest - F.col(f"f_{i}_{j}") * x
        solved.append(rest / F.col(f"f_{i}_{i}"))
    return sum((x * x for x in solved[1:]), solved[0] * solved[0])


def _estimate(core: DataFrame, size: int) -> DataFrame:
    """Mean and Cholesky factor of the covariance for each group, and ``spread``,
    the logarithm of its determinant."""
    pairs = [(j, i) for i, j in combinations_with_replacement(range(size), 2)]
    sums = core.groupBy(*GROUP).agg(*[F.avg(f"v{i}").alias(f"m{i}") for i in range(size)],
                                    *[F.covar_pop(f"v{i}", f"v{j}").alias(f"c_{i}_{j}") for i, j in pairs])
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") + (FLOORS[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}")
            sums = sums.withColumn(f"f_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"f_{j}_{j}"))
    spread = sum((2 * F.log(f"f_{i}_{i}") for i in range(1, size)), 2 * F.log("f_0_0"))
    return sums.select(*GROUP, *[f"m{i}" for i in range(size)], *[f"f_{i}_{j}" for i, j in pairs], spread.alias("spread"))


def _with_distance(vectors: DataFrame, estimate: DataFrame, size: int, often: DataFrame) -> DataFrame:
    return join_spread(vectors, estimate, GROUP, often).withColumn("d2", _distance(size)).select(*vectors.columns, "d2")


def robust_distance(vectors: DataFrame, size: int) -> DataFrame:
    """``vectors`` (lang and source without nulls, v0, v1, ...) with ``d2``, the
    squared distance from the group's minimum-covariance-determinant estimate.

    The determinant falls with every step until the core stays the same, so the
    steps end when it falls no more in any group."""
    often = common_keys(vectors, GROUP)  # groups that would burden one task of a join
    medians = vectors.groupBy(*GROUP).agg(*[F.percentile_approx(f"v{i}", 0.5, 10_000).alias(f"m{i}") for i in range(size)])
    start = [F.lit(FLOORS[i] if i == j else 0.0).alias(f"f_{i}_{j}") for i in range(size) for j in range(i + 1)]
    estimate = stored(medians.select("*", *start, F.lit(float("inf")).alias("spread")), "estimates")
    while True:
        far = _with_distance(vectors, estimate, size, often)
        edge = stored(far.groupBy(*GROUP).agg(F.percentile_approx("d2", CORE, 10_000).alias("edge")), "estimates")
        found = _estimate(join_spread(far, edge, GROUP, often).filter("d2 <= edge"), size)
        before = estimate.select(*GROUP, F.col("spread").alias("_before"))
        tighter = stored(found.join(before, GROUP).filter(F.col("spread") < F.col("_before") - CHANGE).drop("_before"), "estimates")
        if tighter.isEmpty():
            break
        estimate = stored(estimate.join(tighter, GROUP, "left_anti").unionByName(tighter), "estimates")
    # the nearest part alone looks too tight: scale to what its edge should be
    return join_spread(far, edge, GROUP, often).withColumn("d2", F.col("d2") / F.greatest(F.col("edge") / CORE_CHI2, F.lit(1.0))).drop("edge")


def judged(docs: DataFrame, farthest: float = FARTHEST) -> DataFrame:
    """doc_id, the counts, ``base_failed``, ``distance`` and ``kept`` for every row
    of ``docs`` (doc_id, text, lang, source; other columns are ignored).

    A text fails the base rules with fewer than 50 words or with over half of its
    words in repeated runs of three. The others are kept up to ``farthest`` from
    their group's estimate; a null language or source is a group like any other."""
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP]
    counts = stored(text_counts(docs.select("doc_id", "text", *named)), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    vectors = counts.withColumn("base_failed", failed).withColumns({f"v{i}": v for i, v in enumerate(shares())})
    passed = robust_distance(vectors.filter("not base_failed"), len(FLOORS)).withColumn("distance", F.sqrt("d2")).drop("d2")
    rows = passed.unionByName(vectors.filter("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return rows.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.col("distance") <= farthest)).alias("kept"), "distance")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judged(read(spark, data_dir, "documents"))
