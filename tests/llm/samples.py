"""Small documents that the tests share. All texts are made up."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
                       T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType())])
WORDS = "river stone amber cloud harbour violet engine meadow lantern copper willow thunder basket orchard mirror tunnel feather gravel".split()


def prose(seed: int, n: int) -> str:
    """``n`` words that differ from seed to seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def documents(spark, texts, first: int = 1):
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


#: Null, empty and blank texts, odd characters, ties and copies.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "a\x00b   c d", "<|endoftext|> İstanbul ßẞ 漢字 👩‍👩‍👧 é", "\r\nline\r\n\x0b\x0c", "x" * 5000, prose(1, 5000), prose(1, 5000)]


def odd_documents(spark):
    """Rows with nulls in every column, a repeated doc_id, a repeated row, and
    extra columns named like those that the operators add."""
    rows = [(i, t, "en", "web", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, prose(2, 80), None, None, None), (None, prose(3, 80), "en", None, 5), (None, None, None, None, None), (4, "one", "en", "web", 1)]
    extra = ["score", "predicted", "length", "piece", "fingerprint", "component_id", "n_lines", "n_dropped", "n_replaced", "kept", "similarity", "count", "start"]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", *[f"'mine' AS {name}" for name in extra])
