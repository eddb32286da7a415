"""Tables stored by a key, so that joins and groups on it need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_by_key(rows: DataFrame, table: str, path: str, key: str, buckets: int = 64) -> DataFrame:
    """Store ``rows`` at ``path`` as the catalog's ``table``, in ``buckets`` by ``key``,
    in place of what it held. Returns the stored rows.

    Two tables stored with the same number of buckets are joined where they lie; any
    other one is dealt out to the buckets. A large bucket, such as that of a key with
    a large share of the rows, is written by several tasks: each sorts its part by
    ``key`` into a file of that bucket, so no task has to hold all of it."""
    dealt = rows.hint("rebalance", buckets, key)
    dealt.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return rows.sparkSession.table(table)
