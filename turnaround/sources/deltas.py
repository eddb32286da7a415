"""A keyed table kept as a base snapshot plus one delta folder per batch.

``<table>/base/next=<k>/`` holds every row as of the start of batch k;
``<table>/delta/epoch=<n>/`` holds the new rows of the keys batch n
changed. A key's current row is its row in the newest folder. A batch reads
only folders older than itself, so replaying it after a stop rewrites the
same delta; folders count only once Spark's committer has written their
``_SUCCESS`` marker. Writing a batch costs the batch, not the table; a
compaction now and then folds the deltas into a new base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnaround.operators.common import hadoop_path, stored


def committed(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the folders ``<prefix>=<number>`` whose write was finished."""
    root, fs = hadoop_path(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith(prefix + "=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def base_path(table: str, next_epoch: int) -> str:
    return f"{table.rstrip('/')}/base/next={next_epoch:010d}"


def delta_path(table: str, epoch: int) -> str:
    return f"{table.rstrip('/')}/delta/epoch={epoch:010d}"


def has_base(spark: SparkSession, table: str) -> bool:
    return bool(committed(spark, f"{table}/base", "next"))


def next_batch(spark: SparkSession, table: str) -> int:
    """The number after the last batch that the table holds."""
    return max([n - 1 for n in committed(spark, f"{table}/base", "next")] + committed(spark, f"{table}/delta", "epoch"), default=-1) + 1


def write_base(df: DataFrame, table: str, next_epoch: int) -> None:
    df.write.mode("overwrite").parquet(base_path(table, next_epoch))


def write_delta(df: DataFrame, table: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(delta_path(table, epoch))


def _base_and_deltas(spark: SparkSession, table: str, schema: T.StructType, before: int | None) -> tuple[DataFrame, DataFrame | None] | None:
    bases = [b for b in committed(spark, f"{table}/base", "next") if before is None or b <= before]
    if not bases:
        return None
    nxt = bases[-1]
    deltas = [e for e in committed(spark, f"{table}/delta", "epoch") if e >= nxt and (before is None or e < before)]
    base = spark.read.schema(schema).parquet(base_path(table, nxt)).withColumn("_epoch", F.lit(nxt - 1).cast("long"))
    if not deltas:
        return base, None
    d = spark.read.schema(schema).parquet(*[delta_path(table, e) for e in deltas])
    return base, d.withColumn("_epoch", F.regexp_extract(F.input_file_name(), r"epoch=(\d+)", 1).cast("long"))


def read_rows(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """All stored rows visible to batch ``before`` (all committed rows when
    None), each with ``_epoch``: the newest base not after ``before`` and
    the deltas from that base up to ``before``."""
    found = _base_and_deltas(spark, table, schema, before)
    return found and (found[0] if found[1] is None else found[0].unionByName(found[1]))


def current(rows: DataFrame, key: str) -> DataFrame:
    """Each key's row from its newest folder (the ``_epoch`` column dropped).
    ``max_by`` aggregates partially before the shuffle."""
    cols = [c for c in rows.columns if c not in (key, "_epoch")]
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("_epoch")).alias("r"))
    return picked.select(key, *[F.col("r")[c].alias(c) for c in cols])


def current_table(spark: SparkSession, table: str, schema: T.StructType, key: str, before: int | None = None) -> DataFrame:
    """The current row of every key. The base has one row per key already, so only
    the deltas are reduced to that, and the base gives way where they have the key.
    It isn't shuffled unless the deltas have very many keys."""
    base, deltas = _base_and_deltas(spark, table, schema, before)
    base = base.drop("_epoch")
    if deltas is None:
        return base
    altered = stored(current(deltas, key), "deltas")
    return base.join(altered.select(key), key, "left_anti").unionByName(altered)


def compact(spark: SparkSession, table: str, schema: T.StructType, key: str, next_epoch: int) -> None:
    """Fold everything before batch ``next_epoch`` into a new base."""
    write_base(current_table(spark, table, schema, key, before=next_epoch), table, next_epoch)
