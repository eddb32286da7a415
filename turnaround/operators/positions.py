"""Dense 1-based positions in a total order, overall or within a key,
computed without moving a whole group into one task.

The rows are range-partitioned on (key, order) and sorted within
partitions, so a key with very many rows spans several partitions. Each row
is stamped with ``monotonically_increasing_id`` (partition index in the
high bits, row index in the low 33 bits) and the stamped rows are stored, so
the stamps are fixed. A small table of
(partition, key) counts gives each key's offset in each partition by a
running sum; a row's position is that offset plus its distance from the
key's first row in the partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnaround.operators.common import stored

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: list[Column], name: str = "position", within=None, kind: str = "int") -> DataFrame:
    """Add ``name``: the row's 1-based rank in ``order``, over all rows or
    within each value of the ``within`` column(s). Give a total order for a
    deterministic result, and ``kind`` "long" for more than 2**31 rows."""
    keys = [within] if isinstance(within, str) else list(within or [])
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    stamped = df.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("_stamp", F.monotonically_increasing_id())
    stamped = stored(stamped, "positions")
    stamped = stamped.withColumns(
        {"_part": F.shiftright(F.col("_stamp"), 33), "_local": F.col("_stamp").bitwiseAND(F.lit(_LOW_BITS))}
    )
    counts = stamped.groupBy("_part", *[F.col(k).alias("_k" + str(i)) for i, k in enumerate(keys)]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    kcols = ["_k" + str(i) for i in range(len(keys))]
    w = (Window.partitionBy(*kcols) if kcols else Window.partitionBy()).orderBy("_part")
    offsets = counts.select(
        "_part", *kcols, "_first",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    cond = [stamped["_part"] == offsets["_part"]] + [stamped[k].eqNullSafe(offsets[c]) for k, c in zip(keys, kcols)]
    joined = stamped.join(offsets, reduce(lambda a, b: a & b, cond), "inner")
    pos = (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast(kind)
    return joined.select(*[stamped[c] for c in df.columns], pos.alias(name))
