"""Small shared steps: the shared folder, and tables stored between two steps."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that holds it, whichever Spark reaches."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def shared_root(spark: SparkSession) -> str:
    """Folder for tables and state this library writes when the caller names
    none: the cluster's checkpoint folder (``spark.checkpoint.dir``), else
    the SQL warehouse folder. On a cluster a warehouse on the driver's own
    disk is refused, since executors would each write to theirs."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        given = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = given.get() if given.isDefined() else None
    if not base:
        base, master = spark.conf.get("spark.sql.warehouse.dir"), spark.sparkContext.master
        alone = master == "local" or master.startswith("local[")
        if not alone and hadoop_path(spark, base)[1].getScheme() == "file":
            raise ValueError(f"{base} is local to one machine: set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/turnaround"


def stable_folder(spark: SparkSession, job: str, key: str) -> str:
    """Default output folder of a job for one input folder: re-running the
    job on the same input finds and replaces its own earlier output."""
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/{job}/{digest}"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job (streams start from scratch)."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and go on from the
    files, so that neither a later step nor a lost executor repeats its work,
    and Spark knows its size when it picks a join. The files go when the
    session's JVM ends."""
    spark = df.sparkSession
    path = fresh_folder(spark, job)
    df.write.parquet(path)
    at, files = hadoop_path(spark, path)
    files.deleteOnExit(at)
    return spark.read.schema(df.schema).parquet(path)


def common_keys(df: DataFrame, key: list[str], share: int = 1000) -> DataFrame:
    """The keys that each hold over 1/``share`` of the rows: fewer than ``share``."""
    most = df.count() // share + 1
    return stored(df.groupBy(*key).count().filter(F.col("count") > most).select(*key), "common-keys")


def join_spread(left: DataFrame, right: DataFrame, key: list[str], often: DataFrame | None = None) -> DataFrame:
    """Inner join on ``key`` where a few keys may hold most rows of ``left``;
    ``right`` has one row per key. Both are read more than once, so store what
    is costly.

    The rows of ``right`` for the :func:`common_keys` of ``left`` (``often``, if
    known) are broadcast, so theirs of ``left`` stay where they are; all other
    keys are small and meet in an ordinary join."""
    often = common_keys(left, key) if often is None else often
    hot = right.join(F.broadcast(often), key, "left_semi")
    cold = left.join(F.broadcast(often), key, "left_anti").join(right, key)
    return left.join(F.broadcast(hot), key).unionByName(cold)
