"""Stream sources, batch-numbered sinks and readers of their results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from turnaround.operators.common import hadoop_path
from turnaround.sources.schemas import SCHEMAS
from turnaround.sources.tables import table_path


#: What a batch reads at most, unless the caller says otherwise. A file is never split.
BATCH_BYTES = 16 << 30


def stream_source(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a parquet file, or a folder of parquet files, as a stream with a
    declared schema. New files dropped into a folder are picked up. A batch
    reads up to ``BATCH_BYTES``, or so many files."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    path, files = hadoop_path(spark, source)
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(source)
    folder, name = os.path.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, source: str | None = None, max_files_per_trigger=None) -> DataFrame:
    return stream_source(spark, source or table_path(data_dir, name), SCHEMAS[name], max_files_per_trigger)


def epoch_path(table: str, epoch: int) -> str:
    return f"{table.rstrip('/')}/epoch={epoch:010d}"


def write_epoch(df: DataFrame, table: str, epoch: int) -> None:
    """Write one micro-batch's rows to its own folder (idempotent on replay)."""
    df.write.mode("overwrite").parquet(epoch_path(table, epoch))


def read_epochs(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All micro-batch folders of a table, with the batch number as ``epoch``."""
    full = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    return spark.read.schema(full).option("basePath", table).parquet(table)


def latest_per_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """For update-mode deltas: each key's row from its latest batch."""
    row = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(key).agg(F.max_by(row, F.col("epoch")).alias("r"))
    return picked.select(key, *[F.col("r")[c].alias(c) for c in columns])


def start(query_writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    w = query_writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input; raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

