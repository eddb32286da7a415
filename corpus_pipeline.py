"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and returns what the next one gets
as ``docs``; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.llm.common import read, stored
from turnaround.llm.decontaminate import without_benchmark
from turnaround.llm.line_dedup import drop_shared_lines
from turnaround.llm.packing import pack_texts
from turnaround.llm.quality_model import scored, train
from turnaround.llm.simhash import without_near_duplicates


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    weights = train(docs.select("doc_id", "text"), read(spark, data_dir, "labels"))
    return scored(docs, weights).filter("predicted = 1").select(*docs.columns)


def unshared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_benchmark(docs, read(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", unshared_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next begins."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
