"""Stages that turn raw documents into training sequences, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymesh.llm.decontamination import contaminated_documents
from skymesh.llm.line_dedup import drop_shared_lines
from skymesh.llm.packing import pack_documents
from skymesh.llm.quality_rules import keep_good_documents
from skymesh.llm.queries import benchmark_items
from skymesh.llm.simhash import near_duplicates
from skymesh.session import new_run_dir
from skymesh.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that an earlier document has; ``n_chars`` follows the text."""
    cleaned = drop_shared_lines(docs).select("row.*", F.col("text").alias("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the least id of each group of near copies.

    Rows that repeat an id are one document and stay together; a row without an
    id has no group and stays.
    """
    groups = near_duplicates(docs, shingle=3, radius=2)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(),
                     "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item; a row without an id stays."""
    leaks = contaminated_documents(docs, benchmark_items(read_table(spark, root, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; each result is written to the shared work folder."""
    docs = read_table(spark, root, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
