"""Prepare a text corpus for training: filter, clean, deduplicate, decontaminate and encode it.

Each stage takes the documents that the stage before it left and returns the documents that
stay, with their columns; the last returns every remaining document's pieces.  Between stages
the documents are written as Parquet and read again, so a stage never repeats an earlier one's
work, and a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import decontaminate, jaccard_join, line_dedup, pieces, quality
from contrail.llm.sources import read_table
from contrail.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without lines that many sources carry."""
    cleaned = line_dedup.remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8."""
    return jaccard_join.keep_one_per_group(docs, words=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of every document."""
    return pieces.encode_pieces(docs, pieces.read_model())


STAGES = [
    ("quality_rules", quality_rules),
    ("boilerplate", boilerplate),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` under `source_dir`."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
