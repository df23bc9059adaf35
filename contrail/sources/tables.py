"""Source tables stored as Parquet, read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from contrail.schemas import OLTP_TABLES, SOURCE_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table with its declared column types (column pruning and filters reach the scan)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


def read_oltp(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six operational tables, by name."""
    return {name: read_source(spark, source_dir, name) for name in OLTP_TABLES}
