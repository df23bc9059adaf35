"""The corpus tables that the jobs of this package read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One corpus table: `documents`, `benchmark` or `labels`, a Parquet file or folder under `source_dir`."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")
