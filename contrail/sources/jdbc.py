"""Reading the operational database over JDBC.

`read_table` reads one table with its declared columns, split into parallel
range reads on a numeric key.  Parallel reads of different tables share no
snapshot: read a quiet source, or a replica at a fixed point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schemas import SOURCE_SCHEMAS


def read_table(spark: SparkSession, url: str, table: str, options: dict | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 1) -> DataFrame:
    """One operational table with its declared columns and types, optionally in parallel key ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column and lower is not None and upper is not None and partitions > 1:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    schema = SOURCE_SCHEMAS[table]
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
