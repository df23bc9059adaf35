"""Integrity checks the warehouse schema declares but Parquet does not enforce.

Each check is one aggregate per table, so a check of a large fact table is a
single scan with map-side combining.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.config import FEED_TEXT_LIMITS, WEATHER_DECIMAL_LIMITS
from contrail.functions.cleaning import number, trim_unicode
from contrail.schemas import FOREIGN_KEYS, REQUIRED_COLUMNS, UNIQUE_KEYS


def not_null_violations(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per required column: how many of its values are NULL."""
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("violations"))
            for c in cols])).alias("v")).select("v.*"))
    return reduce(DataFrame.unionByName, parts)


def unique_violations(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per checked key: the number of distinct non-null key values held by more than one row."""
    parts = []
    for table, cols in UNIQUE_KEYS:
        rows = tables[table].select(*cols).dropna(how="any")
        repeated = rows.groupBy(*cols).count().where(F.col("count") > 1)
        parts.append(repeated.agg(F.count(F.lit(1)).alias("repeated_values")).select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"), "repeated_values"))
    return reduce(DataFrame.unionByName, parts)


def orphan_violations(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per foreign key: child rows whose non-null value has no parent row."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        values = tables[child].select(F.col(col).alias("_fk")).where(F.col("_fk").isNotNull())
        parents = tables[parent].select(F.col(pcol).alias("_fk")).distinct()
        orphans = values.join(parents, "_fk", "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphans")).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), F.lit(parent).alias("parent_table"),
            "orphans"))
    return reduce(DataFrame.unionByName, parts)


_PROBLEM = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("problem", T.StringType())])


def type_conformance(lines: DataFrame) -> DataFrame:
    """Feed values that would not fit their warehouse column: text too long, or a weather number too large."""
    checks = []
    for col, limit in FEED_TEXT_LIMITS.items():
        value = trim_unicode(F.col(col)) if col == "flight_number" else F.col(col)
        checks.append(F.when(F.length(value) > limit, F.struct(F.lit(col).alias("column_name"),
                                                               F.lit("too_long").alias("problem"))))
    for col, bound in WEATHER_DECIMAL_LIMITS.items():
        rounded = F.round(F.col(col).try_cast("decimal(38,18)"), 2)
        # Text beyond the range of decimals is still a number, and too large.
        checks.append(F.when(F.coalesce(F.abs(rounded), F.abs(number(F.col(col)))) >= bound, F.struct(F.lit(col).alias("column_name"),
                                                               F.lit("overflow").alias("problem"))))
    found = lines.select("source_file", "line_no", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("p"))
    return found.select("source_file", "line_no", "p.column_name", "p.problem")
