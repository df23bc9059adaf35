"""The star-schema warehouse: six Parquet tables under one location.

Each table is partitioned by `load_unit`, the load (a whole source run, or one
landing file) that wrote the rows.  A load computes its complete delta first,
then writes parents before children and facts last, each with dynamic partition
overwrite.  Writing a unit therefore replaces exactly that unit's rows: a unit
interrupted mid-write is recomputed against the warehouse without its own
partial rows and written again, never twice.  A load log holds one row per load,
written last, so a load counts as finished as a whole or not at all; restarted streams and
per-file runs skip the landing files of finished loads.

Stored rows change only by replacing their table with a new version, in one step.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans.versions import current_path, replace_table
from contrail.schemas import DEFAULT_VALUES, REQUIRED_COLUMNS, TEXT_LIMITS, WAREHOUSE_SCHEMAS
from contrail.session import path_exists

UNIT = "load_unit"

# Source under which the load log names landing files taken back out; loads skip them.
WITHDRAWN = "withdrawal"

# Lineage kept with every fact: where it came from (not part of the reported fact columns).
FACT_LINEAGE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("flight_id", T.LongType()),
])

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_extracted", T.LongType()),
    T.StructField("skipped_existing", T.LongType()),
    T.StructField("skipped_duplicate", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("error", T.StringType()),
])

# Landing files that a load applied one by one; they count once the load is logged.
FILES_SCHEMA = T.StructType([T.StructField("unit", T.StringType())])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("flight_id", T.LongType()),
    T.StructField("flight_number", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def stored_schema(name: str) -> T.StructType:
    """Columns as stored: the declared ones, fact lineage, and the load unit partition."""
    if name == "fact_flight":
        fields = WAREHOUSE_SCHEMAS[name].fields + FACT_LINEAGE.fields
    elif name == "_quarantine":
        fields = QUARANTINE_SCHEMA.fields
    elif name == "_files":
        fields = FILES_SCHEMA.fields
    else:
        fields = WAREHOUSE_SCHEMAS[name].fields
    return T.StructType(list(fields) + [T.StructField(UNIT, T.StringType())])


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty frame of a table never written; it knows its size, so no job is needed to count it."""
    frame = spark.createDataFrame([], schema)
    frame.row_count = 0
    frame._contrail_stats = {None: (0, 0), **{f.name: (0, 0) for f in schema.fields}}
    return frame


@dataclass
class Warehouse:
    """Six warehouse tables, a quarantine table, a load log and the landing files loaded, at `location`."""

    spark: SparkSession
    location: str

    def path(self, table: str) -> str:
        """The folder of the table's current version."""
        return current_path(self.spark, os.path.join(self.location, table))

    def create(self) -> "Warehouse":
        """Create the six tables (empty, with their declared columns) where they do not exist yet."""
        for name in WAREHOUSE_SCHEMAS:
            if not path_exists(self.spark, self.path(name)):
                self.spark.createDataFrame([], stored_schema(name)).write.mode("overwrite").parquet(self.path(name))
        return self

    def describe(self) -> DataFrame:
        """One row per column of the six tables, with its type, text limit, whether it must have a value, default and the table's rows."""
        columns = [(table, f.name, f.dataType.simpleString(), TEXT_LIMITS.get(f.name), f.name in REQUIRED_COLUMNS[table],
                    DEFAULT_VALUES.get(f.name), self.stored(table).count()) for table, schema in WAREHOUSE_SCHEMAS.items() for f in self.table(table).schema]
        return self.spark.createDataFrame(columns, "table_name string, column_name string, data_type string, max_length int, required boolean, "
                                                   "default_value string, row_count long")

    def register(self, database: str | None = None) -> None:
        """Expose the six tables to SQL as views, temporary ones or those of `database`, with their declared columns.

        Views show the tables as they are now; register again after a table was replaced.
        """
        for name, schema in WAREHOUSE_SCHEMAS.items():
            if database:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
                self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {', '.join(schema.fieldNames())} FROM parquet.`{self.path(name)}`")
            else:
                self.table(name).createOrReplaceTempView(name)

    def stored(self, name: str, exclude_units: Iterable[str] = ()) -> DataFrame:
        """All stored columns of a table, without the rows of `exclude_units` (pruned by partition)."""
        schema = stored_schema(name)
        if not path_exists(self.spark, self.path(name)):
            return _empty(self.spark, schema)
        rows = self.spark.read.schema(schema).parquet(self.path(name))
        excluded = list(exclude_units)
        if excluded:
            rows = rows.where(~F.col(UNIT).isin(excluded))
        return rows

    def table(self, name: str, exclude_units: Iterable[str] = ()) -> DataFrame:
        """The declared columns of a warehouse table."""
        stored = self.stored(name, exclude_units)
        if getattr(stored, "row_count", None) == 0:
            return _empty(self.spark, WAREHOUSE_SCHEMAS[name])
        return stored.select(*WAREHOUSE_SCHEMAS[name].fieldNames())

    def write(self, name: str, rows: DataFrame) -> None:
        """Write a computed delta; its load units replace any earlier rows of the same units."""
        schema = stored_schema(name)
        cols = [F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                for f in schema.fields]
        (rows.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(UNIT).parquet(self.path(name)))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Let `rows`, all stored columns of a whole table, take the place of the stored ones, in one step."""
        replace_table(rows.select(*stored_schema(name).fieldNames()), os.path.join(self.location, name), [UNIT])

    def copy(self, location: str) -> "Warehouse":
        """A warehouse at `location` with the same rows, which can be changed without touching this one."""
        other = Warehouse(self.spark, location).create()
        for name in (*WAREHOUSE_SCHEMAS, "_quarantine", "_files"):
            if path_exists(self.spark, self.path(name)):
                self.stored(name).write.mode("append").partitionBy(UNIT).parquet(other.path(name))
        self.log().write.parquet(other.path("_load_log"))
        return other

    def log(self) -> DataFrame:
        """One row per finished or failed load, with its counts."""
        if not path_exists(self.spark, self.path("_load_log")):
            return self.spark.createDataFrame([], LOAD_LOG_SCHEMA)
        return self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(self.path("_load_log"))

    def record(self, source: str, batch: str, status: str, counts: dict | None = None, error: str | None = None,
               files: DataFrame | None = None) -> None:
        """Log the load `batch` as finished or failed, in one row.

        `files` (column `unit`) names the landing files that it applied one by one.  They are written first: without the
        row in the log they don't count.
        """
        if files is not None:
            self.write("_files", files.withColumn(UNIT, F.lit(batch)))
        numbers = [int((counts or {}).get(c, 0)) for c in ("rows_extracted", "skipped_existing", "skipped_duplicate", "rejected", "rows_loaded")]
        self.spark.createDataFrame([(source, batch, status, *numbers, error)], LOAD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("_load_log"))

    def finished_files(self, source: str) -> DataFrame:
        """Landing files that finished loads of a source applied one by one, as a frame with column `unit`."""
        done = self.log().where((F.col("source") == source) & (F.col("status") == "ok")).select(F.col("batch").alias(UNIT))
        return self.stored("_files").join(done, UNIT, "left_semi").select("unit").distinct()

    def next_run(self, source: str) -> str:
        """A new name for a whole-source run: source-1, source-2, ..."""
        return f"{source}-{self.log().where(F.col('source') == source).select('batch').distinct().count() + 1:06d}"
