"""Tables are replaced in one step: a stopped replacement leaves the old rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from contrail.plans.versions import CurrentTable, current_path, replace_table
from contrail.plans.warehouse import UNIT, Warehouse


def test_a_stopped_replacement_leaves_the_old_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    spark.range(3).write.parquet(path)
    assert current_path(spark, path) == path
    with pytest.raises(Exception, match="stopped half-way"):
        replace_table(spark.range(0, 100, 1, 4).select(F.when(F.col("id") > 70, F.raise_error(F.lit("stopped half-way"))).otherwise(F.col("id")).alias("id")), path)
    assert os.path.exists(f"{path}.v00000001") and current_path(spark, path) == path
    replace_table(spark.read.parquet(path).select((F.col("id") + 10).alias("id")), path)
    assert current_path(spark, path).endswith("table.v00000002")
    assert sorted(r.id for r in spark.read.parquet(current_path(spark, path)).collect()) == [10, 11, 12]


def test_a_current_table_keeps_the_version_before(spark, tmp_path):
    table = CurrentTable(spark, f"{tmp_path}/table")
    assert table.read() is None
    for i in range(4):
        table.replace(spark.range(i + 1) if i == 0 else table.read().unionByName(spark.range(i, i + 1)))
    assert table.read().count() == 4
    assert sorted(os.listdir(tmp_path)) == ["table.v00000003", "table.v00000004"]
    assert CurrentTable(spark, f"{tmp_path}/table").read().count() == 4


def test_a_load_counts_once_it_is_in_the_log(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    files = spark.createDataFrame([("a.csv",), ("b.csv",)], "unit string")
    wh.write("_files", files.withColumn(UNIT, F.lit("csv-000001")))  # the load stopped before its entry in the log
    assert wh.finished_files("csv").isEmpty() and wh.next_run("csv") == "csv-000001"
    wh.record("csv", "csv-000001", "ok", {"rows_loaded": 5}, files=files)
    assert sorted(r.unit for r in wh.finished_files("csv").collect()) == ["a.csv", "b.csv"]
    assert wh.finished_files("other").isEmpty() and wh.log().count() == 1 and wh.next_run("csv") == "csv-000002"


def test_a_copy_changes_alone(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh").create()
    wh.write("dim_airport", spark.createDataFrame([(1, "CMB", "CMB Airport", "CMB", "Unknown", "u")], f"airport_key int, airport_code string, airport_name string, city string, country string, {UNIT} string"))
    wh.record("csv", "u", "ok")
    other = wh.copy(f"{tmp_path}/copy")
    other.replace("dim_airport", other.stored("dim_airport").withColumn("city", F.lit("Colombo")))
    assert [w.table("dim_airport").first().city for w in (wh, other)] == ["CMB", "Colombo"]
    assert other.log().count() == 1 and other.table("fact_flight").isEmpty()
    other.register("copied")
    assert spark.sql("SELECT city FROM copied.dim_airport").first().city == "Colombo"
