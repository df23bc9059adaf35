"""Warehouse creation, SQL access and the command-line runner."""

from __future__ import annotations

import os
import tempfile

from contrail.__main__ import available, main
from contrail.plans.warehouse import Warehouse
from contrail.schemas import WAREHOUSE_SCHEMAS


def test_create_makes_empty_tables_with_declared_columns(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-")).create()
    for name, schema in WAREHOUSE_SCHEMAS.items():
        table = wh.table(name)
        assert table.columns == schema.fieldNames()
        assert table.count() == 0
    wh.register()
    assert spark.sql("SELECT count(*) AS n FROM fact_flight").first()["n"] == 0


def test_command_line_runs_a_job(spark, root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "dedup")
    assert "flight_number_dedup" in available() and "csv_warehouse" not in available()
    assert main(["flight_number_dedup", os.path.join(root, "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["flight_number", "source_file", "line_no", "lines"]
    assert written.count() > 0
