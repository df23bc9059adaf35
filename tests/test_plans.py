"""Physical plans of loads and reports: no Python evaluation, no nested-loop joins, no single-task windows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from contrail.plans import reports
from contrail.plans.master import run_master_load
from contrail.plans.warehouse import Warehouse

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "Exchange SinglePartition")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def captured(spark, root):
    """Plans of every frame a full load checkpoints, and the warehouse it leaves."""
    plans = []
    original = DataFrame.checkpoint

    def recording(self, *args, **kwargs):
        plans.append(plan_text(self))
        return original(self, *args, **kwargs)

    DataFrame.checkpoint = recording
    try:
        wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
        run_master_load(spark, wh, os.path.join(root, "sf0.001"))
    finally:
        DataFrame.checkpoint = original
    return plans, wh


def test_load_plans_stay_in_the_jvm_and_distributed(captured):
    plans, _ = captured
    assert len(plans) > 10
    for text in plans:
        assert not any(bad in text for bad in FORBIDDEN), text[:2000]


@pytest.mark.parametrize("report", ["airline_performance", "route_performance", "monthly_airline_trend",
                                    "daily_punctuality", "airport_departure_performance", "weather_delay_impact",
                                    "route_passenger_volume", "airline_monthly_rank"])
def test_report_plans(captured, report):
    _, wh = captured
    text = plan_text(getattr(reports, report)(wh))
    assert not any(bad in text for bad in FORBIDDEN), text[:2000]
    assert "HashAggregate" in text or "SortAggregate" in text
