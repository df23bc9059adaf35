"""Loading weather readings from stored forecast replies into dim_weather.

Only status-200 replies with a valid body are read; the station and time are
dropped, so equal readings from anywhere make one dimension row.  A reading
already in the dimension (from the feed or an earlier load) is not added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.config import WEATHER_FIELDS
from contrail.operators import dimensions as D
from contrail.operators.keys import row_count
from contrail.plans.feed_load import LoadPlan, warehouse_state
from contrail.plans.warehouse import UNIT, Warehouse
from contrail.sources.weather import parse_replies


def plan_weather_load(wh: Warehouse, replies: DataFrame, unit: str, source: str = "weather") -> LoadPlan:
    """Compute the dim_weather delta and audit of a reply batch; nothing is written."""
    state, dimension_unit = warehouse_state(wh, unit)
    existing = state["dim_weather"]
    # Replies are parsed once; the load goes on with one row per distinct reading.
    readings = parse_replies(replies).groupBy(*WEATHER_FIELDS).agg(F.count(F.lit(1)).alias("_replies")).checkpoint(eager=True)
    totals = replies.count()
    distinct, parsed = readings.agg(F.count(F.lit(1)), F.coalesce(F.sum("_replies"), F.lit(0))).first()
    counts = {"rows_extracted": int(totals), "rejected": int(totals - parsed),
              "skipped_duplicate": int(parsed - distinct)}
    if parsed == 0:
        counts.update(skipped_existing=0, rows_loaded=0, dimension_rows=0)
        return LoadPlan(source, unit, {}, {}, None, None, counts)
    delta = D.weather_delta(existing, readings.withColumn(UNIT, F.lit(unit)), null_safe=True, one_unit=True)
    loaded = row_count(delta)
    counts.update(skipped_existing=int(distinct - loaded), rows_loaded=int(loaded), dimension_rows=int(loaded))
    return LoadPlan(source, unit, {"dim_weather": delta}, {}, None, None, counts, dimension_unit)


def run_weather_load(wh: Warehouse, replies: DataFrame, source: str = "weather") -> LoadPlan:
    """Add new readings to dim_weather; stops without writing when no reply parses."""
    unit = wh.next_run(source)
    plan = plan_weather_load(wh, replies, unit, source)
    if plan.deltas:
        delta = plan.deltas["dim_weather"]
        if row_count(delta) > 0:
            wh.write("dim_weather", delta.withColumn(UNIT, F.lit(plan.dimension_unit)))
        wh.record(source, unit, "ok", plan.counts)
    return plan
