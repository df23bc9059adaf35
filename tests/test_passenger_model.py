from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from contrail.operators import passenger_model as M
from contrail.operators.extract import confirmed_passengers_per_flight
from contrail.plans import jobs
from contrail.sources.tables import read_source

DEPARTURE = datetime(2024, 3, 20, 9, 30)


def test_only_bookings_before_the_limit_are_known(spark):
    limit = DEPARTURE - timedelta(days=14)
    times = [limit - timedelta(days=40), limit - timedelta(microseconds=1), limit - timedelta(microseconds=1),
             limit, limit + timedelta(hours=1), limit + timedelta(days=3), None]
    flights = spark.createDataFrame([(1, DEPARTURE), (2, DEPARTURE), (3, None)], "flight_id long, scheduled_departure timestamp_ntz")
    bookings = spark.createDataFrame([(1, t) for t in times] + [(3, limit), (9, limit)], "flight_id long, booked_at timestamp_ntz")
    assert sorted(map(tuple, M.known_bookings(flights, bookings).collect())) == [(1, 3), (2, 0), (3, 0)]
    assert M.known_bookings(flights, bookings.limit(0)).agg(F.sum("known_bookings")).first()[0] == 0


def test_forecast_beats_the_median_and_carries_over_to_a_charter(spark, root, tmp_path):
    source, path = os.path.join(root, "sf0.01"), str(tmp_path / "model")
    flights, bookings = (read_source(spark, source, name) for name in ("flights", "bookings"))
    rows = jobs.passenger_forecast(spark, source, model_path=path)
    assert rows.columns == ["flight_id", "known_bookings", "forecast_passengers"]
    actual = confirmed_passengers_per_flight(flights, bookings)
    year = F.year("scheduled_departure")
    before = actual.join(flights.where(year == 2023), "flight_id").agg(F.median("passenger_count")).first()[0]
    got = rows.join(actual, "flight_id").agg(
        F.count(F.lit(1)).alias("flights"), F.min("forecast_passengers").alias("least"),
        F.sum(F.abs(F.col("forecast_passengers") - F.col("passenger_count"))).alias("error"),
        F.sum(F.abs(before - F.col("passenger_count"))).alias("median_error"),
        F.sum("forecast_passengers").alias("forecast"), F.sum("passenger_count").alias("passengers"),
        F.max_by(F.try_divide("forecast_passengers", "passenger_count"), "passenger_count").alias("largest")).first()
    assert got.flights == flights.where(year == 2024).count() and got.least >= 0
    assert got.error <= 0.65 * got.median_error
    assert abs(got.forecast / got.passengers - 1) <= 0.1
    assert abs(got.largest - 1) <= 0.1
    again = M.forecast(PipelineModel.load(path), flights.where(year == 2024), bookings)
    assert again.exceptAll(rows).isEmpty()


def test_a_changed_source_is_loaded_again(spark, tmp_path):
    built = []
    for day in ("monday", "monday", "tuesday"):
        target = tmp_path / "airlines.parquet"
        if not built or day == "tuesday":
            target.write_bytes(day.encode())
        jobs._memo(spark, str(tmp_path), "test", lambda: built.append(day))
    assert built == ["monday", "tuesday"]
