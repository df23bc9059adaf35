"""Passenger forecast: how many seats a flight will have confirmed, from what is booked two weeks before it leaves.

A flight ends up with about as many passengers as it has bookings at that time, times a fixed ratio:
some bookings fall away and others still come.  The ratio alone is too low for flights that nobody has
booked yet, and too high for well booked ones, so a forest of regression trees learns the difference
from the known bookings and the schedule.  Beyond the bookings it has seen, a tree's answer stays the
same and the ratio carries the forecast, so a charter with thousands of seats gets thousands.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.extract import confirmed_passengers_per_flight

DAYS_AHEAD = 14
FEATURES = ("known_bookings", "hour", "weekday", "month")


def known_bookings(flights: DataFrame, bookings: DataFrame, days: int = DAYS_AHEAD) -> DataFrame:
    """Every flight with the number of its bookings made earlier than `days` before departure, whatever became of them.

    Repeated rows count each; bookings without a time, and all of a flight without a departure time, don't.
    Whole days are counted before they meet the flights; only bookings of a flight's last day are compared
    one by one, and they are joined by flight and day, so a flight with very many bookings is spread over tasks.
    """
    limits = (flights.select("flight_id", (F.col("scheduled_departure") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("_until"))
              .where(F.col("_until").isNotNull()).withColumn("_last_day", F.to_date("_until")))
    made = bookings.select("flight_id", "booked_at", F.to_date("booked_at").alias("_day")).where(F.col("booked_at").isNotNull())
    whole_days = (made.groupBy("flight_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
                  .join(limits, "flight_id").where(F.col("_day") < F.col("_last_day")).select("flight_id", "_n"))
    last_day = (made.join(limits.withColumnRenamed("_last_day", "_day"), ["flight_id", "_day"])
                .where(F.col("booked_at") < F.col("_until")).groupBy("flight_id").agg(F.count(F.lit(1)).alias("_n")))
    known = whole_days.unionByName(last_day).groupBy("flight_id").agg(F.sum("_n").alias("_known"))
    return flights.select("flight_id").join(known, "flight_id", "left").select(
        "flight_id", F.coalesce("_known", F.lit(0)).cast("long").alias("known_bookings"))


def features(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Scheduled flights with what is known two weeks ahead."""
    scheduled = flights.where(F.col("scheduled_departure").isNotNull())
    when = F.col("scheduled_departure")
    return known_bookings(scheduled, bookings).join(
        scheduled.select("flight_id", F.hour(when).alias("hour"), F.dayofweek(when).alias("weekday"), F.month(when).alias("month")),
        "flight_id")


def fit(flights: DataFrame, bookings: DataFrame) -> PipelineModel:
    """Learn from flights that have left; the model turns rows of `features` into `forecast_passengers`.

    A flight's error weighs less the more bookings it has, so one charter doesn't bend the trees.
    """
    rows = features(flights, bookings).join(confirmed_passengers_per_flight(flights, bookings), "flight_id").checkpoint(eager=True)
    flown, passengers, known = rows.agg(F.count(F.lit(1)), F.sum("passenger_count"), F.sum("known_bookings")).first()
    if not flown:
        raise ValueError("no scheduled flights to learn from")
    ratio = passengers / known if known else 0.0
    rows = rows.select(*FEATURES, (F.col("passenger_count") - ratio * F.col("known_bookings")).alias("difference"),
                       (1 / F.greatest(F.col("known_bookings"), F.lit(1))).alias("weight"))
    forest = RandomForestRegressor(labelCol="difference", weightCol="weight", predictionCol="predicted_difference", numTrees=20,
                                   maxDepth=6, minInstancesPerNode=50, featureSubsetStrategy="all", seed=7)
    forecast = SQLTransformer(statement=f"SELECT *, greatest(0D, {ratio!r}D * known_bookings + predicted_difference) "
                                        "AS forecast_passengers FROM __THIS__")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest, forecast]).fit(rows)


def forecast(model: PipelineModel, flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row per scheduled flight: flight_id, known_bookings and forecast_passengers."""
    return model.transform(features(flights, bookings)).select("flight_id", "known_bookings", "forecast_passengers")
