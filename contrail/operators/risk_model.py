"""Late-departure risk: a logistic regression on schedule features, trained on one year and scored on the next.

The features are the airline and the scheduled hour, weekday and month, each one-hot
encoded.  Origin and destination airports are kept in the feature table, but most
airports have too few flights per year for a per-airport weight to generalise: on
held-out years they lowered the area under the ROC curve, so the model leaves them out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("airline_code", "origin_code", "destination_code")
TIME_PARTS = ("hour", "weekday", "month")
LATE_MINUTES = 15


def features(extract: DataFrame) -> DataFrame:
    """Departed flights with the label and the schedule features the model may use."""
    flown = extract.where(F.col("actual_departure").isNotNull() & F.col("scheduled_departure").isNotNull())
    return flown.select(
        "flight_id", *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in CATEGORICAL],
        F.hour("scheduled_departure").alias("hour"), F.dayofweek("scheduled_departure").alias("weekday"),
        F.month("scheduled_departure").alias("month"), F.year("scheduled_departure").alias("year"),
        (F.col("delay_minutes") > LATE_MINUTES).cast("double").alias("late"))


MODEL_CATEGORIES = ("airline_code",) + TIME_PARTS


def fit(train: DataFrame) -> PipelineModel:
    """Fit indexers, one-hot encoders and a regularised logistic regression on training rows only."""
    cats = list(MODEL_CATEGORIES)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="late", regParam=0.05, elasticNetParam=0.0,
                               maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, model]).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability of a late departure per flight."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    return scored.select("flight_id", vector_to_array("probability")[1].alias("late_probability"))
