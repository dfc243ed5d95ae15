"""Classify whether a roost inflated a night's count, based on the timing of passes.

Bats leave a roost together just after sunset and return just before sunrise. Elsewhere activity starts later
and is spread out. The features are therefore the fractions of a night's passes in dusk and dawn time windows.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrange.functions.dates import pass_night, seconds_since_noon
from refrange.functions.sun import sunrise_minutes, sunset_minutes
from refrange.operators.timing import DETECTOR_KEY

# Time window boundaries, in minutes after sunset and before sunrise.
TIME_WINDOW_BOUNDS = (-15, 30, 45, 90)
TIME_WINDOWS = {
    f"{anchor}_{end}": (anchor, start, end)
    for anchor in ("dusk", "dawn")
    for start, end in pairwise(TIME_WINDOW_BOUNDS)
}
# Added to each fraction's denominator, so that small samples (two early passes out of two) carry little weight.
SHRINKAGE = 5
RIDGE_PENALTY = 0.01


def build_detector_night_features(passes: DataFrame) -> DataFrame:
    """Build features per detector, position and night, labelled by whether the uploader ``flagged`` a roost."""
    sun_args = (F.col("night"), F.col("lat"), F.col("lon"))
    minute = seconds_since_noon() / 60
    timed_passes = passes.withColumn("night", pass_night())
    timed_passes = timed_passes.withColumns(
        {
            "dusk": minute - sunset_minutes(*sun_args),
            "dawn": sunrise_minutes(*sun_args) - minute,
        }
    )
    window_fractions = [
        (
            F.count_if((F.col(anchor) >= start) & (F.col(anchor) < end))
            / (F.count("*") + SHRINKAGE)
        ).alias(name)
        for name, (anchor, start, end) in TIME_WINDOWS.items()
    ]
    return timed_passes.groupBy(*DETECTOR_KEY, "lat", "lon", "night").agg(
        F.min("id").alias("first_pass_id"),
        F.count("*").alias("pass_rows"),
        (F.count_if("activity_elevated_by_roost") > 0).alias("flagged"),
        F.log(F.count("*")).alias("log_passes"),
        *window_fractions,
    )


def fit(nights: DataFrame) -> PipelineModel:
    """Fit a logistic regression on detector nights."""
    stages = [
        VectorAssembler(inputCols=["log_passes", *TIME_WINDOWS], outputCol="features"),
        LogisticRegression(family="binomial", regParam=RIDGE_PENALTY, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        nights.withColumn("label", F.col("flagged").cast("double"))
    )


def score(model: PipelineModel, nights: DataFrame) -> DataFrame:
    """Add ``score``, the probability that a roost inflated each detector night."""
    return model.transform(nights).select(
        *nights.columns, vector_to_array("probability")[1].alias("score")
    )
