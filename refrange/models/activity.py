"""Predict nightly pass counts for locations whose reference range is too small to rank against.

Taxon, method, season, latitude and weather have multiplicative effects, so the model is linear in the log
count. Features that are constant for a whole site, such as the detector, are excluded to avoid overfitting.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.functions.filters import DAYS_IN_YEAR
from refrange.functions.grid import GRID_HEIGHT_M, GRID_WIDTH_M

CATEGORICAL_FEATURES = ("external_key", "pass_definition_id", "rainfall_id")
BOOLEAN_FEATURES = ("roost_within_25m", "activity_elevated_by_roost")
# (min, default, max) for each feature. Out-of-range values are clipped, and nulls are imputed with the default.
NUMERIC_FEATURES = {
    "easting": (0, 400_000, GRID_WIDTH_M),
    "northing": (0, 300_000, GRID_HEIGHT_M),
    "temperature_c": (-15, 13, 35),
    "wind_speed_mph": (0, 5, 40),
}
RIDGE_PENALTY = 0.02


def observed() -> Column:
    return F.log1p("passes").alias("observed")


def fit(nights: DataFrame) -> PipelineModel:
    """Fit a ridge regression, solved from sufficient statistics computed in a single pass over the nights."""
    features = _feature_columns()
    name_cols, index_cols, dummy_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL_FEATURES]
        for suffix in ("name", "index", "dummies")
    )
    numeric_cols = [name for name in features if name not in name_cols]
    stages = [
        StringIndexer(inputCols=name_cols, outputCols=index_cols, handleInvalid="keep"),
        OneHotEncoder(inputCols=index_cols, outputCols=dummy_cols),
        VectorAssembler(inputCols=[*dummy_cols, *numeric_cols], outputCol="features"),
        LinearRegression(
            labelCol="observed", predictionCol="predicted", regParam=RIDGE_PENALTY
        ),
    ]
    return Pipeline(stages=stages).fit(
        nights.withColumns(features).select(*features, observed())
    )


def predict(model: PipelineModel, nights: DataFrame) -> DataFrame:
    """Add ``predicted``, the expected ln(1 + passes). It is finite even with missing or unseen values."""
    return model.transform(nights.withColumns(_feature_columns())).select(
        *nights.columns, "predicted"
    )


def _feature_columns() -> dict[str, Column]:
    features = {
        f"{name}_name": F.concat_ws(" ", F.lit(name), name)
        for name in CATEGORICAL_FEATURES
    }
    features |= {
        f"is_{name}": F.col(name).eqNullSafe(True).cast("double")
        for name in BOOLEAN_FEATURES
    }
    for name, (low, default, high) in NUMERIC_FEATURES.items():
        value = F.coalesce(F.col(name).cast("double"), F.lit(default))
        features[f"{name}_offset"] = (
            F.least(F.greatest(value, F.lit(low)), F.lit(high)) - default
        ) / (high - low)
    angle = F.dayofyear("date_start") * (2 * math.pi / DAYS_IN_YEAR)
    for harmonic in (1, 2):
        features |= {
            f"season_sine_{harmonic}": F.sin(angle * harmonic),
            f"season_cosine_{harmonic}": F.cos(angle * harmonic),
        }
    return features
