"""Model fitting jobs. Predictive models are trained on earlier nights and applied to a holdout set of later ones."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.functions.filters import is_supplied
from refrange.models import activity, roosts
from refrange.models.weather import estimate_weather_effects
from refrange.sources.store import read_table
from refrange.sources.workspace import materialize, make_folder_path

HOLDOUT_START_DATE = date(2024, 1, 1)


def fit_weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how temperature and wind affect each taxon's activity, to show where the weather filters matter."""
    return estimate_weather_effects(read_table(spark, data_dir, "nights"))


def predict_nightly_activity(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Fit and save the nightly count model, then return observed and predicted values for the holdout nights."""
    nights = read_table(spark, data_dir, "nights").filter(
        is_supplied() & (F.col("passes") >= 0)
    )
    is_holdout = F.col("date_start") >= holdout_start
    model = _fit_and_save(
        activity.fit,
        nights.filter(~is_holdout),
        output_folder or make_folder_path(spark, "activity-model"),
    )
    return activity.predict(model, nights.filter(is_holdout)).select(
        "id", activity.observed(), "predicted"
    )


def detect_roost_activity(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Fit and save the roost classifier, then return labels and scores for the holdout detector nights."""
    nights = materialize(
        roosts.build_detector_night_features(read_table(spark, data_dir, "passes"))
    )
    is_holdout = F.col("night") >= holdout_start
    model = _fit_and_save(
        roosts.fit,
        nights.filter(~is_holdout),
        output_folder or make_folder_path(spark, "roost-model"),
    )
    return roosts.score(model, nights.filter(is_holdout)).select(
        "first_pass_id", "night", "pass_rows", "flagged", "score"
    )


def _fit_and_save(
    fit: Callable[[DataFrame], PipelineModel], train_df: DataFrame, folder: str
) -> PipelineModel:
    """Fit and save a model. Return the reloaded copy, so that using it verifies the saved model is complete."""
    if train_df.isEmpty():
        raise ValueError("There are no nights before the held-out date to learn from.")
    fit(train_df).save(folder)
    return PipelineModel.load(folder)
