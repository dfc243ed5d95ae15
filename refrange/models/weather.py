"""Estimate the effect of temperature and wind on nightly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrange.operators.ranking import TAXON_RANGE_KEY

MIN_NIGHTS = 30
# At or above this threshold, temperature and wind are too collinear to estimate their effects separately.
MAX_SQUARED_CORRELATION = 0.99


def estimate_weather_effects(nights: DataFrame) -> DataFrame:
    """Regress ln(1 + total) on temperature and wind by least squares, for each taxon and pass definition.

    With two predictors the covariances give a closed-form solution, so a single aggregation fits all groups.
    """
    valid_nights = nights.filter("passes_summed >= 0").dropna(
        subset=["external_key", "temperature_c", "wind_speed_mph"]
    )
    observations = valid_nights.selectExpr(
        *TAXON_RANGE_KEY,
        "double(temperature_c) AS t",
        "double(wind_speed_mph) AS w",
        "log1p(passes_summed) AS y",
    )
    moments = observations.groupBy(*TAXON_RANGE_KEY).agg(
        F.count("*").alias("nights"),
        F.expr("min(t) < max(t) AND min(w) < max(w) AND min(y) < max(y)").alias(
            "all_vary"
        ),
        *[F.avg(name).alias(f"mean_{name}") for name in ("t", "w", "y")],
        *[
            F.covar_pop(*pair).alias(pair)
            for pair in ("tt", "ww", "yy", "tw", "ty", "wy")
        ],
    )
    not_collinear = F.expr("tw * tw") < F.expr("tt * ww") * MAX_SQUARED_CORRELATION
    slopes = {
        "per_degree": F.expr("(ty * ww - wy * tw) / (tt * ww - tw * tw)"),
        "per_mph": F.expr("(wy * tt - ty * tw) / (tt * ww - tw * tw)"),
    }
    return (
        moments.filter(
            (F.col("nights") >= MIN_NIGHTS) & F.col("all_vary") & not_collinear
        )
        .withColumns(slopes)
        .selectExpr(
            *TAXON_RANGE_KEY,
            "nights",
            "mean_y - per_degree * mean_t - per_mph * mean_w AS intercept",
            "per_degree",
            "per_mph",
            "(per_degree * ty + per_mph * wy) / yy AS r_squared",
        )
    )
