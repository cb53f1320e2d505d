"""Estimate the percentage of tumour cells in bone marrow from blood counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import finite_or_null

BLOOD_COUNT_COLUMNS = ("hb", "plts", "wbc")
TARGET_COLUMN = "bmt_cllcells"
# Fallback prediction when there is no training data.
DEFAULT_PREDICTION = 50.0

_RIDGE_PENALTY = 0.01
# Weights are rounded to this many decimals to remove noise from Spark's summation order.
_DECIMALS = 6


def _clamp_percentage(expr: str) -> str:
    return f"least(greatest({expr}, 0D), 100D)"


def _build_feature_exprs() -> dict[str, str]:
    """Return SQL by feature name: log values, missing indicators and their interaction terms."""
    is_finite = {
        name: f"(abs({name}) < double('Infinity')) IS TRUE"
        for name in BLOOD_COUNT_COLUMNS
    }
    log_exprs = {
        name: f"IF({is_finite[name]}, log1p(greatest({name}, 0)), 0)"
        for name in BLOOD_COUNT_COLUMNS
    }
    features = {f"log_{name}": expr for name, expr in log_exprs.items()}
    for missing_column in BLOOD_COUNT_COLUMNS:
        features[f"no_{missing_column}"] = f"IF({is_finite[missing_column]}, 0D, 1D)"
        for name in BLOOD_COUNT_COLUMNS:
            if name != missing_column:
                features[f"log_{name}_no_{missing_column}"] = (
                    f"IF({is_finite[missing_column]}, 0, {log_exprs[name]})"
                )
    return features


@dataclass(frozen=True)
class TumourContentModel:
    """A linear model evaluated as a native column expression."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        """Return the predicted tumour content as a percentage. It is never null."""
        features = _build_feature_exprs()
        terms = [
            f"{weight!r}D * {features[name]}" for name, weight in self.weights.items()
        ]
        return F.expr(_clamp_percentage(" + ".join([f"{self.intercept!r}D", *terms])))


def fit_tumour_content_model(baselines_df: DataFrame) -> TumourContentModel:
    """Fit a ridge regression, in one pass, to the rows with a measured tumour content."""
    features = _build_feature_exprs()
    training_df = baselines_df.filter(
        finite_or_null(TARGET_COLUMN).isNotNull()
    ).selectExpr(
        f"{_clamp_percentage(TARGET_COLUMN)} AS {TARGET_COLUMN}",
        *(f"{expr} AS {name}" for name, expr in features.items()),
    )
    min_target, max_target = training_df.agg(
        F.min(TARGET_COLUMN), F.max(TARGET_COLUMN)
    ).first()
    if min_target == max_target:
        return TumourContentModel(
            DEFAULT_PREDICTION if min_target is None else min_target, {}
        )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training_df)
    lr_model = LinearRegression(
        labelCol=TARGET_COLUMN, regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(assembled_df)
    weights = (
        round(float(weight), _DECIMALS) for weight in lr_model.coefficients.toArray()
    )
    return TumourContentModel(
        round(lr_model.intercept, _DECIMALS), dict(zip(features, weights))
    )


def estimation_error(predicted: DataFrame) -> dict:
    """Return the RMSE of ``predicted``, and the count and standard deviation of measured values."""
    metrics_df = predicted.filter(finite_or_null(TARGET_COLUMN).isNotNull()).selectExpr(
        "count(*) AS n_measured",
        f"sqrt(avg(pow(predicted - {TARGET_COLUMN}, 2))) AS rmse",
        f"stddev_pop({TARGET_COLUMN}) AS measured_stddev",
    )
    return metrics_df.first().asDict()
