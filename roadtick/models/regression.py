"""Outlier-robust linear regression with MLlib, with predictions as a column expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, percentile_approx, when

# A small ridge penalty keeps the fit stable with few rows or collinear features.
_RIDGE_PENALTY = 1e-3

# Quantile used as a robust scale estimate for values and residuals.
_SCALE_QUANTILE = 0.9


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    target_col: str,
    untrained: Column,
    reweightings: int = 0,
) -> Column:
    """Regress ``target_col`` on finite, non-null ``features`` and return the prediction column.

    No rows are dropped. A row whose magnitude exceeds twice the scale estimate is down-weighted to
    the influence it would have at that limit. Each of the ``reweightings`` iterations refits the
    model, also down-weighting residuals above their scale estimate. The ``untrained`` fallback is
    returned only if there are no training rows.
    """
    feature_cols = {
        f"feature_{i}": feature.cast("double") for i, feature in enumerate(features)
    }
    magnitude = greatest(
        *(F.abs(value) for value in (col(target_col), *feature_cols.values()))
    )
    scale = _estimate_scale(train_df, magnitude)
    if scale is None:
        return untrained

    def fit_weighted(weight: Column) -> Column:
        weighted_df = train_df.withColumns(
            feature_cols | {"weight": weight, "label": col(target_col)}
        )
        features_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(weighted_df)
        model = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
        ).fit(features_df)
        terms = [
            float(coef) * feature
            for coef, feature in zip(model.coefficients, feature_cols.values())
        ]
        return sum(terms, lit(model.intercept))

    magnitude_weight = _outlier_weight(magnitude, 2 * scale)
    prediction = fit_weighted(magnitude_weight)
    for _ in range(reweightings):
        residual = F.abs(prediction - col(target_col))
        prediction = fit_weighted(
            least(
                magnitude_weight,
                _outlier_weight(residual, _estimate_scale(train_df, residual)),
            )
        )
    return prediction


def _estimate_scale(df: DataFrame, value: Column) -> float | None:
    return df.agg(percentile_approx(value, _SCALE_QUANTILE)).first()[0]


def _outlier_weight(value: Column, limit: float) -> Column:
    """Return a weight that caps the weighted square of ``value`` at ``limit`` squared."""
    return when((value > limit) & lit(limit > 0), (limit / value) ** 2).otherwise(1.0)
