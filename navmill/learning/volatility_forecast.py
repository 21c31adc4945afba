"""Forecasting of a fund's monthly volatility from the previous three months."""

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    exp,
    lit,
    log,
    sqrt,
    stddev_samp,
)

from navmill.functions.finance import annualize
from navmill.functions.windows import lag_months
from navmill.operators.returns import calendar_month

LAG_MONTHS = 3
MIN_RETURNS_PER_MONTH = 10
# Avoids log(0) for funds with a constant price.
VOLATILITY_FLOOR = 1e-5

_LAG_COLUMNS = tuple(f"volatility_{lag}" for lag in range(1, LAG_MONTHS + 1))


def _log(volatility_col: str) -> Column:
    return log(col(volatility_col) + VOLATILITY_FLOOR)


@dataclass(frozen=True)
class VolatilityModel:
    """Autoregressive model of log volatility. Weights start with the most recent month."""

    intercept: float
    weights: tuple[float, ...]

    def predict(self) -> Column:
        """Return the forecast expression for rows from :func:`build_volatility_examples`."""
        terms = (
            weight * _log(name) for weight, name in zip(self.weights, _LAG_COLUMNS)
        )
        return exp(self.intercept + sum(terms))


def build_volatility_examples(returns: DataFrame) -> DataFrame:
    """Compute volatility and its lag features per scheme and month, dropping incomplete rows."""
    return (
        returns.groupBy("scheme_code", calendar_month())
        .agg(
            count("daily_return").alias("returns"),
            annualize(stddev_samp("daily_return")).alias("volatility"),
        )
        .filter(col("returns") >= MIN_RETURNS_PER_MONTH)
        .withColumns(
            {
                name: lag_months("volatility", n)
                for n, name in enumerate(_LAG_COLUMNS, 1)
            }
        )
        .drop("returns")
        .dropna()
    )


def fit(examples: DataFrame, before: dt.date) -> VolatilityModel | None:
    """Fit least squares on months prior to ``before``; return None if the solution is not unique.

    Spark computes the covariances in a single pass. MLlib's regression is not used because it
    silently picks one of many solutions when the features are collinear.
    """
    log_cols = [_log(name) for name in (*_LAG_COLUMNS, "volatility")]
    row_count, means, covariances = (
        examples.filter(col("month") < before)
        .agg(
            count("*"),
            array(*map(avg, log_cols)),
            array(
                *(array(*(covar_pop(x, y) for y in log_cols)) for x in log_cols[:-1])
            ),
        )
        .first()
    )
    if row_count <= LAG_MONTHS:
        return None
    feature_cov = np.array(covariances)[:, :-1]
    target_cov = np.array(covariances)[:, -1]
    eigenvalues = np.linalg.eigvalsh(feature_cov)
    if eigenvalues[0] <= max(1e-12 * eigenvalues[-1], 1e-20):
        return None
    weights = np.linalg.solve(feature_cov, target_cov)
    return VolatilityModel(
        float(means[-1] - weights @ means[:-1]), tuple(weights.tolist())
    )


def forecast(
    examples: DataFrame, model: VolatilityModel | None, start: dt.date
) -> DataFrame:
    """Return actual, previous and predicted (null without a model) volatility from ``start`` on."""
    prediction = model.predict() if model else lit(None).cast("double")
    return examples.filter(col("month") >= start).select(
        "scheme_code",
        "month",
        col("volatility").alias("actual_volatility"),
        col(_LAG_COLUMNS[0]).alias("previous_volatility"),
        prediction.alias("predicted_volatility"),
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return a single row with the RMSE of the model and of a naive previous-month baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("actual_volatility"), 2)))

    return forecasts.agg(
        count("*").alias("forecasts"),
        rmse("predicted_volatility").alias("model_rmse"),
        rmse("previous_volatility").alias("last_month_rmse"),
    )
