"""Fund risk profiles: return, volatility and drawdown standardized as z-scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_samp

from navmill.runtime import materialize

PROFILE_METRICS = {
    "z_return": "cagr_3y",
    "z_volatility": "annualized_volatility",
    "z_drawdown": "maximum_drawdown",
}
PROFILE_COLUMNS = tuple(PROFILE_METRICS)


def compute_risk_profiles(analytics: DataFrame) -> DataFrame:
    """Compute z-scores for schemes with all three metrics. A zero-variance metric scores 0."""
    metrics = list(PROFILE_METRICS.values())
    complete_rows = materialize(analytics.select("scheme_code", *metrics).dropna())
    agg_funcs = (avg, stddev_samp, F.min, F.max)
    stats = complete_rows.agg(
        *(
            array(*(agg_func(name) for agg_func in agg_funcs)).alias(name)
            for name in metrics
        )
    ).first()

    def z_score(metric: str) -> Column:
        mean, stddev, min_value, max_value = stats[metric]
        # Floating-point error can give identical values a non-zero standard deviation.
        has_variance = stddev and min_value < max_value
        return (col(metric) - mean) / stddev if has_variance else lit(0.0)

    return complete_rows.select(
        "scheme_code",
        *(z_score(metric).alias(name) for name, metric in PROFILE_METRICS.items())
    )
