"""Classification of a fund's category group from price-based features."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when, zeroifnull

from navmill.functions.finance import safe_divide
from navmill.learning import training
from navmill.operators.schemes import CATEGORY_GROUPS
from navmill.runtime import materialize

GROUP = "category_group_clean"
MIN_TRADING_DAYS = 60


def _price_features() -> Column:
    """Build the price-only feature array. Trailing returns are excluded, as new funds lack them."""
    features = (
        col("annualized_volatility"),
        col("annualized_downside_deviation"),
        col("avg_daily_return"),
        col("positive_day_ratio"),
        col("maximum_drawdown"),
        safe_divide("worst_daily_return", "daily_volatility"),
        safe_divide("best_daily_return", "daily_volatility"),
    )
    return array(*map(zeroifnull, features))


def classify_category_group(analytics: DataFrame) -> DataFrame:
    """Predict the category group of every scheme with enough history using a random forest.

    For unlabelled schemes the prediction is a suggested label; for labelled ones, a mismatch flags
    a fund that behaves like another group. The model is fitted on the 'train' split only.
    """
    is_labelled = col(GROUP).isin(*CATEGORY_GROUPS)
    split = when(is_labelled, when(training.is_holdout(), "test").otherwise("train"))
    columns = ["scheme_code", "split", GROUP]
    funds = materialize(
        analytics.filter(col("trading_days") >= MIN_TRADING_DAYS)
        .withColumn("split", split.otherwise("unlabelled"))
        .select(_price_features().alias("behaviour"), *columns)
    )
    train_df = funds.filter(col("split") == "train")
    counts = training.label_counts(train_df, GROUP)
    labels = list(counts)
    if len(labels) < 2:
        constant_prediction = lit(labels[0] if labels else None).cast("string")
        return funds.select(*columns, constant_prediction.alias("predicted_group"))

    features = array_to_vector("behaviour").alias("features")
    examples = training.repartition_deterministically(train_df, sum(counts.values()))
    classifier = RandomForestClassifier(numTrees=30, maxDepth=6, seed=training.SEED)
    model = classifier.fit(
        examples.select(features, training.label_index(GROUP, labels))
    )
    return model.transform(funds.select(*columns, features)).select(
        *columns, training.predicted_label(labels).alias("predicted_group")
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the size and accuracy of the 'test' split."""
    return training.accuracy(
        predictions.filter(col("split") == "test"), GROUP, "predicted_group"
    )
