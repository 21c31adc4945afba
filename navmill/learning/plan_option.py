"""Classification of a scheme's plan and option from its name.

A missing or misspelt label excludes a scheme from the universe, but can be inferred from the name.
"""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from navmill.learning import training
from navmill.operators.schemes import OPTIONS, PLANS
from navmill.runtime import map_concurrently, materialize

VALID_LABELS = {"plan": PLANS, "option": OPTIONS}
_HASH_BUCKETS = 2**13


def _with_features(schemes: DataFrame) -> DataFrame:
    """Add hashed unigrams, plus bigrams to tell 'Dividend Yield Fund' from a dividend option."""
    tokenizer = RegexTokenizer(
        inputCol="scheme_name", outputCol="words", pattern=r"[^\p{L}\p{N}]+"
    )
    bigrams = NGram(n=2, inputCol="words", outputCol="pairs")
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )
    tokenized = bigrams.transform(tokenizer.transform(schemes))
    return hashing_tf.transform(tokenized.withColumn("terms", concat("words", "pairs")))


def _fit_classifier(
    schemes: DataFrame, target: str
) -> Callable[[DataFrame], DataFrame]:
    """Fit a ``target`` model and return a function that adds predictions to featurized schemes."""
    label_col = f"scheme_{target}"
    prediction_col = f"predicted_{target}"
    train_df = schemes.filter(
        ~col("is_test") & col(label_col).isin(*VALID_LABELS[target])
    )
    counts = training.label_counts(train_df, label_col)
    labels = list(counts)
    if len(labels) < 2:
        constant_prediction = lit(labels[0] if labels else None).cast("string")
        return lambda df: df.withColumn(prediction_col, constant_prediction)

    examples = _with_features(
        training.repartition_deterministically(train_df, sum(counts.values()))
    )
    # Without standardization, regularization favours common words over fund-specific names.
    classifier = LogisticRegression(maxIter=25, regParam=0.002, standardization=False)
    model = classifier.fit(
        examples.select("features", training.label_index(label_col, labels))
    )
    return lambda df: model.transform(df).select(
        *df.columns, training.predicted_label(labels).alias(prediction_col)
    )


def classify_plan_option(schemes: DataFrame) -> DataFrame:
    """Predict the plan and option of every named scheme, using one logistic regression for each."""
    columns = ["scheme_code", "is_test", "scheme_plan", "scheme_option"]
    named_df = materialize(
        schemes.dropna(subset="scheme_name")
        .withColumn("is_test", training.is_holdout())
        .select(*columns, "scheme_name")
    )
    predictors = map_concurrently(
        named_df.sparkSession, lambda t: _fit_classifier(named_df, t), VALID_LABELS
    )
    predictions = _with_features(named_df)
    for predict in predictors:
        predictions = predict(predictions)
    return predictions.select(*columns, "predicted_plan", "predicted_option")


def held_out_accuracy(predictions: DataFrame, target: str) -> DataFrame:
    """Return a single row with the 'plan' or 'option' accuracy on validly labelled test schemes."""
    label_col = f"scheme_{target}"
    test_df = predictions.filter(
        col("is_test") & col(label_col).isin(*VALID_LABELS[target])
    )
    return training.accuracy(test_df, label_col, f"predicted_{target}")
