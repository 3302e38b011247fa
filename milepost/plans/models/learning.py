"""Helpers to fit and save Spark ML models, and to load them for prediction.

Examples need a column built by ``features``; training examples also need a ``label``, and may have
a ``weight``. Every fit adds one prior example per class with near-zero weight, so that training
still gives a usable model on a cold start, with no history or with a class not yet observed.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    greatest,
    least,
    lit,
)

from milepost.reports import HOUR_S

# The standard jobs train on the first four hours and predict on the rest.
TRAIN_CUTOFF_S = 4 * HOUR_S

PRIOR_WEIGHT = 1e-3
REGULARISATION = 1e-3
CLASSIFIER_ITERATIONS = 20


def features(*columns: Column) -> Column:
    """Build the ``features`` array column. Nulls are imputed as 0, so centre nullable inputs."""
    imputed = (coalesce(column.cast("double"), lit(0.0)) for column in columns)
    return array(*imputed).alias("features", metadata={"width": len(columns)})


def fit_regression(examples: DataFrame, model_path: str) -> None:
    """Fit a ridge regression in one pass and save it. ``model_path`` must not exist yet."""
    estimator = LinearRegression(
        solver="normal", regParam=REGULARISATION, weightCol="weight"
    )
    estimator.fit(_add_prior_examples(examples, classes=1)).save(model_path)


def apply_regression(examples: DataFrame, model_path: str) -> DataFrame:
    """Load the saved regression model and add its ``prediction`` column."""
    return LinearRegressionModel.load(model_path).transform(
        vectorize_features(examples)
    )


def fit_classifier(examples: DataFrame, classes: int, model_path: str) -> None:
    """Fit a logistic regression for labels 0 to ``classes - 1``, and save it to a new path."""
    estimator = LogisticRegression(
        maxIter=CLASSIFIER_ITERATIONS, regParam=REGULARISATION, weightCol="weight"
    )
    estimator.fit(_add_prior_examples(examples, classes)).save(model_path)


def apply_classifier(examples: DataFrame, model_path: str) -> DataFrame:
    """Load the saved classifier and add its ``prediction`` and per-class ``probability`` array."""
    scored = LogisticRegressionModel.load(model_path).transform(
        vectorize_features(examples)
    )
    return scored.withColumn("probability", vector_to_array("probability"))


def clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def _add_prior_examples(examples: DataFrame, classes: int) -> DataFrame:
    n_features = examples.schema["features"].metadata["width"]
    label = col("label").cast("double")
    weight = col("weight") if "weight" in examples.columns else lit(1.0)
    observed = examples.select("features", label, weight.alias("weight"))
    prior = examples.sparkSession.range(classes, numPartitions=1).select(
        array_repeat(lit(0.0), n_features), col("id").cast("double"), lit(PRIOR_WEIGHT)
    )
    return vectorize_features(observed.union(prior))
