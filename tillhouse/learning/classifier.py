"""Logistic regression that trains on historical examples and scores newer ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sinks.scratch import materialize_with_metrics

# Categorical features are hashed, which bounds the model size regardless of their cardinality.
NUM_HASH_BUCKETS = 128

_RIDGE_PENALTY = 0.002

# Partial sums are added in task completion order; the resulting noise is far below this precision.
_DECIMAL_PLACES = 6


def predict_probability(
    examples: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    *,
    train_on: Column,
    apply_to: Column,
) -> DataFrame:
    """Return the rows matching ``apply_to`` with the ``probability`` that ``label_col`` is true.

    Training uses iteratively reweighted least squares (IRLS), which has no random initialization
    and converges in a few passes. If either class is missing from the training set, every row gets
    the smoothed training base rate.
    """
    examples, metrics = materialize_with_metrics(
        examples.filter(train_on | apply_to),
        total=F.count(F.when(train_on, True)),
        positive=F.count(F.when(train_on & F.col(label_col), True)),
    )
    if metrics["positive"] in (0, metrics["total"]):
        base_rate = (metrics["positive"] + 1) / (metrics["total"] + 2)
        return examples.filter(apply_to).withColumn("probability", F.lit(base_rate))
    training = examples.filter(train_on).withColumn(
        "_outcome", F.col(label_col).cast("double")
    )
    scored = (
        _build_regression_pipeline(numeric_cols, categorical_cols)
        .fit(training)
        .transform(examples.filter(apply_to))
    )
    return scored.select(
        *examples.columns, F.round("prediction", _DECIMAL_PLACES).alias("probability")
    )


def _build_regression_pipeline(
    numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> Pipeline:
    """Build the logistic regression pipeline.

    Constant features, such as unused hash buckets, are dropped because they make the fit singular.
    """
    stages = [
        FeatureHasher(
            inputCols=list(categorical_cols),
            outputCol="_hashed",
            numFeatures=NUM_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*numeric_cols, "_hashed"], outputCol="_features"),
        VarianceThresholdSelector(featuresCol="_features", outputCol="_varying"),
        GeneralizedLinearRegression(
            family="binomial",
            featuresCol="_varying",
            labelCol="_outcome",
            regParam=_RIDGE_PENALTY,
        ),
    ]
    return Pipeline(stages=stages)
