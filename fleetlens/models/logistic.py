"""Logistic regression on quantized features, using a single pass over the training rows."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import materialize

# Keeps the coefficients finite when a feature separates the classes perfectly.
_L2_PENALTY = 1e-4


def quantize(value: Column, step: float) -> Column:
    """Round ``value`` down to a multiple of ``step``, so that many rows share the same feature values."""
    return F.floor(value / step) * step


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a model and return the probability that the 0/1 column ``label`` is 1, as an expression over ``features``.

    Rows with identical features are pre-aggregated into counts, so solver iterations read only those counts.
    Quantized features leave a few thousand rows, which are sorted to make the fit deterministic.
    If either class has no examples, the result is the Laplace-smoothed positive rate.
    """
    columns = [*features, label]
    pattern_counts = materialize(
        training_df.groupBy(columns)
        .count()
        .repartition(1)
        .sortWithinPartitions(columns)
    )
    class_counts = dict(pattern_counts.groupBy(label).sum("count").collect())
    if len(class_counts) < 2:
        return F.lit((class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        pattern_counts
    )
    model = LogisticRegression(
        labelCol=label, weightCol="count", regParam=_L2_PENALTY
    ).fit(vectors)
    logit = sum(
        (
            F.col(name) * float(weight)
            for name, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + F.exp(-logit))
