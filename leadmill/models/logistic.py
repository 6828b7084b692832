"""Logistic regression that is trained with MLlib and applied as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.storage.scratch import stage_with_metrics

REGULARISATION = 0.005
TOLERANCE = 1e-4


def fit_probability(examples: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit a model for the boolean `label` and return its predicted probability as a column expression.

    Feature columns must be numeric and non-null. If either class is missing from the training data, no model can be
    fitted and every row gets the smoothed positive rate.
    """
    training = stage_with_metrics(
        examples.select("label", *feature_cols), positives=F.count_if("label")
    )
    num_positives = training.metrics["positives"]
    if num_positives in (0, training.count):
        return F.lit((num_positives + 1) / (training.count + 2))
    vectors = training.rows.select(
        F.col("label").cast("double"),
        array_to_vector(F.array(*feature_cols)).alias("features"),
    )
    model = LogisticRegression(regParam=REGULARISATION, tol=TOLERANCE).fit(vectors)
    terms = [
        f"{weight:.17e} * `{name}`"
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept:.17e} + {' + '.join(terms)})))")
