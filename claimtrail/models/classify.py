"""Predict class probabilities from ``features`` with lasso logistic regression."""

import logging
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from claimtrail.session import run_concurrently

log = logging.getLogger(__name__)

# The L1 penalty, in units of patients. A feature gets a nonzero coefficient once the residuals of
# the patients who have it sum to this magnitude, regardless of how many patients lack it.
_PENALTY = 4.0
# Task completion order affects the low-order bits of a fit. Rounding keeps reruns reproducible.
_DIGITS = 6


def predict_class_probabilities(
    train_df: DataFrame, scoring_df: DataFrame, label_col: str
) -> DataFrame:
    """Fit on ``train_df`` and add ``chances``, the class probability array, to ``scoring_df``.

    If the training set is empty, has a single class or has only constant features, every row gets
    the smoothed class frequencies instead.
    """
    class_counts = dict(train_df.groupBy(label_col).count().collect())
    num_rows = sum(class_counts.values())
    if len(class_counts) > 1:
        # Drop only zero-variance features, to speed up training.
        selector = VarianceThresholdSelector(varianceThreshold=0, outputCol="used").fit(
            train_df
        )
        if selector.selectedFeatures:
            model = _lasso(label_col, num_rows).fit(selector.transform(train_df))
            probabilities = vector_to_array("probability").alias("chances")
            return model.transform(selector.transform(scoring_df)).select(
                *scoring_df.columns, probabilities
            )
    log.warning(
        "Nothing to learn %s from among %d patients; using its shares",
        label_col,
        num_rows,
    )
    labels = range(max([1, *class_counts]) + 1)
    priors = [
        (class_counts.get(label, 0) + 1) / (num_rows + len(labels)) for label in labels
    ]
    return scoring_df.withColumn("chances", lit(priors))


def _lasso(label_col: str, num_rows: int) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="used",
        labelCol=label_col,
        regParam=_PENALTY / num_rows,
        standardization=False,
        elasticNetParam=1.0,
        maxIter=20,
        tol=1 / num_rows,
    )


def predict(
    train_df: DataFrame, scoring_df: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Add the probability that the binary ``label_col`` is 1 to ``scoring_df`` as ``output_col``."""
    probability = F.round(col("chances")[1], _DIGITS)
    return (
        predict_class_probabilities(train_df, scoring_df, label_col)
        .withColumn(output_col, probability)
        .drop("chances")
    )


def predict_out_of_fold(
    patients: DataFrame, label_col: str, output_col: str, num_folds: int = 3
) -> DataFrame:
    """Like ``predict``, but each patient is scored by a model fitted to the other folds only."""
    fold = pmod(xxhash64("patient_id"), num_folds)

    def score_fold(holdout_fold: int) -> DataFrame:
        train_df = patients.filter(fold != holdout_fold)
        holdout_df = patients.filter(fold == holdout_fold)
        return predict(train_df, holdout_df, label_col, output_col)

    fold_jobs = [partial(score_fold, holdout_fold) for holdout_fold in range(num_folds)]
    return reduce(DataFrame.union, run_concurrently(patients.sparkSession, *fold_jobs))
