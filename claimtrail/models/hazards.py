"""Cox proportional hazards model, with the Breslow method for ties and a ridge penalty."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, exp, lit, log

from claimtrail.sources.workspace import materialize

_MAX_EVALUATIONS = 100
# Newton's method converges quadratically, so this tolerance leaves an error of about 1e-10.
_STEP_TOLERANCE = 1e-5


class _Fit(NamedTuple):
    """The penalized log partial likelihood and Newton step at a given set of coefficients."""

    likelihood: float
    step: np.ndarray


def cox_coefficients(
    patients: DataFrame, covariate_cols: Sequence[str], penalty: float = 1.0
) -> dict[str, float]:
    """Fit the model on ``duration_days``, ``event`` and numeric or boolean ``covariate_cols``.

    The fit maximizes the log partial likelihood minus ``penalty / 2`` times the sum of squared
    coefficients. Patients are pre-aggregated by duration and covariate values. Each Newton step is
    then one aggregation over those counts, which returns a single row of sums.
    """
    numeric_cols = [
        col(column).cast("double").alias(column) for column in covariate_cols
    ]
    patient_counts = materialize(
        patients.groupBy("duration_days", *numeric_cols).agg(
            count("*").alias("patients"), count_if("event").alias("events")
        )
    )
    coefficients = np.zeros(len(covariate_cols))
    likelihood, step = _evaluate_likelihood(
        patient_counts, covariate_cols, coefficients, penalty
    )
    for _ in range(_MAX_EVALUATIONS):
        if np.abs(step).max() < _STEP_TOLERANCE:
            return dict(zip(covariate_cols, (coefficients + step).tolist()))
        candidate = _evaluate_likelihood(
            patient_counts, covariate_cols, coefficients + step, penalty
        )
        if candidate.likelihood >= likelihood - 1e-12 * abs(likelihood):
            coefficients = coefficients + step
            likelihood, step = candidate
        else:
            step = step / 2
    raise RuntimeError("The Cox model did not converge")


def _evaluate_likelihood(
    patient_counts: DataFrame,
    covariate_cols: Sequence[str],
    coefficients: np.ndarray,
    penalty: float,
) -> _Fit:
    dim = len(covariate_cols)
    triu_idx = np.triu_indices(dim)
    x = [col(column) for column in covariate_cols]
    weight = col("patients") * exp(
        sum(b * value for b, value in zip(coefficients.tolist(), x))
    )
    moments = [lit(1.0), *x, *(x[i] * x[j] for i, j in zip(*triu_idx))]

    # One row per follow-up day. A day's risk set is all patients with at least that duration.
    daily_totals = patient_counts.groupBy("duration_days").agg(
        F.sum("events").alias("events"),
        array(*(F.sum(col("events") * value) for value in x)).alias("observed"),
        array(*(F.sum(weight * moment) for moment in moments)).alias("ending"),
    )
    risk_window = Window.orderBy(desc("duration_days"))
    risk_sums = [F.sum(col("ending")[i]).over(risk_window) for i in range(len(moments))]
    events = col("events")
    risk_set = col("risk_set")
    mean = [risk_set[i] / risk_set[0] for i in range(1, len(moments))]
    covariance = [
        mean[dim + k] - mean[i] * mean[j] for k, (i, j) in enumerate(zip(*triu_idx))
    ]
    terms = [
        events * log(risk_set[0]),
        *(col("observed")[i] for i in range(dim)),
        *(events * value for value in [*mean[:dim], *covariance]),
    ]
    totals = (
        daily_totals.withColumn("risk_set", array(*risk_sums))
        .agg(*map(F.sum, terms))
        .first()
    )
    (log_risk,), observed, expected, curvature = np.split(
        np.array([total or 0.0 for total in totals]), [1, 1 + dim, 1 + 2 * dim]
    )

    information = np.zeros((dim, dim))
    information[triu_idx] = information.T[triu_idx] = curvature
    gradient = observed - expected - penalty * coefficients
    return _Fit(
        likelihood=observed @ coefficients
        - log_risk
        - penalty / 2 * coefficients @ coefficients,
        step=np.linalg.solve(information + penalty * np.eye(dim), gradient),
    )
