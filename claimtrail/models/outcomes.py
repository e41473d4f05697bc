"""Compare first-line therapies by time to next treatment.

Treatment assignment depends on patient characteristics, so crude survival curves are confounded.
Inverse probability of treatment weighting (IPTW) makes every arm resemble the overall treated
population on the covariates recorded in the claims.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    get,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    nullif,
    size,
    sqrt,
    std,
    try_divide,
    unwrap_udt,
    when,
    year,
)

from claimtrail.arguments import require_range
from claimtrail.models.classify import predict_class_probabilities
from claimtrail.models.features import with_features
from claimtrail.operators.cohort import build_patient_lookup
from claimtrail.operators.survival import kaplan_meier
from claimtrail.operators.therapy import therapy_lines
from claimtrail.sources.workspace import materialize

OTHER = "OTHER"
# The model has one row of coefficients per arm, so inputs with more arms than this are rejected.
MAX_ARMS = 1000


def first_therapy_lines(
    patients: DataFrame, fills: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each patient's first therapy line on or after ``metastasis_date``, with its outcome.

    ``event`` is true if a second line started. Otherwise, ``duration_days`` is censored at the
    patient's last claim of any type.
    """
    post_metastasis_fills = (
        fills.select("patient_id", "fill_date", "therapy")
        .distinct()
        .join(patients, "patient_id")
        .filter(col("fill_date") >= col("metastasis_date"))
    )
    line_starts = (
        therapy_lines(post_metastasis_fills)
        .groupBy("patient_id")
        .agg(
            min_by("regimen", "line_no").alias("regimen"),
            F.min("start_date").alias("start_date"),
            F.min(when(col("line_no") == 2, col("start_date"))).alias("next_start"),
        )
    )
    last_seen = history.groupBy("patient_id").agg(
        F.max("service_date").alias("last_seen")
    )
    return line_starts.join(last_seen, "patient_id").select(
        "patient_id",
        "regimen",
        "start_date",
        datediff(coalesce("next_start", "last_seen"), "start_date").alias(
            "duration_days"
        ),
        isnotnull("next_start").alias("event"),
    )


def compare_regimens(
    treated: DataFrame,
    history: DataFrame,
    horizon_days: int = 730,
    confidence: float = 0.95,
    min_patients: int = 5,
    pool: bool = False,
    max_weight: float = 20.0,
) -> DataFrame:
    """Estimate each first-line regimen's mean days to next treatment, restricted to the horizon.

    ``treated`` is the output of ``first_therapy_lines``. The result has crude and adjusted means,
    and the difference from the most common regimen, the ``comparator``. There is one row per
    regimen. Those with fewer than ``min_patients`` have no adjusted estimates, unless ``pool``
    merges them into OTHER.

    Weights are stabilized and truncated at ``max_weight``. ``imbalance`` measures covariate balance
    after weighting: an arm's largest standardized mean difference from all treated patients, in
    start year or number of baseline features. The confidence intervals treat the weights as known,
    which is conservative.
    """
    patient_lookup = build_patient_lookup(
        treated.withColumn("year", year("start_date"))
    )
    regimen_counts = (
        patient_lookup.facts.groupBy("regimen")
        .count()
        .filter(col("count") >= min_patients)
    )
    arms = dict(regimen_counts.orderBy(desc("count"), "regimen").take(MAX_ARMS + 1))
    require_range("the number of regimens with min_patients", len(arms), 0, MAX_ARMS)
    arm_names = lit([*arms, OTHER])
    arm_sizes = lit([*arms.values(), patient_lookup.count - sum(arms.values())])
    position = nullif(array_position(arm_names, col("regimen")), lit(0))
    label = coalesce(position - 1, lit(len(arms))).cast("int")

    baseline_history = patient_lookup.join(history).filter("service_date < start_date")
    features_df = with_features(patient_lookup, baseline_history, "year").withColumn(
        "label", label
    )
    is_adjusted = lit(pool) | (col("label") < len(arms))
    weight = try_divide(
        get(arm_sizes, "label"), get("chances", "label") * patient_lookup.count
    )
    weighted = materialize(
        predict_class_probabilities(features_df, features_df, "label").select(
            when(is_adjusted, get(arm_names, "label"))
            .otherwise(col("regimen"))
            .alias("arm"),
            when(is_adjusted, least(weight, lit(max_weight))).alias("weight"),
            size(unwrap_udt("features")["values"]).alias("num_of_facts"),
            "year",
            "duration_days",
            "event",
        )
    )
    return _build_report(weighted, next(iter(arms), None), horizon_days, confidence)


def _covariate_imbalance(weighted: DataFrame) -> DataFrame:
    covariates = weighted.unpivot(
        ["arm", "weight"], ["year", "num_of_facts"], "trait", "value"
    )
    overall_stats = covariates.groupBy("trait").agg(
        avg("value").alias("all"), std("value").alias("sd")
    )
    weighted_mean = F.sum(col("weight") * col("value")) / F.sum("weight")
    return (
        covariates.groupBy("arm", "trait")
        .agg(weighted_mean.alias("own"))
        .join(overall_stats, "trait")
        .groupBy("arm")
        .agg(F.max(try_divide(F.abs(col("own") - col("all")), "sd")).alias("imbalance"))
    )


def _build_report(
    weighted: DataFrame, comparator: str | None, horizon_days: int, confidence: float
) -> DataFrame:
    counts = weighted.groupBy("arm").agg(
        count("*").alias("num_of_patients"),
        count_if("event").alias("num_with_next_treatment"),
        (F.pow(F.sum("weight"), 2) / F.sum(F.pow("weight", 2))).alias(
            "effective_patients"
        ),
    )
    crude = restricted_mean(weighted, horizon_days).select(
        "arm", col("mean").alias("crude")
    )
    adjusted = restricted_mean(
        weighted.filter(isnotnull("weight")), horizon_days, "weight"
    )

    z = NormalDist().inv_cdf((1 + confidence) / 2)
    is_comparator = col("arm") == comparator
    mean, variance = col("mean"), col("variance")
    comparator_mean, comparator_variance = (
        F.max(when(is_comparator, value)).over(Window.partitionBy())
        for value in (mean, variance)
    )
    difference = when(~is_comparator, mean - comparator_mean)
    margin = z * sqrt(variance)
    difference_margin = z * sqrt(variance + comparator_variance)
    metrics = {
        "effective_patients": col("effective_patients"),
        "imbalance": col("imbalance"),
        "crude_mean_days": col("crude"),
        "adjusted_mean_days": mean,
        "adjusted_low": mean - least(margin, mean),
        "adjusted_high": mean + least(margin, horizon_days - mean),
        "difference_days": difference,
        "difference_low": difference - difference_margin,
        "difference_high": difference + difference_margin,
    }
    return (
        counts.join(crude, "arm")
        .join(_covariate_imbalance(weighted), "arm")
        .join(adjusted, "arm", "left")
        .select(
            col("arm").alias("first_therapy"),
            lit(comparator).cast("string").alias("comparator"),
            "num_of_patients",
            "num_with_next_treatment",
            *(F.round(value, 2).alias(name) for name, value in metrics.items()),
        )
    )


def restricted_mean(
    patients: DataFrame, horizon_days: int, weight_col: str | None = None
) -> DataFrame:
    """Compute the restricted mean survival time (``mean``) and its ``variance`` for each ``arm``.

    The variance uses Greenwood's formula, with the effective number at risk when weighted (Xie
    and Liu, 2005). If a curve ends before the horizon, its last value is carried forward.
    """
    censored = patients.withColumns(
        {
            "event": col("event") & (col("duration_days") < horizon_days),
            "duration_days": least("duration_days", lit(horizon_days)),
        }
    )
    arm_window = Window.partitionBy("arm")
    next_day = lead("duration_days", default=horizon_days).over(
        arm_window.orderBy("duration_days")
    )
    odds = try_divide("num_events", col("num_at_risk") - col("num_events"))
    variance_term = F.pow("area_ahead", 2) * odds / col("effective_at_risk")
    return (
        kaplan_meier(censored, ["arm"], weight_col)
        .withColumn("area", col("survival") * (next_day - col("duration_days")))
        .withColumn(
            "area_ahead", F.sum("area").over(arm_window.orderBy(desc("duration_days")))
        )
        .groupBy("arm")
        .agg(
            (F.min("duration_days") + F.sum("area")).alias("mean"),
            greatest(F.sum(variance_term), lit(0.0)).alias("variance"),
        )
    )
