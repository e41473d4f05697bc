"""Score patients for the risk of future metastasis and the likelihood of uncoded metastasis."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    datediff,
    lit,
    transform,
    when,
)

from claimtrail.functions import as_flag
from claimtrail.models.classify import predict, predict_out_of_fold
from claimtrail.models.features import coded_history, with_features
from claimtrail.operators.cohort import build_patient_lookup
from claimtrail.operators.progression import at_risk


def score_progression(
    patients: DataFrame,
    medical: DataFrame,
    pharmacy: DataFrame,
    train_end_date: datetime.date,
    horizon_days: int = 730,
) -> DataFrame:
    """Predict metastasis ``risk`` within the horizon for patients indexed after ``train_end_date``.

    The model is trained on patients indexed on or before that date. Features for both groups use
    only history up to and including the index date. ``label`` is the observed outcome.
    """
    label = as_flag(datediff("metastasis_date", "index_date") <= horizon_days)
    label_lookup = build_patient_lookup(
        at_risk(patients).select("patient_id", "index_date", label.alias("label"))
    )
    history = label_lookup.join(coded_history(medical, pharmacy)).filter(
        "service_date <= index_date"
    )
    # Codes on the index date get extra features, as they are more predictive than earlier ones.
    index_date_facts = when(
        col("service_date") == col("index_date"),
        concat("facts", transform("facts", lambda fact: bitwise_not(fact))),
    )
    history = history.withColumn("facts", coalesce(index_date_facts, "facts"))
    features_df = with_features(label_lookup, history)
    is_train = col("index_date") <= lit(train_end_date)
    scored = predict(
        features_df.filter(is_train), features_df.filter(~is_train), "label", "risk"
    )
    return scored.select("patient_id", "label", "risk")


def score_uncoded(
    patients: DataFrame, medical: DataFrame, pharmacy: DataFrame
) -> DataFrame:
    """Compute a ``score`` for how closely each patient's procedures and drugs match metastatic care.

    Diagnoses are excluded from the features and predictions are out-of-fold, so a high score
    with ``label`` 0 suggests a metastasis that was treated but not coded.
    """
    label_lookup = build_patient_lookup(
        patients.select("patient_id", as_flag(col("metastatic")).alias("label"))
    )
    treatment_history = coded_history(medical, pharmacy, ["procedure", "drug"])
    features_df = with_features(label_lookup, label_lookup.join(treatment_history))
    return predict_out_of_fold(features_df, "label", "score").select(
        "patient_id", "label", "score"
    )
