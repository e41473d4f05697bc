"""Build a sparse feature vector from the codes in each patient's claims.

Codes are indexed by feature hashing. There is no vocabulary to build or broadcast, one patient's
claims can't affect another's vector, and even a heavily skewed id has only one entry per code.
``SLOTS_SETTING`` controls the vector size; set it to several times the number of distinct codes.
"""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    lit,
    when,
)

from claimtrail.operators.cohort import drop_nulls
from claimtrail.operators.skew import Lookup
from claimtrail.sources.schemas import DIAGNOSIS_COLUMNS
from claimtrail.sources.workspace import materialize

SLOTS_SETTING = "spark.claimtrail.features.slots"
DEFAULT_SLOTS = 1 << 15

# Source columns for each code type, across medical and pharmacy claims.
FACT_COLUMNS = {
    "diagnosis": (*DIAGNOSIS_COLUMNS, "diagnosis_code"),
    "procedure": ("procedure_code",),
    "drug": ("ndc_proprietaryname",),
    "coverage": ("vendor_type_coverage",),
}


def coded_history(
    medical: DataFrame,
    pharmacy: DataFrame,
    code_types: Sequence[str] = tuple(FACT_COLUMNS),
) -> DataFrame:
    """Return ``patient_id``, ``service_date`` and ``facts`` for each claim line.

    ``facts`` holds the line's hashed codes of the given ``code_types``.
    """

    def hash_codes(claim_lines: DataFrame, date_col: str) -> DataFrame:
        code_hashes = [
            when(isnotnull(column), F.hash(lit(code_type), column))
            for code_type in code_types
            for column in FACT_COLUMNS[code_type]
            if column in claim_lines.columns
        ]
        return drop_nulls(claim_lines, "patient_id").select(
            "patient_id",
            col(date_col).alias("service_date"),
            array(*code_hashes).alias("facts"),
        )

    return hash_codes(medical, "service_from_date").union(
        hash_codes(pharmacy, "date_of_service")
    )


def with_features(
    patients: Lookup, history: DataFrame, *covariate_cols: str
) -> DataFrame:
    """Return the patient lookup's rows with a binary ``features`` vector, materialized for reuse.

    The features are the patient's ``covariate_cols`` and the hashed codes in ``history``, which
    must already be joined to ``patients`` and filtered to the model's observation window.
    """
    patient_codes = (
        history.select("patient_no", explode("facts").alias("fact"))
        .filter(isnotnull("fact"))
        .groupBy("patient_no")
        .agg(collect_set("fact").alias("facts"))
    )
    covariate_hashes = array(
        *(F.hash(lit(column), column) for column in covariate_cols)
    ).cast("array<int>")
    raw_features = patients.facts.join(patient_codes, "patient_no", "left").withColumn(
        "facts", coalesce(concat("facts", covariate_hashes), covariate_hashes)
    )
    num_features = int(history.sparkSession.conf.get(SLOTS_SETTING, str(DEFAULT_SLOTS)))
    vectorizer = HashingTF(
        inputCol="facts", outputCol="features", numFeatures=num_features, binary=True
    )
    return materialize(vectorizer.transform(raw_features).drop("patient_no", "facts"))
