"""Claim line lookups by drug or patient ID, and index date flagging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, isnull, lit

from claimtrail.codes import (
    PHARMACY_DRUG_CODES,
    THYROID,
    TRACED_DRUG_CODES,
    TRACED_DRUG_NAME,
    StudyCodes,
)
from claimtrail.functions import is_listed
from claimtrail.operators import cohort, counts
from claimtrail.plans.tables import FIRST_DIAGNOSIS_TABLE_SQL, FLAGGED_MEDICAL_TABLE_SQL
from claimtrail.plans.terms import STUDY_CTES_SQL, Study
from claimtrail.sources.claims import Claims
from claimtrail.sources.schemas import DIAGNOSIS_COLUMNS


def drug_by_ndc_mx(
    spark: SparkSession,
    data_dir: Claims,
    *,
    drug_codes: Sequence[str] = TRACED_DRUG_CODES,
) -> DataFrame:
    """Return the patient ID of every medical line whose NDC is in ``drug_codes``.

    IDs are not deduplicated: rows measure utilization and distinct IDs measure patients. Codes
    must match exactly; see ``drug_code_spellings`` for the variants this misses.
    """
    lines = cohort.filter_by_codes(
        Study(spark, data_dir).medical, drug_codes, ["national_drug_code"]
    )
    return lines.select("patient_id")


DRUG_BY_NDC_MX_SQL = f"""
SELECT patient_id FROM mx_claims WHERE national_drug_code IN {TRACED_DRUG_CODES}
"""


def drug_by_name(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    name: str = TRACED_DRUG_NAME,
) -> DataFrame:
    """Return all columns of the broad cohort lines whose drug description equals ``name``.

    This captures disease-related use of a drug even when the NDC is missing or malformed.
    """
    return (
        Study(spark, data_dir, codes)
        .broad_lines()
        .filter(col("ndc_druginformation") == name)
    )


DRUG_BY_NAME_SQL = f"{STUDY_CTES_SQL} SELECT * FROM broad WHERE ndc_druginformation = '{TRACED_DRUG_NAME}'"


def drug_by_ndc_rx(
    spark: SparkSession,
    data_dir: Claims,
    *,
    drug_codes: Sequence[str] = PHARMACY_DRUG_CODES,
) -> DataFrame:
    """Return all columns of the pharmacy lines whose NDC is in ``drug_codes``.

    Both the submitted NDC and the one from the vendor's directory are checked, as either may be
    missing. A line that matches on both is returned once.
    """
    ndc_columns = ["national_drug_code", "ndc_nationaldrugcode"]
    return cohort.filter_by_codes(
        Study(spark, data_dir).pharmacy, drug_codes, ndc_columns
    )


DRUG_BY_NDC_RX_SQL = f"""
SELECT * FROM rx_claims
WHERE national_drug_code IN {PHARMACY_DRUG_CODES} OR ndc_nationaldrugcode IN {PHARMACY_DRUG_CODES}
"""


def _filter_by_patient_ids(
    lines: DataFrame, ids: Sequence[str | None] | str
) -> DataFrame:
    """Filter by literal patient IDs so that the predicate is pushed down to the scan."""
    return lines.filter(
        col("patient_id").isin([ids] if isinstance(ids, str) else list(ids))
    )


def patient_diagnoses(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Return the five diagnosis codes and drug name on each cohort line of the requested patients.

    Patients come from ``ids``, or from ``review_requests`` if it is empty. IDs must match exactly,
    and duplicate IDs do not produce duplicate rows.
    """
    study = Study(spark, data_dir, codes)
    lines = study.cohort_lines().select(
        "patient_id", *DIAGNOSIS_COLUMNS, "ndc_proprietaryname"
    )
    if ids:
        return _filter_by_patient_ids(lines, ids)
    return cohort.filter_by_patients(lines, study.folder.read("review_requests"))


PATIENT_DIAGNOSES_SQL = f"""{STUDY_CTES_SQL}
SELECT patient_id, {", ".join(DIAGNOSIS_COLUMNS)}, ndc_proprietaryname
FROM cohort SEMI JOIN review_requests USING (patient_id)
"""


def patient_missing_procedure(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Return the requested patients' index lines that have a null procedure code.

    These lines form the null group of ``index_procedures``; all columns are returned to help
    identify the service. Patients come from ``ids``, or from ``review_requests`` if it is empty.
    """
    study = Study(spark, data_dir, codes)
    lines = (
        _filter_by_patient_ids(study.broad_lines(), ids) if ids else study.broad_lines()
    )
    index_dates = cohort.first_dates(lines)
    if not ids:
        requested_ids = cohort.patient_ids(study.folder.read("review_requests"))
        index_dates = index_dates.join(requested_ids, "patient_id", "left_semi")
    return cohort.filter_by_patient_days(
        lines.filter(isnull("procedure_code")), index_dates
    )


PATIENT_MISSING_PROCEDURE_SQL = f"""{STUDY_CTES_SQL}
SELECT * FROM index_lines SEMI JOIN review_requests USING (patient_id) WHERE procedure_code IS NULL
"""


def patient_chart(
    spark: SparkSession,
    data_dir: Claims,
    *,
    ids: Sequence[str] = (),
    busiest: int = 10,
    codes: StudyCodes = THYROID,
) -> DataFrame:
    """Return all medical and pharmacy lines for the patients in ``ids``.

    ``is_index_line`` flags first-diagnosis lines. IDs must match exactly; unknown and duplicate
    IDs are ignored. If ``ids`` is empty, the top ``busiest`` patients by index line count are used,
    as they are the most likely to have duplicates on their index date.
    """
    study = Study(spark, data_dir, codes)
    if ids in ((), []):
        line_counts = counts.index_line_counts(study.broad_lines())
        ids = [
            row[0]
            for row in line_counts.orderBy(desc("num_of_claims"), "patient_id").take(
                busiest
            )
        ]
    index_dates = cohort.first_dates(_filter_by_patient_ids(study.broad_lines(), ids))
    is_index_line = (col("on_first_day") == 1) & is_listed(
        "diagnosis_code_1", codes.broad
    )
    visits = cohort.flag_days(
        _filter_by_patient_ids(study.medical, ids), index_dates, "on_first_day"
    ).select(
        "patient_id",
        lit("medical").alias("source"),
        col("service_from_date").alias("service_date"),
        *DIAGNOSIS_COLUMNS,
        "procedure_code",
        "ndc_proprietaryname",
        coalesce(is_index_line, lit(False)).alias("is_index_line"),
    )
    fills = _filter_by_patient_ids(study.pharmacy, ids).select(
        "patient_id",
        lit("pharmacy").alias("source"),
        col("date_of_service").alias("service_date"),
        col("diagnosis_code").alias("diagnosis_code_1"),
        "ndc_proprietaryname",
        lit(False).alias("is_index_line"),
    )
    return visits.unionByName(fills, allowMissingColumns=True)


PATIENT_CHART_SQL = f"""{STUDY_CTES_SQL},
chosen AS (
    SELECT patient_id, min(service_from_date) AS first_day FROM index_lines
    GROUP BY patient_id ORDER BY count(*) DESC, patient_id LIMIT 10
)
SELECT patient_id, 'medical' AS source, service_from_date AS service_date,
       {", ".join(DIAGNOSIS_COLUMNS)}, procedure_code, ndc_proprietaryname,
       (service_from_date = first_day AND diagnosis_code_1 IN {THYROID.broad}) IS true
           AS is_index_line
FROM mx_claims JOIN chosen USING (patient_id)
UNION ALL
SELECT patient_id, 'pharmacy', date_of_service, diagnosis_code, NULL, NULL, NULL, NULL, NULL,
       ndc_proprietaryname, false
FROM rx_claims JOIN chosen USING (patient_id)
"""


def index_records(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Fetch the rows of ``first_diagnosis_table`` straight from the claims, storing no table."""
    return Study(spark, data_dir, codes).index_lines()


INDEX_RECORDS_SQL = FIRST_DIAGNOSIS_TABLE_SQL


def flag_claims(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Compute ``flagged_medical_table`` directly from the claims without saving it."""
    study = Study(spark, data_dir, codes)
    return cohort.flag_medical(study.cohort_lines(), study.metastatic_codes)


FLAG_CLAIMS_SQL = FLAGGED_MEDICAL_TABLE_SQL


def first_service_flag(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Return all medical lines, flagging those on the patient's first broad cohort service date.

    Unlike the index lines, the flag also covers lines billed that day under other diagnoses.
    It is 0 for patients outside the broad cohort and for lines with a null patient ID or date.
    """
    study = Study(spark, data_dir, codes)
    index_dates = cohort.first_dates(study.broad_lines())
    return cohort.flag_days(study.medical, index_dates, "first_service_flag")


FIRST_SERVICE_FLAG_SQL = f"""{STUDY_CTES_SQL}
SELECT m.*, (s.patient_id IS NOT NULL)::INT AS first_service_flag
FROM mx_claims m LEFT JOIN broad_start s
  ON m.patient_id = s.patient_id AND m.service_from_date = s.service_from_date
"""
