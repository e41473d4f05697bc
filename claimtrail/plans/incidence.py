"""Cohort size, incidence, prevalence and index-date activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from claimtrail.codes import THYROID, StudyCodes
from claimtrail.operators import counts
from claimtrail.operators.cohort import first_dates
from claimtrail.operators.keyset import KeySet
from claimtrail.plans.saved import SavedStudy
from claimtrail.plans.terms import STUDY_CTES_SQL, Study
from claimtrail.sources.claims import Claims
from claimtrail.sources.workspace import Workspace

_EARLY_LINES = (
    "(FROM mx_claims WHERE diagnosis_code_1 IN ('C73', '193', 'C75', 'Z85.85'))"
)


def cohort_size(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Count patients with at least one primary diagnosis in the early cohort code list.

    This is the initial feasibility check for a study. The count is exact and includes undated
    lines.
    """
    return counts.count_patients(Study(spark, data_dir).lines_with(codes.early))


COHORT_SIZE_SQL = (
    f"SELECT count(DISTINCT patient_id) AS num_of_patients FROM {_EARLY_LINES}"
)


def yearly_patients(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Count active patients per year, using the early cohort code list.

    A patient is counted in every year in which they have a matching line. Placeholder dates are
    not filtered out, so their years appear in the result.
    """
    lines = Study(spark, data_dir).lines_with(codes.early)
    return counts.active_patients(lines).orderBy("year")


YEARLY_PATIENTS_SQL = f"""
SELECT year(service_from_date)::INT AS year, count(DISTINCT patient_id) AS num_of_patients
FROM {_EARLY_LINES} WHERE service_from_date IS NOT NULL GROUP BY 1 ORDER BY year
"""


def yearly_new_patients(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Count new patients by the year of their earliest broad cohort line.

    Counts from the claims are reconciled against the saved first-diagnosis table, which is created
    if it is missing from the workspace. Raises ``ValueError`` if they differ, for example because
    late-arriving claims have made the table stale.
    """
    saved_study = SavedStudy.of(Study(spark, data_dir, codes), workspace)
    lines = saved_study.study.broad_lines()
    first_date_keys = KeySet(first_dates(lines))
    table = saved_study.reuse(
        "first_diagnosis_table", lambda: first_date_keys.select(lines)
    )
    source_counts = counts.new_patients(first_date_keys.facts)
    # Collect both sets of counts in one action; there is only one row per calendar year.
    comparison = source_counts.join(
        counts.active_patients(table.read()), "year", "full"
    ).toArrow()
    for row in comparison.to_pylist():
        if row["num_of_new_patients"] != row["num_of_patients"]:
            raise ValueError(
                f"{table.name} disagrees with the claims, for one in {row['year']}"
            )
    return spark.createDataFrame(comparison.select(source_counts.columns)).orderBy(
        "year"
    )


YEARLY_NEW_PATIENTS_SQL = f"""{STUDY_CTES_SQL}
SELECT year(service_from_date)::INT AS year, count(DISTINCT patient_id) AS num_of_new_patients
FROM index_lines GROUP BY ALL ORDER BY year
"""


def yearly_new_patients_by_code(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Count new patients per year and primary diagnosis on their index lines.

    This shows shifts in coding practice, such as the move from ICD-9 to ICD-10. A patient with
    multiple codes on the index date is counted under each.
    """
    lines = Study(spark, data_dir, codes).broad_lines()
    code_counts = counts.index_day_mix(
        lines, "diagnosis_code_1", by_year=True, name="num_of_new_patients"
    )
    return code_counts.orderBy("year", "diagnosis_code_1")


YEARLY_NEW_PATIENTS_BY_CODE_SQL = f"""{STUDY_CTES_SQL}
SELECT year(service_from_date)::INT AS year, diagnosis_code_1,
       count(DISTINCT patient_id) AS num_of_new_patients
FROM index_lines GROUP BY ALL ORDER BY year, diagnosis_code_1
"""


def index_procedures(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Count patients per procedure on their index lines, most frequent first.

    This shows how the disease is detected. A patient is counted under each of their procedures,
    and null procedure codes form their own group.
    """
    code_counts = counts.index_day_mix(
        Study(spark, data_dir, codes).broad_lines(), "procedure_code"
    )
    return code_counts.orderBy(desc("num_of_patients"), "procedure_code")


INDEX_PROCEDURES_SQL = f"""{STUDY_CTES_SQL}
SELECT procedure_code, count(DISTINCT patient_id) AS num_of_patients
FROM index_lines GROUP BY ALL ORDER BY num_of_patients DESC, procedure_code NULLS FIRST
"""


def index_procedures_by_year(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Break down ``index_procedures`` by year to track changes in how patients are diagnosed.

    Rows are ordered by year and procedure code, nulls first.
    """
    lines = Study(spark, data_dir, codes).broad_lines()
    code_counts = counts.index_day_mix(lines, "procedure_code", by_year=True)
    return code_counts.orderBy("year", "procedure_code")


INDEX_PROCEDURES_BY_YEAR_SQL = f"""{STUDY_CTES_SQL}
SELECT year(service_from_date)::INT AS year, procedure_code,
       count(DISTINCT patient_id) AS num_of_patients
FROM index_lines GROUP BY ALL ORDER BY year, procedure_code NULLS FIRST
"""


def index_claims_per_patient(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Count each patient's index lines, including duplicates.

    This shows how many rows each patient has in the first-diagnosis table. Many have several, so
    patient counts on that table must use distinct IDs.
    """
    return counts.index_line_counts(Study(spark, data_dir, codes).broad_lines())


INDEX_CLAIMS_PER_PATIENT_SQL = f"""{STUDY_CTES_SQL}
SELECT patient_id, count(*) AS num_of_claims FROM index_lines GROUP BY ALL
"""


def washout_incidence(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    washout_days: int = 180,
) -> DataFrame:
    """Count new patients per year, and those with claims history before the washout period.

    A patient whose first claim is for the disease may be a prevalent case. A medical or pharmacy
    line more than ``washout_days`` before the index date suggests an incident case.
    """
    study = Study(spark, data_dir)
    return counts.new_patients_with_history(
        study.medical, study.pharmacy, codes.primary, washout_days
    )


WASHOUT_INCIDENCE_SQL = f"""{STUDY_CTES_SQL},
seen AS (
    SELECT patient_id, service_from_date AS day FROM mx_claims
    UNION SELECT patient_id, date_of_service FROM rx_claims
)
SELECT year(index_date)::INT AS year, count(*) AS num_of_new_patients,
       count(*) FILTER (EXISTS (
           FROM seen s WHERE s.patient_id = p.patient_id AND s.day < p.index_date - 180
       )) AS num_with_history
FROM patients p WHERE index_date IS NOT NULL GROUP BY 1
"""


def rolling_prevalence(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    months: int = 12,
) -> DataFrame:
    """Count total and metastatic patients for each month over a trailing window.

    Visits can be months apart, so a single month undercounts active patients. The window is
    ``months`` long and includes the current month. Output continues until the last line falls
    outside the window.
    """
    return counts.trailing_patients(
        Study(spark, data_dir, codes).marked_lines(), months
    )


ROLLING_PREVALENCE_SQL = f"""{STUDY_CTES_SQL},
reach AS (SELECT *, unnest(range(12))::INT AS ahead FROM dated_cohort)
SELECT (date_trunc('month', service_from_date) + to_months(ahead))::DATE AS month_start,
       count(DISTINCT patient_id) AS num_of_patients,
       count(DISTINCT patient_id) FILTER (metastatic) AS num_metastatic
FROM reach GROUP BY 1
"""


def incidence_restatement(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Recompute yearly new-patient counts using only the claims received as of each year end.

    Late-arriving claims add patients to past years and move others to an earlier year, so only a
    point-in-time count can reproduce an old report. Returns one row per ``as_of_year`` and
    ``index_year``. Lines missing a patient ID, service date or received date are excluded.
    """
    return counts.new_patients_as_of(Study(spark, data_dir, codes).broad_lines())


INCIDENCE_RESTATEMENT_SQL = f"""{STUDY_CTES_SQL},
usable AS (
    SELECT patient_id, service_from_date, year(vendor_received_date)::INT AS received FROM broad
    WHERE patient_id IS NOT NULL AND service_from_date IS NOT NULL AND received IS NOT NULL
),
as_known AS (
    SELECT as_of_year, patient_id, year(min(service_from_date))::INT AS index_year
    FROM (SELECT DISTINCT received AS as_of_year FROM usable) JOIN usable ON received <= as_of_year
    GROUP BY ALL
)
SELECT as_of_year, index_year, count(*) AS num_of_new_patients FROM as_known GROUP BY ALL
"""
