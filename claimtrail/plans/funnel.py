"""Primary study analyses: progression to metastatic disease and time from first diagnosis."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, year

from claimtrail.codes import SURGERY_CODE, THYROID, StudyCodes
from claimtrail.operators import progression, survival
from claimtrail.operators.quality import impossible_date
from claimtrail.plans.terms import STAGE_COUNTS_SQL, STUDY_CTES_SQL, Study
from claimtrail.sources.claims import Claims
from claimtrail.sources.workspace import Workspace


def patient_funnel(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    months: int = 6,
) -> DataFrame:
    """Count patients at each of the four nested stages of the progression funnel.

    The stages are: in the cohort, has a metastatic line, not yet metastatic on the index date, and
    progressed after more than ``months`` complete months. Undated lines count towards the first
    three stages. All four rows are returned, even when a count is 0.
    """
    return progression.funnel_counts(Study(spark, data_dir, codes).patients(), months)


PATIENT_FUNNEL_SQL = f"""{STUDY_CTES_SQL}
SELECT 1 AS stage_no, 'cohort' AS stage, count(*) AS num_of_patients FROM patients
UNION ALL SELECT 2, 'metastatic', count(*) FROM patients WHERE metastatic
UNION ALL SELECT 3, 'not_metastatic_at_index', count(*) FROM patients
          WHERE metastatic AND NOT metastatic_at_index
UNION ALL SELECT 4, 'progressed', count(*) FROM patients WHERE gap_months > 6
"""


def funnel_by_year_and_coverage(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    months: int = 6,
) -> DataFrame:
    """Compute funnel counts per index year and insurance type; null keys mark subtotals.

    This shows whether late progression varies by year or payer type. Coverage is taken from the
    index date, trimmed and uppercased; ties resolve to the first value alphabetically. Patients
    without an index date are excluded.
    """
    return progression.funnel_breakdown(
        Study(spark, data_dir, codes).marked_lines(), months
    )


FUNNEL_BY_YEAR_AND_COVERAGE_SQL = f"""{STUDY_CTES_SQL},
insured AS (
    SELECT *, year(index_date)::INT AS index_year, coalesce((
        SELECT min(nullif(upper(trim(vendor_type_coverage, ' ')), '')) FROM cohort c
        WHERE c.patient_id = p.patient_id AND c.service_from_date = p.index_date
    ), 'UNKNOWN') AS coverage
    FROM patients p WHERE index_date IS NOT NULL
)
SELECT index_year, coverage, {STAGE_COUNTS_SQL} FROM insured GROUP BY CUBE (index_year, coverage)
"""


def progression_intervals(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """List each patient's index date, metastasis date and the complete months between them.

    Only patients with both dates are included. The interval is 0 for those metastatic at index.
    """
    return progression.intervals(Study(spark, data_dir, codes).patients())


PROGRESSION_INTERVALS_SQL = f"""{STUDY_CTES_SQL}
SELECT patient_id, index_date AS first_diagnosis_date, metastasis_date AS secondary_diagnosis_date,
       gap_months::DECIMAL(38, 2) AS month_difference
FROM patients WHERE metastasis_date IS NOT NULL
"""


def progressed_after_months(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    months: int = 6,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Count patients who progressed more than ``months`` complete months after the index date.

    This computes only the last funnel stage. The intervals are saved to a table and counted from
    there, so the result can be traced to individual patients. Each run overwrites the table.
    """
    table = (workspace or Workspace.scratch(spark)).table("progression_intervals")
    table.save(progression_intervals(spark, data_dir, codes=codes), overwrite=True)
    progressed_patients = table.read().filter(col("month_difference") > months)
    return progressed_patients.agg(count("*").alias("num_of_patients"))


PROGRESSED_AFTER_MONTHS_SQL = f"""{STUDY_CTES_SQL}
SELECT count(*) AS num_of_patients FROM patients WHERE gap_months > 6
"""


def progressed_after_days(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    days: int = 180,
) -> DataFrame:
    """List patients whose metastasis date is more than ``days`` after their baseline date.

    This is an alternative definition of late progression. The baseline is the earliest broad cohort
    line with a non-null, non-metastatic secondary diagnosis, which suggests the patient had no
    metastasis at that time.
    """
    study = Study(spark, data_dir, codes)
    return progression.progressed_after_baseline(
        study.broad_lines(), codes.primary, study.metastatic_codes, days
    )


PROGRESSED_AFTER_DAYS_SQL = f"""{STUDY_CTES_SQL}
SELECT patient_id FROM patients p
WHERE EXISTS (
    FROM broad b
    WHERE b.patient_id = p.patient_id AND b.service_from_date < p.metastasis_date - 180
      AND b.diagnosis_code_2 NOT IN (FROM metastatic_codes)
)
"""


def progression_threshold_sweep(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    max_months: int = 24,
) -> DataFrame:
    """Count the progressed patients at every threshold from 0 to ``max_months``.

    This is a sensitivity analysis of two conventions: the six-month threshold and the use of
    complete months rather than 30-day periods. Both counts are reported for each threshold.
    """
    return progression.threshold_sweep(
        Study(spark, data_dir, codes).patients(), max_months
    )


PROGRESSION_THRESHOLD_SWEEP_SQL = f"""{STUDY_CTES_SQL}
SELECT n::INT AS threshold_months,
       (SELECT count(*) FROM patients WHERE gap_months > n) AS num_by_months,
       (SELECT count(*) FROM patients WHERE metastasis_date - index_date > 30 * n) AS num_by_days
FROM range(25) thresholds(n)
"""


def metastatic_by_index_cutoff(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    cutoff: str = "2018-07-01",
) -> DataFrame:
    """List metastatic patients diagnosed early enough to allow long-term follow-up.

    Patients with an index date after ``cutoff`` (yyyy-MM-dd) are excluded. Patients with only
    undated lines are retained.
    """
    patients = Study(spark, data_dir, codes).patients()
    return progression.metastatic_indexed_by(
        patients, datetime.date.fromisoformat(cutoff)
    )


METASTATIC_BY_INDEX_CUTOFF_SQL = f"""{STUDY_CTES_SQL}
SELECT patient_id FROM patients WHERE metastatic
EXCEPT SELECT patient_id FROM patients WHERE index_date > DATE '2018-07-01'
"""


def metastasis_free_survival(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Compute the Kaplan-Meier curve for metastasis-free survival from the index date.

    Unlike the funnel, this accounts for follow-up time: patients without a metastasis are censored
    at their last medical line. Returns one row per duration in days with at least one event.
    Patients who are metastatic at index are excluded.
    """
    study = Study(spark, data_dir, codes)
    follow_up = survival.follow_up(study.medical, codes.primary, study.metastatic_codes)
    curve = survival.kaplan_meier(follow_up).filter(col("num_events") > 0)
    return curve.select("duration_days", "num_at_risk", "num_events", "survival")


_FOLLOWED = """
followed AS (
    SELECT *, metastasis_date IS NOT NULL AS event, (coalesce(metastasis_date, (
        SELECT max(service_from_date) FROM mx_claims m WHERE m.patient_id = p.patient_id
    )) - index_date)::INT AS duration_days
    FROM patients p WHERE index_date IS NOT NULL AND NOT metastatic_at_index
)"""

METASTASIS_FREE_SURVIVAL_SQL = f"""{STUDY_CTES_SQL}, {_FOLLOWED},
events AS (SELECT duration_days, count(*) AS num_events FROM followed WHERE event GROUP BY ALL),
steps AS (
    SELECT duration_days,
           (SELECT count(*) FROM followed f WHERE f.duration_days >= e.duration_days)
               AS num_at_risk,
           num_events
    FROM events e
)
SELECT *, product(1 - num_events / num_at_risk) OVER (ORDER BY duration_days) AS survival
FROM steps
"""


def metastasis_rates(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Compute the metastasis incidence rate per 100 person-years for each calendar year.

    Unlike counts, which grow with the cohort, rates are comparable across years. Follow-up is
    defined as in ``metastasis_free_survival``, but lines with an invalid date are excluded because
    each would add decades of time at risk. The 95% Poisson confidence interval is computed on the
    log scale and is null for years with no events.
    """
    study = Study(spark, data_dir, codes)
    lines = study.medical.filter(~impossible_date().eqNullSafe(True))
    return survival.yearly_rates(
        survival.follow_up(lines, codes.primary, study.metastatic_codes)
    )


METASTASIS_RATES_SQL = f"""
WITH mx_claims AS (
    FROM main.mx_claims WHERE service_from_date > DATE '1900-01-01'
                          AND coalesce(service_from_date <= vendor_received_date, true)
),
days AS (
    {STUDY_CTES_SQL}, {_FOLLOWED} SELECT *, unnest(generate_series(1, duration_days))::INT AS n FROM followed
)
SELECT year(index_date + n)::INT AS year, count(DISTINCT patient_id) AS num_at_risk,
       count(*) / 365.25 AS person_years,
       count(*) FILTER (event AND n = duration_days) AS num_events,
       100 * num_events / person_years AS rate,
       rate / exp(1.96 / sqrt(nullif(num_events, 0))) AS rate_low,
       rate * exp(1.96 / sqrt(nullif(num_events, 0))) AS rate_high
FROM days GROUP BY 1
"""


def baseline_characteristics(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Compare baseline characteristics of patients with and without a later metastasis.

    This is the study's "Table 1": one row per ``characteristic`` and ``value``, with each group's
    patient count and share. An absolute ``standardized_difference`` above 0.1 usually indicates
    imbalance. Patients who have no index date or are metastatic at index are excluded.
    """
    service_date = col("service_from_date")
    characteristics = {
        "index_year": year(F.min(service_date)),
        "coverage": progression.coverage_on_index_date(),
        "main_code": progression.min_on_index_date(col("diagnosis_code_1")),
        "second_code": progression.any_on_index_date(isnotnull("diagnosis_code_2")),
        "surgery": progression.any_on_index_date(col("procedure_code") == SURGERY_CODE),
    }
    lines = Study(spark, data_dir, codes).marked_lines()
    return progression.compare_at_baseline(lines, characteristics)


BASELINE_CHARACTERISTICS_SQL = f"""{STUDY_CTES_SQL},
described AS (
    SELECT metastasis_date IS NOT NULL AS later, year(index_date)::TEXT AS index_year,
           coalesce(min(nullif(upper(trim(vendor_type_coverage, ' ')), '')), 'UNKNOWN') AS coverage,
           min(diagnosis_code_1) AS main_code, (count(diagnosis_code_2) > 0)::TEXT AS second_code,
           (count(*) FILTER (procedure_code = '{SURGERY_CODE}') > 0)::TEXT AS surgery
    FROM patients JOIN cohort USING (patient_id)
    WHERE service_from_date = index_date AND NOT metastatic_at_index
    GROUP BY patient_id, index_date, metastasis_date
),
shares AS (
    SELECT characteristic, value,
           count(*) FILTER (later) AS num_metastatic, count(*) FILTER (NOT later) AS num_other,
           num_metastatic / (SELECT sum(1) FROM described WHERE later) AS share_metastatic,
           num_other / (SELECT sum(1) FROM described WHERE NOT later) AS share_other
    FROM described UNPIVOT (value FOR characteristic IN (COLUMNS(* EXCLUDE (later))))
    GROUP BY characteristic, value
)
SELECT *, (share_metastatic - share_other) / nullif(sqrt(
           (share_metastatic * (1 - share_metastatic) + share_other * (1 - share_other)) / 2
       ), 0) AS standardized_difference
FROM shares
"""
