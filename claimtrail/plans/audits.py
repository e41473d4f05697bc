"""Audit jobs: flag validation, roster reconciliation and funnel sensitivity analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtrail.codes import THYROID, StudyCodes
from claimtrail.operators import flags, linkage, progression, roster, sensitivity
from claimtrail.plans import tables
from claimtrail.plans.terms import (
    NORMALIZED_CODE_SQL,
    DIAGNOSIS_ARRAY_SQL,
    GAP_MONTHS_SQL,
    STAGE_COUNTS_SQL,
    STUDY_CTES_SQL,
    Study,
    restrict_to_plausible_lines,
)
from claimtrail.plans.upkeep import PATIENT_ID_LINKAGE_SQL
from claimtrail.sources.claims import Claims
from claimtrail.sources.workspace import Workspace


def flag_counts_mx(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Compute the expected patient count for each medical flag from the raw claims.

    Counts patients with an index date, with a metastatic line, and with a metastatic line on their
    index date. These are the baseline for validating any flagged table, however it was built.
    """
    return progression.expected_medical_flags(Study(spark, data_dir, codes).patients())


FLAG_COUNTS_MX_SQL = f"""{STUDY_CTES_SQL}
SELECT count(DISTINCT patient_id) FILTER (service_from_date = index_date) AS num_first,
       count(DISTINCT patient_id) FILTER (c.metastatic) AS num_secondary,
       count(DISTINCT patient_id) FILTER (c.metastatic AND service_from_date = index_date)
           AS num_both
FROM cohort c JOIN patients USING (patient_id)
"""


def flag_counts_rx(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Compute the expected patient count for each pharmacy flag from the raw claims.

    Counts cohort patients with any dated fill, and those with a metastasis code on any fill,
    dated or not.
    """
    study = Study(spark, data_dir, codes)
    return progression.expected_pharmacy_flags(
        study.pharmacy, study.cohort_lines(), study.metastatic_codes
    )


FLAG_COUNTS_RX_SQL = f"""{STUDY_CTES_SQL}
SELECT count(DISTINCT patient_id) FILTER (date_of_service IS NOT NULL) AS num_first,
       count(DISTINCT patient_id) FILTER (diagnosis_code IN (FROM metastatic_codes))
           AS num_secondary
FROM rx_claims SEMI JOIN patients USING (patient_id)
"""


def flag_audit(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Compare flag counts in the stored flagged medical table with those from the current claims.

    Returns one row per ``measure`` of ``flag_counts_mx``. If ``num_stored`` and ``num_expected``
    differ, the table is stale or was flagged with different rules. A missing table is built first.
    """
    workspace = workspace or Workspace.scratch(spark)
    table = workspace.table("flagged_medical_table")
    if not table.exists():
        tables.flagged_medical_table(spark, data_dir, codes=codes, workspace=workspace)
    stored = progression.count_flags(table.read()).unpivot(
        [], None, "measure", "num_stored"
    )
    expected = flag_counts_mx(spark, data_dir, codes=codes)
    return stored.join(
        expected.unpivot([], None, "measure", "num_expected"), "measure"
    ).withColumn("agrees", col("num_stored") == col("num_expected"))


FLAG_AUDIT_SQL = f"""
SELECT *, num_stored AS num_expected, true AS agrees
FROM ({FLAG_COUNTS_MX_SQL}) UNPIVOT (num_stored FOR measure IN (COLUMNS(*)))
"""


def pharmacy_flag_audit(
    spark: SparkSession,
    data_dir: Claims,
    *,
    table: str,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Validate the flags of a stored pharmacy ``table`` and save mismatched rows for review.

    Expected flags follow ``flagged_pharmacy_table`` and are derived only from the audited table and
    the code lists. For each flag, the result has the stored and expected patient counts, the number
    of false-positive, false-negative and invalid rows, and the patients affected. Those rows
    overwrite ``misflagged_fills``, with both stored and expected flags. ``table`` is not modified.
    """
    metastatic_codes = Study(spark, data_dir, codes).metastatic_codes
    audited = flags.with_expected_flags(spark.table(table), metastatic_codes)
    first_mismatch, secondary_mismatch = map(flags.is_wrong, flags.FLAGS)
    mismatch_table = (workspace or Workspace.scratch(spark)).table("misflagged_fills")
    mismatch_table.save(
        audited.filter(first_mismatch | secondary_mismatch), overwrite=True
    )
    return flags.count_errors(audited)


def roster_gap(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Count roster patients, and patients metastatic at index who are missing from the roster.

    The second count is the most direct evidence that the roster is incomplete. Ids must match
    exactly, and roster entries with a null id are ignored.
    """
    study = Study(spark, data_dir, codes)
    metastatic_at_index = study.patients().filter(progression.metastatic_at_index())
    return roster.roster_gap(metastatic_at_index, study.folder.read("prior_roster"))


ROSTER_GAP_SQL = f"""{STUDY_CTES_SQL}
SELECT (SELECT count(DISTINCT patient_id) FROM prior_roster) AS num_on_roster,
       count(*) AS num_of_patients
FROM patients ANTI JOIN prior_roster USING (patient_id) WHERE metastatic_at_index
"""


def surely_off_roster(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Count unmatched and definitely missing metastatic patients per roster source.

    The second count follows SQL's NOT IN semantics: an entry with a null id could be any patient,
    so the count is 0 for a source that has one.
    """
    study = Study(spark, data_dir, codes)
    return roster.unlisted_by_source(
        study.metastatic_lines(), study.folder.read("prior_roster")
    )


SURELY_OFF_ROSTER_SQL = f"""{STUDY_CTES_SQL},
verdicts AS (
    SELECT s.roster_source, p.patient_id, p.patient_id NOT IN (
        SELECT r.patient_id FROM prior_roster r
        WHERE r.roster_source IS NOT DISTINCT FROM s.roster_source
    ) AS unlisted
    FROM (SELECT DISTINCT roster_source FROM prior_roster) s LEFT JOIN patients p ON p.metastatic
)
SELECT roster_source, count(patient_id) FILTER (unlisted IS NOT false) AS num_unlisted,
       count(patient_id) FILTER (unlisted) AS num_surely_unlisted
FROM verdicts GROUP BY roster_source
"""


def roster_reconciliation(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """List every id that is metastatic in the roster or the claims, with its reconciliation status.

    This is the patient-level detail behind ``roster_gap``. A metastatic patient's ``status`` is
    'confirmed', 'missing', or 'listed_misspelt' if the id matches only after normalizing case and
    padding. Any other roster entry is 'not_metastatic', 'misspelt' or 'not_in_cohort'.
    """
    study = Study(spark, data_dir, codes)
    return roster.reconcile(study.patients(), study.folder.read("prior_roster"))


ROSTER_RECONCILIATION_SQL = f"""{STUDY_CTES_SQL},
listed AS (SELECT DISTINCT patient_id FROM prior_roster WHERE patient_id IS NOT NULL)
SELECT patient_id,
       CASE WHEN patient_id IN (FROM listed) THEN 'confirmed'
            WHEN lower(trim(patient_id, ' ')) IN (SELECT lower(trim(patient_id, ' ')) FROM listed)
                THEN 'listed_misspelt'
            ELSE 'missing' END AS status
FROM patients WHERE metastatic
UNION ALL
SELECT patient_id,
       CASE WHEN patient_id IN (SELECT patient_id FROM patients) THEN 'not_metastatic'
            WHEN lower(trim(patient_id, ' ')) IN (SELECT lower(trim(patient_id, ' ')) FROM patients)
                THEN 'misspelt'
            ELSE 'not_in_cohort' END
FROM listed ANTI JOIN (FROM patients WHERE metastatic) USING (patient_id)
"""


def funnel_sensitivity(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    months: int = 6,
) -> DataFrame:
    """Measure the funnel's sensitivity to data quality issues by computing it under five scenarios.

    'as_written' is the baseline. 'possible_dates' ignores placeholder dates, 'cleaned_codes'
    normalizes dots, case and padding, 'any_further_code' checks diagnoses 2 to 5 for a metastasis,
    and 'all_repairs' applies all three. The code lists themselves are not normalized.
    """
    study = Study(spark, data_dir, codes)
    return sensitivity.funnel_per_scenario(
        study.medical, codes.primary, study.metastatic_codes, months
    )


FUNNEL_SENSITIVITY_SQL = f"""{STUDY_CTES_SQL},
readings(reading, checks_dates, cleans, last_place) AS (
    VALUES ('as_written', false, false, 2), ('possible_dates', true, false, 2),
           ('cleaned_codes', false, true, 2), ('any_further_code', false, false, 5),
           ('all_repairs', true, true, 5)
),
as_read AS (
    SELECT r.reading, r.last_place, patient_id,
           if(r.cleans, [{NORMALIZED_CODE_SQL} FOR code IN {DIAGNOSIS_ARRAY_SQL}], {DIAGNOSIS_ARRAY_SQL}) AS codes,
           if(r.checks_dates AND (service_from_date <= DATE '1900-01-01'
                                  OR service_from_date > vendor_received_date),
              NULL, service_from_date) AS day
    FROM (SELECT *, unnest((SELECT list(readings) FROM readings)) AS r FROM mx_claims)
),
lines AS (
    SELECT *, codes[2:last_place] && (SELECT list(code) FROM metastatic_codes) AS spread
    FROM as_read WHERE patient_id IS NOT NULL AND codes[1] IN ('C73', '193', 'C750', 'Z85850')
),
people AS (
    SELECT reading, min(day) AS index_date, min(day) FILTER (spread) AS metastasis_date,
           bool_or(spread) AS metastatic, {GAP_MONTHS_SQL} AS gap_months
    FROM lines GROUP BY reading, patient_id
)
SELECT reading, {STAGE_COUNTS_SQL} FROM people GROUP BY reading
"""


def confirmed_funnel(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    days_apart: int = 30,
    months: int = 6,
) -> DataFrame:
    """Compute the funnel using only diagnoses confirmed by a later claim.

    Diagnosis codes are also billed for rule-out tests. The standard safeguard, applied here to
    both the cancer and the metastasis, is to require two lines at least ``days_apart``. Returns
    one row with a column per stage. Lines with implausible dates are ignored.
    """
    lines = Study(spark, data_dir, codes, plausible=True).marked_lines()
    confirmed = sensitivity.confirmed_milestones(lines, days_apart)
    return confirmed.agg(*progression.stage_columns(months))


CONFIRMED_FUNNEL_SQL = restrict_to_plausible_lines(f"""{STUDY_CTES_SQL},
people AS (
    SELECT * REPLACE (EXISTS (
        FROM cohort c WHERE c.patient_id = p.patient_id AND c.metastatic
                        AND service_from_date >= metastasis_date + 30
    ) AS metastatic)
    FROM patients p WHERE EXISTS (
        FROM cohort c WHERE c.patient_id = p.patient_id AND service_from_date >= index_date + 30
    )
)
SELECT {STAGE_COUNTS_SQL}
FROM (SELECT * REPLACE (if(metastatic, gap_months, NULL) AS gap_months) FROM people)
""")


def person_funnel(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    months: int = 6,
) -> DataFrame:
    """Compute the funnel at person level, merging the ids linked by ``link_patient_ids``.

    The standard funnel double-counts a patient whose id changes, and under the second id they can
    appear metastatic at index. Returns one row with a column per stage.
    """
    study = Study(spark, data_dir, codes)
    components = linkage.connected_components(linkage.shared_claim_links(study.medical))
    persons = sensitivity.merge_persons(study.patients(), components)
    return persons.agg(*progression.stage_columns(months))


PERSON_FUNNEL_SQL = f"""{STUDY_CTES_SQL},
people AS (
    SELECT min(service_from_date) AS index_date,
           min(service_from_date) FILTER (metastatic) AS metastasis_date,
           bool_or(metastatic) AS metastatic, {GAP_MONTHS_SQL} AS gap_months
    FROM cohort JOIN ({PATIENT_ID_LINKAGE_SQL}) USING (patient_id) GROUP BY person_id
)
SELECT {STAGE_COUNTS_SQL} FROM people
"""
