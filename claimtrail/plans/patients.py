"""Patient-level views of the claims: summaries, histories, episodes, costs and payers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from claimtrail.codes import THYROID, StudyCodes
from claimtrail.operators import histories, panel, payers
from claimtrail.operators.counts import service_dates
from claimtrail.plans.terms import STUDY_CTES_SQL, Study, restrict_to_plausible_lines
from claimtrail.sources.claims import Claims
from claimtrail.sources.workspace import Workspace


def patient_summary(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build and save a summary table with one row per cohort patient for patient-level analyses.

    Each row has the index, metastasis, last medical service and first therapy fill dates, plus
    counts of visit days and distinct therapies. Missing dates are null and counts default to 0.
    """
    study = Study(spark, data_dir, codes)
    summary = histories.summarize_patients(
        study.medical, study.fills(), codes.primary, study.metastatic_codes
    )
    table = (workspace or Workspace.scratch(spark)).table("patient_summary")
    return table.save(summary, overwrite).read()


PATIENT_SUMMARY_SQL = f"""{STUDY_CTES_SQL}
SELECT patient_id, index_date, metastasis_date,
       (SELECT max(service_from_date) FROM mx_claims WHERE patient_id = p.patient_id)
           AS last_service_date,
       (SELECT count(DISTINCT service_from_date) FROM mx_claims WHERE patient_id = p.patient_id)
           AS num_of_visit_days,
       (SELECT min(fill_date) FROM fills WHERE patient_id = p.patient_id) AS first_therapy_date,
       (SELECT count(DISTINCT therapy) FROM fills WHERE patient_id = p.patient_id)
           AS num_of_therapies
FROM patients p
"""


def patient_timeline(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Build a timeline of diagnoses, metastases and therapy fills for each indexed patient.

    Returns one row per distinct patient, date, event type and code, numbered chronologically from
    1 within each patient, with the days since the index date and since the previous event.
    """
    study = Study(spark, data_dir, codes)
    return histories.build_timeline(study.marked_lines(), study.fills())


PATIENT_TIMELINE_SQL = f"""{STUDY_CTES_SQL},
history(patient_id, event_date, event_type, code) AS (
    SELECT patient_id, service_from_date, 'diagnosis', diagnosis_code_1 FROM dated_cohort
    UNION SELECT patient_id, service_from_date, 'metastasis', diagnosis_code_2
          FROM dated_cohort WHERE metastatic
    UNION SELECT patient_id, fill_date, 'therapy', therapy FROM fills
)
SELECT patient_id, (row_number() OVER in_order)::INT AS event_no, event_date, event_type, code,
       (event_date - index_date)::INT AS days_from_index,
       (event_date - lag(event_date) OVER in_order)::INT AS days_from_previous
FROM history JOIN patients USING (patient_id) WHERE index_date IS NOT NULL
WINDOW in_order AS (PARTITION BY patient_id ORDER BY event_date, event_type, code)
"""


def later_metastatic_lines(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Count each patient's metastatic lines on or after each of their visit dates.

    Each row also has the date of the next such line. This distinguishes a metastasis that was
    coded once from one that is coded repeatedly.
    """
    return histories.metastatic_outlook(Study(spark, data_dir, codes).marked_lines())


LATER_METASTATIC_LINES_SQL = f"""{STUDY_CTES_SQL}
SELECT d.patient_id, d.service_from_date, count(m.patient_id) AS num_of_later_lines,
       min(m.service_from_date) AS next_metastatic_date
FROM (SELECT DISTINCT patient_id, service_from_date FROM dated_cohort) d
LEFT JOIN (FROM dated_cohort WHERE metastatic) m
  ON m.patient_id = d.patient_id AND m.service_from_date >= d.service_from_date
GROUP BY ALL
"""


def care_episodes(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    length_days: int = 180,
) -> DataFrame:
    """Group each patient's cohort lines into episodes of ``length_days``, as in bundled payments.

    The first visit starts an episode, and the first visit after it ends starts the next. Each row
    has the episode's visit day count and whether any of its lines is metastatic.
    """
    return histories.fixed_episodes(
        Study(spark, data_dir, codes).marked_lines(), length_days
    )


CARE_EPISODES_SQL = f"""{STUDY_CTES_SQL},
episodes(patient_id, episode_no, start_date) AS (
    SELECT patient_id, 1, index_date FROM patients WHERE index_date IS NOT NULL
    UNION ALL
    SELECT patient_id, episode_no + 1, min(service_from_date)
    FROM episodes JOIN dated_cohort USING (patient_id)
    WHERE service_from_date >= start_date + 180 GROUP BY ALL
)
SELECT patient_id, episode_no, start_date,
       count(DISTINCT service_from_date) AS num_of_visit_days, bool_or(metastatic) AS has_metastasis
FROM episodes JOIN dated_cohort USING (patient_id)
WHERE service_from_date BETWEEN start_date AND start_date + 179 GROUP BY ALL
"""


def patient_month_panel(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build and save a panel with one row per patient and calendar month for longitudinal analyses.

    Months are contiguous from the index date to the patient's last medical or pharmacy line. Each
    row has a cumulative ``metastatic`` flag and counts of visit days, fill days and days covered by
    a therapy fill. Leftover supply is not carried over, and lines with null or implausible dates
    are ignored.
    """
    study = Study(spark, data_dir, codes, plausible=True)
    patient_months = panel.patient_months(
        study.medical,
        study.pharmacy,
        codes.primary,
        study.metastatic_codes,
        study.therapies,
    )
    table = (workspace or Workspace.scratch(spark)).table("patient_month_panel")
    return table.save(patient_months, overwrite).read()


PATIENT_MONTH_PANEL_SQL = restrict_to_plausible_lines(f"""{STUDY_CTES_SQL},
days AS (
    SELECT patient_id, service_from_date AS day, 'visit' AS kind FROM mx_claims
    UNION SELECT patient_id, date_of_service, 'fill' FROM rx_claims
    UNION SELECT patient_id, fill_date + unnest(range(days_supply))::INT, 'supply' FROM fills
),
months AS (
    SELECT patient_id, index_date, metastasis_date, unnest(generate_series(
        date_trunc('month', index_date), max(day) FILTER (kind <> 'supply'), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM patients JOIN days USING (patient_id) GROUP BY 1, 2, 3
)
SELECT m.patient_id, month_start, date_diff('month', index_date, month_start)::INT AS month_no,
       (date_trunc('month', metastasis_date) <= month_start) IS true AS metastatic,
       count(*) FILTER (kind = 'visit') AS num_of_visit_days,
       count(*) FILTER (kind = 'fill') AS num_of_fill_days,
       count(*) FILTER (kind = 'supply') AS therapy_days
FROM months m LEFT JOIN days d
  ON d.patient_id = m.patient_id AND date_trunc('month', day) = month_start
GROUP BY 1, 2, 3, 4
""")


def observation_periods(
    spark: SparkSession, data_dir: Claims, *, max_gap_days: int = 365
) -> DataFrame:
    """Derive each patient's continuous observation periods from their claim activity.

    The data has no enrolment records, so activity is used as a proxy. A gap of more than
    ``max_gap_days`` between consecutive medical or pharmacy lines starts a new period. The absence
    of a code is only meaningful within a period. Lines with implausible dates are ignored.
    """
    study = Study(spark, data_dir, plausible=True)
    return histories.active_periods(
        service_dates(study.medical, study.pharmacy), max_gap_days
    )


OBSERVATION_PERIODS_SQL = restrict_to_plausible_lines("""
WITH seen AS (
    SELECT patient_id, service_from_date AS day FROM mx_claims
    UNION ALL SELECT patient_id, date_of_service FROM rx_claims
),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) AS gap
    FROM seen WHERE patient_id IS NOT NULL AND day IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 365) OVER (PARTITION BY patient_id ORDER BY day) AS breaks
    FROM gaps
)
SELECT patient_id, (breaks + 1)::INT AS period_no, min(day) AS start_date, max(day) AS end_date,
       count(*) AS num_of_lines
FROM numbered GROUP BY patient_id, breaks
""")


def fill_diagnosis_backfill(
    spark: SparkSession, data_dir: Claims, *, max_age_days: int = 180
) -> DataFrame:
    """Backfill a diagnosis from the medical claims for each pharmacy line that lacks one.

    Most fills have no diagnosis code. It is imputed from the primary diagnosis of the patient's
    latest visit on the fill date or up to ``max_age_days`` earlier. Fills with no matching visit
    are kept with nulls.
    """
    study = Study(spark, data_dir)
    fills_without_diagnosis = study.pharmacy.filter(isnull("diagnosis_code")).select(
        "patient_id", "date_of_service", "ndc_proprietaryname"
    )
    return histories.backfill_diagnosis(
        fills_without_diagnosis, study.medical, max_age_days
    )


FILL_DIAGNOSIS_BACKFILL_SQL = """
SELECT r.patient_id, r.date_of_service, r.ndc_proprietaryname, visit.*
FROM rx_claims r LEFT JOIN LATERAL (
    SELECT service_from_date AS source_date, diagnosis_code_1 AS diagnosis_code FROM mx_claims m
    WHERE m.patient_id = r.patient_id AND diagnosis_code_1 IS NOT NULL
      AND service_from_date BETWEEN r.date_of_service - 180 AND r.date_of_service
    ORDER BY service_from_date DESC, diagnosis_code_1 LIMIT 1
) visit ON true
WHERE r.diagnosis_code IS NULL
"""


def charges_around_metastasis(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    months: int = 12,
) -> DataFrame:
    """Sum charges by calendar month relative to each patient's metastasis date.

    Month 0 contains the metastasis date. Claims with any diagnosis are included and deduplicated,
    since every line repeats the claim total. Reversals and unparseable amounts are excluded.
    """
    study = Study(spark, data_dir, codes)
    return payers.charges_around(study.medical, study.metastasis_dates(), months)


CHARGES_AROUND_METASTASIS_SQL = f"""{STUDY_CTES_SQL},
billed AS (
    SELECT *, translate(total_claim_charge_amount_vendor, ' ,$', '') AS amount FROM mx_claims
),
claims AS (
    SELECT patient_id, min(service_from_date) AS day, max(amount::DECIMAL(38, 2)) AS charge
    FROM billed
    WHERE regexp_full_match(amount, '[0-9]{{1,12}}([.][0-9][0-9]?)?')
      AND service_from_date IS NOT NULL AND vendorname || vendor_claim_number IS NOT NULL
    GROUP BY patient_id, vendorname, vendor_claim_number
)
SELECT date_diff('month', metastasis_date, day)::INT AS relative_month, count(*) AS num_of_claims,
       count(DISTINCT patient_id) AS num_of_patients, sum(charge) AS total_charge
FROM claims JOIN patients USING (patient_id) WHERE abs(relative_month) <= 12 GROUP BY ALL
"""


def top_payers_by_state(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    places: int = 3,
) -> DataFrame:
    """Return the top ``places`` payers in each state, ranked by metastatic patient count.

    These are the payers whose coverage decisions affect the most patients. A patient is counted
    once for each payer on their metastatic lines. Ties are broken by ascending payer ID.
    """
    return payers.top_payers(Study(spark, data_dir, codes).metastatic_lines(), places)


TOP_PAYERS_BY_STATE_SQL = f"""{STUDY_CTES_SQL}
SELECT vendor_payer_state,
       row_number() OVER (
           PARTITION BY vendor_payer_state ORDER BY count(DISTINCT patient_id) DESC, vendor_payer_id
       )::INT AS payer_rank,
       vendor_payer_id, count(DISTINCT patient_id) AS num_of_patients
FROM cohort WHERE metastatic AND patient_id IS NOT NULL AND vendor_payer_id IS NOT NULL
GROUP BY vendor_payer_state, vendor_payer_id QUALIFY payer_rank <= 3
"""
