"""Cancer treatment analyses: utilization, time to therapy, sequencing and adherence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtrail.codes import THYROID, StudyCodes
from claimtrail.operators import signals, therapy
from claimtrail.plans.terms import (
    DIAGNOSIS_ARRAY_SQL,
    STUDY_CTES_SQL,
    Study,
    restrict_to_plausible_lines,
)
from claimtrail.sources.claims import Claims


def treated_metastatic(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    since_year: int = 2017,
) -> DataFrame:
    """Count patients with a metastatic line since ``since_year`` who also filled a study therapy.

    The first count includes all fills, even those with a null date or before the diagnosis. The
    second includes only fills since ``since_year``, and the third only fills with no diagnosis.
    """
    study = Study(spark, data_dir, codes)
    therapy_df = therapy.therapy_rows(study.pharmacy, study.therapies)
    return therapy.count_treated(study.metastatic_lines(), therapy_df, since_year)


TREATED_METASTATIC_SQL = f"""{STUDY_CTES_SQL},
candidates AS (FROM cohort WHERE metastatic AND year(service_from_date) >= 2017)
SELECT count(DISTINCT patient_id) AS num_of_patients,
       count(DISTINCT patient_id) FILTER (year(date_of_service) >= 2017) AS num_filled_since_2017,
       count(DISTINCT patient_id) FILTER (diagnosis_code IS NULL) AS num_without_diagnosis
FROM therapy_rows SEMI JOIN candidates USING (patient_id)
"""


def therapy_channels(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Count each therapy's patients by billing channel: pharmacy only, medical only or both.

    A drug administered in a clinic is billed on a medical claim. The other therapy jobs identify
    therapies from pharmacy claims only, so ``num_medical_only`` counts the patients they miss.
    """
    study = Study(spark, data_dir, codes)
    return therapy.billing_channels(study.medical, study.pharmacy, study.therapies)


THERAPY_CHANNELS_SQL = f"""{STUDY_CTES_SQL},
given AS (
    SELECT DISTINCT patient_id, code AS therapy, true AS medical FROM mx_claims
    JOIN code_sets ON code = ndc_proprietaryname AND set_name = 'THERAPIES'
),
filled AS (
    SELECT DISTINCT patient_id, ndc_proprietaryname AS therapy, true AS pharmacy FROM therapy_rows
)
SELECT therapy, count(*) FILTER (medical IS NULL) AS num_pharmacy_only,
       count(*) FILTER (pharmacy IS NULL) AS num_medical_only,
       count(*) FILTER (medical AND pharmacy) AS num_both
FROM given FULL JOIN filled USING (patient_id, therapy) WHERE patient_id IS NOT NULL GROUP BY 1
"""


def time_to_therapy(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Compute the days from each patient's metastasis date to their next therapy fill.

    Patients with no such fill are kept, with nulls. ``treated_before`` flags patients with an
    earlier fill, whose next fill may only be a refill.
    """
    study = Study(spark, data_dir, codes)
    return therapy.first_therapy(study.metastasis_dates(), study.fills())


TIME_TO_THERAPY_SQL = f"""{STUDY_CTES_SQL}
SELECT patient_id, metastasis_date, fill_date AS first_fill_date, therapy,
       (fill_date - metastasis_date)::INT AS days_to_therapy,
       EXISTS (FROM fills f WHERE f.patient_id = p.patient_id AND f.fill_date < metastasis_date)
           AS treated_before
FROM patients p LEFT JOIN LATERAL (
    SELECT fill_date, therapy FROM fills f
    WHERE f.patient_id = p.patient_id AND fill_date >= metastasis_date ORDER BY ALL LIMIT 1
) ON true
WHERE metastasis_date IS NOT NULL
"""


def therapy_share(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Report each therapy's cohort patients, new starts and share of treated patients by quarter.

    A new start is a patient's first ever fill of that therapy. A patient on two therapies counts
    toward both, so a quarter's shares can sum to more than 1.
    """
    study = Study(spark, data_dir, codes)
    return therapy.quarterly_share(study.fills(), study.cohort_lines())


THERAPY_SHARE_SQL = f"""{STUDY_CTES_SQL},
kept AS (
    SELECT *, date_trunc('quarter', fill_date)::DATE AS quarter_start,
           min(fill_date) OVER (PARTITION BY patient_id, therapy) AS first_fill
    FROM fills SEMI JOIN patients USING (patient_id)
),
treated AS (SELECT quarter_start, count(DISTINCT patient_id) AS n FROM kept GROUP BY ALL)
SELECT quarter_start, therapy, count(DISTINCT patient_id) AS num_of_patients,
       count(DISTINCT patient_id) FILTER (fill_date = first_fill) AS num_of_starts,
       count(DISTINCT patient_id) / min(n) AS share
FROM kept JOIN treated USING (quarter_start) GROUP BY ALL
"""


def derive_lines_of_therapy(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    regimen_days: int = 28,
) -> DataFrame:
    """Number each patient's successive regimens as first, second and later lines of therapy.

    A regimen is the set of therapies filled in a line's first ``regimen_days``. A later fill of any
    other therapy starts the next line; a treatment gap doesn't. All patients with a therapy fill
    are included, whether or not they are in the cohort.
    """
    return therapy.therapy_lines(Study(spark, data_dir, codes).fills(), regimen_days)


LINES_OF_THERAPY_SQL = f"""{STUDY_CTES_SQL},
regimens AS (
    SELECT d.patient_id, d.fill_date AS start_date, list_sort(list(DISTINCT f.therapy)) AS drugs
    FROM fills d JOIN fills f
      ON f.patient_id = d.patient_id AND f.fill_date BETWEEN d.fill_date AND d.fill_date + 27
    GROUP BY ALL
),
possible AS (
    SELECT r.*, min(f.fill_date) AS next_start FROM regimens r LEFT JOIN fills f
      ON f.patient_id = r.patient_id AND f.fill_date > start_date AND f.therapy NOT IN drugs
    GROUP BY ALL
),
actual AS (
    (SELECT DISTINCT ON (patient_id) *, 1 AS line_no FROM possible ORDER BY start_date)
    UNION ALL
    SELECT p.*, line_no + 1 FROM actual a JOIN possible p
      ON p.patient_id = a.patient_id AND p.start_date = a.next_start
)
SELECT patient_id, line_no, start_date, max(fill_date) AS last_fill_date,
       array_to_string(drugs, '+') AS regimen
FROM actual JOIN fills USING (patient_id)
WHERE next_start IS NULL OR fill_date < next_start GROUP BY ALL
"""


def therapy_switches(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    regimen_days: int = 28,
) -> DataFrame:
    """Count patients who switch between each pair of regimens, with the mean days to switch.

    This shows which regimens each therapy's patients switch from and to. Regimens come from
    ``derive_lines_of_therapy``, and ``line_no`` is the line of therapy after the switch.
    """
    therapy_lines_df = derive_lines_of_therapy(
        spark, data_dir, codes=codes, regimen_days=regimen_days
    )
    return therapy.count_regimen_switches(therapy_lines_df)


THERAPY_SWITCHES_SQL = f"""
WITH lines AS ({LINES_OF_THERAPY_SQL})
SELECT b.line_no, a.regimen AS from_regimen, b.regimen AS to_regimen, count(*) AS num_of_patients,
       avg(b.start_date - a.start_date) AS mean_days_to_switch
FROM lines a JOIN lines b ON b.patient_id = a.patient_id AND b.line_no = a.line_no + 1 GROUP BY ALL
"""


def therapy_pathways(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Count metastatic patients per sequence of therapies, such as 'A>B>C'.

    This shows which therapies are used first and which are used later. Each therapy appears once,
    ordered by first fill date, with ties broken alphabetically.
    """
    study = Study(spark, data_dir, codes)
    return therapy.count_pathways(study.fills(), study.metastatic_lines())


THERAPY_PATHWAYS_SQL = f"""{STUDY_CTES_SQL},
starts AS (
    SELECT patient_id, therapy, min(fill_date) AS since
    FROM fills JOIN patients USING (patient_id) WHERE metastatic GROUP BY ALL
),
taken AS (
    SELECT string_agg(therapy, '>' ORDER BY since, therapy) AS pathway,
           count(*)::INT AS num_of_therapies
    FROM starts GROUP BY patient_id
)
SELECT *, count(*) AS num_of_patients FROM taken GROUP BY ALL
"""


def therapy_episodes(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    max_gap_days: int = 60,
) -> DataFrame:
    """Merge each patient's fills of a therapy into episodes of continuous use.

    An episode ends when the gap in supply exceeds ``max_gap_days``. Fills without a positive
    ``days_supply`` are ignored, and unused supply is not carried forward.
    """
    return therapy.continuous_use(Study(spark, data_dir, codes).fills(), max_gap_days)


THERAPY_EPISODES_SQL = f"""{STUDY_CTES_SQL},
covered AS (
    SELECT patient_id, therapy, fill_date + n::INT AS day, bool_or(n = 0) AS filled
    FROM (SELECT *, unnest(range(days_supply)) AS n FROM fills) GROUP BY ALL
),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY patient_id, therapy ORDER BY day) - 1 AS gap
    FROM covered
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY patient_id, therapy ORDER BY day) AS n
    FROM gaps
)
SELECT patient_id, therapy, min(day) AS start_date, max(day) AS end_date,
       count(*) FILTER (filled) AS num_of_fill_days
FROM numbered GROUP BY patient_id, therapy, n
"""


def therapy_persistence(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    max_gap_days: int = 60,
) -> DataFrame:
    """Estimate time to discontinuation for each therapy, censoring patients lost to follow-up.

    A patient's first episode in ``therapy_episodes`` counts as discontinued only if they filled any
    drug more than ``max_gap_days`` after it ended. The shares still on therapy and ``median_days``
    are Kaplan-Meier estimates; the median is null if over half remain on therapy, and a share is
    null if no patient was followed that long. Fills with implausible dates are ignored.
    """
    study = Study(spark, data_dir, codes, plausible=True)
    return therapy.persistence(study.fills(), study.pharmacy, max_gap_days)


_SHARES = ", ".join(
    f"if(max(days) >= {day} OR min(share) = 0, coalesce(min(share) FILTER (days <= {day}), 1),"
    f" NULL) AS share_after_{day}"
    for day in (90, 180, 365)
)
THERAPY_PERSISTENCE_SQL = restrict_to_plausible_lines(f"""
WITH first_episodes AS (
    SELECT DISTINCT ON (patient_id, therapy) *,
           (SELECT max(date_of_service) FROM rx_claims WHERE patient_id = e.patient_id) AS last_seen
    FROM ({THERAPY_EPISODES_SQL}) e ORDER BY start_date
),
followed AS (
    SELECT therapy, last_seen > end_date + 60 AS stopped,
           (least(last_seen, end_date) - start_date + 1)::INT AS days
    FROM first_episodes
),
one_by_one AS (
    SELECT *, row_number() OVER (PARTITION BY therapy ORDER BY days DESC, stopped) AS at_risk
    FROM followed
),
curve AS (
    SELECT *, product(1 - stopped::INT / at_risk) OVER (PARTITION BY therapy ORDER BY days) AS share
    FROM one_by_one
)
SELECT therapy, count(*) AS num_of_patients, count(*) FILTER (stopped) AS num_stopped,
       min(days) FILTER (round(share, 9) <= 0.5) AS median_days,
       {_SHARES}
FROM curve GROUP BY therapy
""")


def therapy_adherence(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    period_days: int = 180,
) -> DataFrame:
    """Compute the proportion of days covered (PDC) for each patient and therapy.

    PDC is measured over the first ``period_days`` on the therapy. An early refill is carried forward
    until the previous supply runs out, and only the longest supply counts among same-day fills.
    """
    return therapy.days_covered(Study(spark, data_dir, codes).fills(), period_days)


THERAPY_ADHERENCE_SQL = f"""{STUDY_CTES_SQL},
supplies AS (
    SELECT patient_id, therapy, fill_date, max(days_supply) AS supply
    FROM fills WHERE days_supply >= 1 GROUP BY ALL
),
cupboard(patient_id, therapy, start_date, days, stock, covered_days) AS (
    SELECT patient_id, therapy, min(fill_date), 0, 0, 0 FROM supplies GROUP BY patient_id, therapy
    UNION ALL
    SELECT c.patient_id, c.therapy, start_date, days + 1,
           greatest(stock + coalesce(supply, 0) - 1, 0),
           covered_days + (stock + coalesce(supply, 0) > 0)::INT
    FROM cupboard c LEFT JOIN supplies s
      ON s.patient_id = c.patient_id AND s.therapy = c.therapy AND fill_date = start_date + days
    WHERE days < 180
)
SELECT patient_id, therapy, start_date, covered_days, covered_days / 180 AS share_covered
FROM cupboard WHERE days = 180
"""


def therapy_diagnosis_signals(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    days: int = 180,
) -> DataFrame:
    """Screen all diagnoses for possible side effects and indications of each therapy.

    For each therapy-diagnosis pair, count the patients whose diagnosis first appears up to ``days``
    before or after their first fill. An excess after suggests a side effect, and an excess before
    suggests an indication. ``p_value`` comes from an exact sign test; ``q_value`` is the false
    discovery rate at which the pair would be reported. Lines with null or implausible dates are
    ignored.
    """
    study = Study(spark, data_dir, codes, plausible=True)
    onset_counts_df = signals.onsets_around_starts(study.medical, study.fills(), days)
    p_value = signals.sign_test(col("num_before"), col("num_after"))
    return signals.with_q_values(onset_counts_df.withColumn("p_value", p_value))


THERAPY_DIAGNOSIS_SIGNALS_SQL = restrict_to_plausible_lines(f"""{STUDY_CTES_SQL},
starts AS (SELECT patient_id, therapy, min(fill_date) AS start FROM fills GROUP BY ALL),
onsets AS (
    SELECT patient_id, diagnosis_code, min(service_from_date) AS onset
    FROM (SELECT *, unnest({DIAGNOSIS_ARRAY_SQL}) AS diagnosis_code FROM mx_claims)
    WHERE diagnosis_code <> '' GROUP BY ALL
),
pairs AS (
    SELECT therapy, diagnosis_code, count(*) FILTER (onset < start) AS num_before,
           count(*) FILTER (onset > start) AS num_after, count(*) AS n
    FROM starts JOIN onsets USING (patient_id) WHERE abs(onset - start) BETWEEN 1 AND 180
    GROUP BY ALL
),
tested AS (
    SELECT * EXCLUDE (n), greatest(1e-12, least(1, 2 * list_sum([
        exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) - n * ln(2))
        FOR k IN range(least(num_before, num_after) + 1)
    ]))) AS p_value
    FROM pairs
)
SELECT * EXCLUDE (scaled), min(scaled) OVER (ORDER BY p_value DESC) AS q_value
FROM (SELECT *, p_value / cume_dist() OVER (ORDER BY p_value) AS scaled FROM tested)
""")
