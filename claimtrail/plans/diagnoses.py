"""Comorbidities in the cohort and coverage checks for the study's code lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtrail.codes import THYROID, TRACED_DRUG_NAME, StudyCodes
from claimtrail.functions import matches_any
from claimtrail.operators import comorbidity, definitions
from claimtrail.operators.cohort import build_patient_lookup, patient_ids
from claimtrail.operators.counts import count_patients
from claimtrail.plans.terms import (
    NORMALIZED_CODE_SQL,
    DIAGNOSIS_ARRAY_SQL,
    STUDY_CTES_SQL,
    Study,
)
from claimtrail.sources.claims import Claims

_LOOKS_METASTATIC = "regexp_matches(diagnosis_code_2, '^(19[678]|C7[789]|C7B$)')"


def co_diagnoses(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Count patients per secondary diagnosis across all cohort lines, regardless of date.

    Use this as a starting point for a metastasis code list. Codes are not normalized, and nulls
    form their own group.
    """
    return count_patients(
        Study(spark, data_dir, codes).cohort_lines(), "diagnosis_code_2"
    )


CO_DIAGNOSES_SQL = f"""{STUDY_CTES_SQL}
SELECT diagnosis_code_2, count(DISTINCT patient_id) AS num_of_patients FROM cohort GROUP BY ALL
"""


def co_diagnoses_lookback(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    months: int = 6,
) -> DataFrame:
    """Count patients per diagnosis in a lookback window of ``months`` before the index date.

    This helps identify presenting conditions. All five diagnosis columns of every medical line are
    used, excluding the index date itself. ``share`` is relative to all patients with an index date.
    """
    study = Study(spark, data_dir, codes)
    return comorbidity.diagnoses_before_index(
        study.medical, study.cohort_lines(), months
    )


CO_DIAGNOSES_LOOKBACK_SQL = f"""{STUDY_CTES_SQL},
earlier AS (
    SELECT patient_id, unnest({DIAGNOSIS_ARRAY_SQL}) AS diagnosis_code
    FROM mx_claims JOIN patients USING (patient_id)
    WHERE service_from_date >= index_date - INTERVAL 6 MONTH AND service_from_date < index_date
)
SELECT diagnosis_code, count(DISTINCT patient_id) AS num_of_patients,
       num_of_patients / (SELECT count(index_date) FROM patients) AS share
FROM earlier WHERE diagnosis_code IS NOT NULL GROUP BY diagnosis_code
"""


def comorbidity_sets(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    min_share: float = 0.02,
    min_patients: int = 5,
) -> DataFrame:
    """Find frequent itemsets of two or three additional diagnoses among cohort patients.

    An itemset must meet both support thresholds: ``min_share`` of the cohort and ``min_patients``.
    A ``lift`` above 1 means its codes co-occur more often than expected by chance. The codes may
    come from different lines, with any date or primary diagnosis.
    """
    study = Study(spark, data_dir, codes)
    patients = build_patient_lookup(patient_ids(study.cohort_lines()))
    diagnoses = comorbidity.additional_diagnoses(study.medical, patients)
    return comorbidity.frequent_itemsets(
        diagnoses, patients.count, min_share, min_patients
    )


COMORBIDITY_SETS_SQL = f"""{STUDY_CTES_SQL},
held AS (
    SELECT DISTINCT * FROM (
        SELECT patient_id, unnest({DIAGNOSIS_ARRAY_SQL}[2:]) AS code
        FROM mx_claims SEMI JOIN patients USING (patient_id)
    ) WHERE code <> ''
),
common AS (
    SELECT *, (SELECT count(*) FROM patients) AS total, count(*) OVER (PARTITION BY code) AS n
    FROM held QUALIFY n >= 5 AND 50 * n >= total
),
held_sets AS (
    SELECT a.code AS code_a, b.code AS code_b, NULL::TEXT AS code_c, a.total,
           a.n / a.total * b.n AS expected
    FROM common a JOIN common b ON a.patient_id = b.patient_id AND a.code < b.code
    UNION ALL
    SELECT a.code, b.code, c.code, a.total, a.n / a.total * b.n / a.total * c.n
    FROM common a JOIN common b ON a.patient_id = b.patient_id AND a.code < b.code
                  JOIN common c ON b.patient_id = c.patient_id AND b.code < c.code
)
SELECT code_a, code_b, code_c, count(*) AS num_of_patients, count(*) / min(expected) AS lift
FROM held_sets GROUP BY ALL HAVING count(*) >= 5 AND 50 * count(*) >= min(total)
"""


def metastatic_code_profile(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Count patients per secondary diagnosis that matches a metastasis pattern.

    The patterns match entire code families on the broad cohort lines, so the result reveals codes
    and format variants missing from the exact-match list.
    """
    lines = Study(spark, data_dir, codes).broad_lines()
    matched_lines = lines.filter(
        matches_any("diagnosis_code_2", codes.metastatic_patterns)
    )
    return count_patients(matched_lines, "diagnosis_code_2")


METASTATIC_CODE_PROFILE_SQL = f"""{STUDY_CTES_SQL}
SELECT diagnosis_code_2, count(DISTINCT patient_id) AS num_of_patients
FROM broad WHERE {_LOOKS_METASTATIC} GROUP BY ALL
"""


def metastatic_site_pairs(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Count patients per pair of metastasis codes, overall and by which code came first.

    Each code identifies a site, so this shows common patterns of spread. Patients with the same
    first date for both codes count towards the pair total but towards neither ordering.
    """
    return comorbidity.count_metastasis_site_pairs(
        Study(spark, data_dir, codes).metastatic_lines()
    )


METASTATIC_SITE_PAIRS_SQL = f"""{STUDY_CTES_SQL},
sites AS (
    SELECT patient_id, diagnosis_code_2 AS code, min(service_from_date) AS since
    FROM dated_cohort WHERE metastatic GROUP BY ALL
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS num_of_patients,
       count(*) FILTER (a.since < b.since) AS num_a_first,
       count(*) FILTER (a.since > b.since) AS num_b_first
FROM sites a JOIN sites b ON a.patient_id = b.patient_id AND a.code < b.code GROUP BY ALL
"""


def cohort_definition_overlap(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """Count patients matched by the final cohort code list, the early list, or both.

    This explains count discrepancies between jobs that use different lists. It also counts
    patients whose index date differs between the two definitions.
    """
    lines = Study(spark, data_dir).lines_with([*codes.primary, *codes.early])
    return definitions.cohort_overlap(lines, codes.primary, codes.early)


COHORT_DEFINITION_OVERLAP_SQL = f"""{STUDY_CTES_SQL},
early AS (
    SELECT patient_id, min(service_from_date) AS index_date FROM mx_claims
    WHERE diagnosis_code_1 IN ('C73', '193', 'C75', 'Z85.85') AND patient_id IS NOT NULL
    GROUP BY ALL
)
SELECT p.patient_id IS NOT NULL AS in_primary, e.patient_id IS NOT NULL AS in_early,
       count(*) AS num_of_patients,
       count(*) FILTER (p.index_date <> e.index_date) AS num_with_other_index
FROM patients p FULL JOIN early e ON p.patient_id = e.patient_id GROUP BY ALL
"""


def metastatic_definition_overlap(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    draft_list: str = "METASTATIC_DRAFT",
) -> DataFrame:
    """Count cohort patients by which of three metastasis definitions they match.

    The definitions are the current code list, ``draft_list`` and the patterns. Each patient is
    counted in exactly one row, so rows where the definitions disagree show the impact of the choice.
    """
    study = Study(spark, data_dir, codes)
    draft_codes = study.folder.code_list(draft_list)
    return definitions.metastatic_overlap(
        study.cohort_lines(),
        study.metastatic_codes,
        draft_codes,
        codes.metastatic_patterns,
    )


METASTATIC_DEFINITION_OVERLAP_SQL = f"""{STUDY_CTES_SQL},
caught AS (
    SELECT metastatic AS by_list,
           EXISTS (FROM cohort c JOIN code_sets ON diagnosis_code_2 = code
                   WHERE c.patient_id = p.patient_id AND set_name = 'METASTATIC_DRAFT') AS by_draft,
           EXISTS (FROM cohort c
                   WHERE c.patient_id = p.patient_id AND {_LOOKS_METASTATIC}) AS by_pattern
    FROM patients p
)
SELECT *, count(*) AS num_of_patients FROM caught GROUP BY ALL
"""


def drug_match_agreement(
    spark: SparkSession, data_dir: Claims, *, name: str = TRACED_DRUG_NAME
) -> DataFrame:
    """Count a drug's patients by which of four matching methods identify them.

    Medical and pharmacy claims are each matched by ``name`` and by the ``NDC_<name>`` code list.
    A row with exactly one true flag counts patients that the other three methods would miss.
    """
    study = Study(spark, data_dir)
    drug_codes = study.folder.code_list(f"NDC_{name}")
    return definitions.drug_overlap(study.medical, study.pharmacy, drug_codes, name)


DRUG_MATCH_AGREEMENT_SQL = f"""
WITH drug AS (SELECT code FROM code_sets WHERE set_name = 'NDC_{TRACED_DRUG_NAME}'),
hits AS (
    SELECT patient_id, 1 AS way FROM mx_claims WHERE national_drug_code IN (FROM drug)
    UNION SELECT patient_id, 2 FROM mx_claims WHERE ndc_druginformation = '{TRACED_DRUG_NAME}'
    UNION SELECT patient_id, 3 FROM rx_claims WHERE national_drug_code IN (FROM drug)
    UNION SELECT patient_id, 3 FROM rx_claims WHERE ndc_nationaldrugcode IN (FROM drug)
    UNION SELECT patient_id, 4 FROM rx_claims WHERE ndc_proprietaryname = '{TRACED_DRUG_NAME}'
),
found AS (SELECT list(way) AS ways FROM hits WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT 1 IN ways AS mx_by_code, 2 IN ways AS mx_by_name, 3 IN ways AS rx_by_code,
       4 IN ways AS rx_by_name, count(*) AS num_of_patients
FROM found GROUP BY ALL
"""


def drug_code_spellings(spark: SparkSession, data_dir: Claims) -> DataFrame:
    """Count claim lines per format variant of each drug code in ``code_sets``.

    Drug lookups match the 10-digit NDC exactly, so they miss codes that are hyphenated or padded to
    the 11-digit billing format. Any ``spelling`` that differs from ``code`` can be added to the
    lookup list. Both raw and cleaned codes are checked, in medical and pharmacy claims.
    """
    study = Study(spark, data_dir)
    drug_codes = study.folder.read("code_sets").filter(col("code_kind") == "drug_code")
    return definitions.drug_spellings(
        study.medical, study.pharmacy, drug_codes.select("set_name", "code")
    )


DRUG_CODE_SPELLINGS_SQL = """
WITH billed AS (
    SELECT 'national_drug_code' AS column_name, national_drug_code AS spelling, true AS medical
    FROM mx_claims
    UNION ALL SELECT 'vendor_national_drug_code', vendor_national_drug_code, true FROM mx_claims
    UNION ALL SELECT 'national_drug_code', national_drug_code, false FROM rx_claims
    UNION ALL SELECT 'ndc_nationaldrugcode', ndc_nationaldrugcode, false FROM rx_claims
),
bare AS (SELECT *, regexp_replace(spelling, '[^0-9]', '', 'g') AS digits FROM billed),
readings AS (
    SELECT *, unnest(list_distinct([digits] || [
        digits[:zero - 1] || digits[zero + 1:] FOR zero IN [1, 6, 10]
        IF length(digits) = 11 AND digits[zero] = '0'
    ])) AS code
    FROM bare
)
SELECT set_name, code, column_name, spelling, count(*) FILTER (medical) AS num_of_mx_lines,
       count(*) FILTER (NOT medical) AS num_of_rx_lines
FROM readings JOIN code_sets USING (code) WHERE code_kind = 'drug_code' GROUP BY ALL
"""


def code_set_coverage(spark: SparkSession, data_dir: Claims) -> DataFrame:
    """Count the claim lines and patients that match each diagnosis code in ``code_sets``.

    A code with no match in any of the five diagnosis columns may be a typo in the list. A higher
    ``num_of_loose_lines`` means exact matching misses lines because of dots, case or padding.
    """
    study = Study(spark, data_dir)
    diagnosis_codes = study.folder.read("code_sets").filter(
        col("code_kind") == "diagnosis"
    )
    return definitions.code_coverage(
        study.medical, diagnosis_codes.select("set_name", "code")
    )


CODE_SET_COVERAGE_SQL = f"""
WITH mentions AS MATERIALIZED (
    SELECT *, {NORMALIZED_CODE_SQL} AS cleaned FROM (
        SELECT line, patient_id, unnest({DIAGNOSIS_ARRAY_SQL}) AS code
        FROM (SELECT *, row_number() OVER () AS line FROM mx_claims)
    )
),
members AS (SELECT *, {NORMALIZED_CODE_SQL} AS cleaned FROM code_sets WHERE code_kind = 'diagnosis')
SELECT set_name, code,
       (SELECT count(DISTINCT line) FROM mentions WHERE code = m.code) AS num_of_lines,
       (SELECT count(DISTINCT patient_id) FROM mentions WHERE code = m.code) AS num_of_patients,
       (SELECT count(DISTINCT line) FROM mentions WHERE cleaned = m.cleaned) AS num_of_loose_lines
FROM members m
"""


def any_position_cohort(
    spark: SparkSession, data_dir: Claims, *, codes: StudyCodes = THYROID
) -> DataFrame:
    """List patients with a cohort code in any diagnosis position, after normalizing codes.

    This is the most inclusive cohort: all five diagnosis columns and the diagnosis array are
    searched. ``in_strict_cohort`` is false for patients that the study's cohort definition misses.
    """
    return definitions.loose_cohort(Study(spark, data_dir).medical, codes.primary)


ANY_POSITION_COHORT_SQL = f"""{STUDY_CTES_SQL}
SELECT patient_id, min(service_from_date) AS first_date, count(*) AS num_of_lines,
       patient_id IN (SELECT patient_id FROM patients) AS in_strict_cohort
FROM mx_claims
WHERE patient_id IS NOT NULL AND list_has_any(
    [{NORMALIZED_CODE_SQL} FOR code IN list_concat({DIAGNOSIS_ARRAY_SQL}, diagnosis_array)],
    ['C73', '193', 'C750', 'Z85850']
)
GROUP BY patient_id
"""
