"""Test each job against hand-calculated results for a synthetic study of five patients.

Days are offsets from 2020-01-01. A is diagnosed on day 0 and progresses on day 220, seven full
months later. B is metastatic at diagnosis on day 10. C is diagnosed on day 400, after an earlier
unrelated visit, and is last seen 300 days later. D has only a code from the early code list, so
has an index claim line but is not in the cohort. E has only a malformed code.
"""

from decimal import Decimal

import pytest

from claimtrail.plans.catalogue import JOBS
from tests.samples import (
    to_date,
    make_pharmacy_line,
    make_medical_line,
    write_input_tables,
)
from tests.support import assert_rows_equal


def make_billing_fields(
    claim_number: str, charge_amount: str | None, payer_id: str
) -> dict:
    return {
        "vendorname": "north",
        "vendor_claim_number": claim_number,
        "service_number": "1",
        "total_claim_charge_amount_vendor": charge_amount,
        "vendor_payer_id": payer_id,
        "vendor_payer_state": "OR",
    }


MEDICAL_LINES = [
    *[make_medical_line("A", 0, procedure_code="SCAN")] * 2,
    make_medical_line("A", 0, "193", "I10"),
    make_medical_line(
        "A", 220, second="C787", **make_billing_fields("1", "$1,000.50", "P2")
    ),
    make_medical_line("A", 260, second="C770", ndc_proprietaryname="BETA"),
    make_medical_line(
        "B",
        10,
        second="C770",
        procedure_code="SCAN",
        **make_billing_fields("2", "20", "P1")
    ),
    make_medical_line(
        "B",
        10,
        second="C770",
        procedure_code="SCAN",
        **make_billing_fields("2", None, "P1")
    ),
    make_medical_line("C", 100, "E119"),
    make_medical_line("C", 400, "C750"),
    make_medical_line("C", 700, "E119", ndc_proprietaryname="ALPHA"),
    make_medical_line("D", 5, "C75"),
    make_medical_line("E", 5, "c73 "),
    make_medical_line(None, 5),
]
PHARMACY_LINES = [
    *(make_pharmacy_line("A", fill_day) for fill_day in (230, 250)),
    make_pharmacy_line("A", 400, "BETA", diagnosis_code="C787"),
    make_pharmacy_line("B", 0, "BETA", 18),
    make_pharmacy_line("B", 100, "BETA", 18, diagnosis_code="C73"),
    make_pharmacy_line("C", 800, "OTHER"),
]
ROSTER = [
    {"patient_id": patient_id, "roster_source": source}
    for patient_id, source in [
        ("A", "study"),
        ("C", "study"),
        (" b", "manual"),
        (None, "manual"),
    ]
]

EXPECTED = {
    "cohort_size": [(3,)],
    "yearly_patients": [(2020, 3)],
    "yearly_new_patients_by_code": [
        (2020, "193", 1),
        (2020, "C73", 2),
        (2020, "C75", 1),
        (2021, "C750", 1),
    ],
    "index_procedures": [("SCAN", 2), (None, 3)],
    "index_procedures_by_year": [(2020, "SCAN", 2), (2020, None, 2), (2021, None, 1)],
    "index_claims_per_patient": [("A", 3), ("B", 2), ("C", 1), ("D", 1)],
    "washout_incidence": [(2020, 2, 0), (2021, 1, 1)],
    "progression_intervals": [
        ("A", to_date(0), to_date(220), 7),
        ("B", to_date(10), to_date(10), 0),
    ],
    "metastasis_free_survival": [(220, 2, 1, 0.5)],
    "flag_counts_mx": [(3, 2, 1)],
    "flag_counts_rx": [(3, 1)],
    "flag_audit": [
        ("num_first", 3, 3, True),
        ("num_secondary", 2, 2, True),
        ("num_both", 1, 1, True),
    ],
    "roster_gap": [(3, 1)],
    "surely_off_roster": [("study", 1, 1), ("manual", 2, 0)],
    "roster_reconciliation": [
        ("A", "confirmed"),
        ("B", "listed_misspelt"),
        (" b", "misspelt"),
        ("C", "not_metastatic"),
    ],
    "funnel_sensitivity": [
        ("as_written", 3, 2, 1, 1),
        ("possible_dates", 3, 2, 1, 1),
        ("any_further_code", 3, 2, 1, 1),
        ("cleaned_codes", 4, 2, 1, 1),
        ("all_repairs", 4, 2, 1, 1),
    ],
    "confirmed_funnel": [(1, 1, 1, 1)],
    "co_diagnoses": [(None, 2), ("I10", 1), ("C787", 1), ("C770", 2)],
    "metastatic_code_profile": [("C787", 1), ("C770", 2)],
    "metastatic_site_pairs": [("C770", "C787", 1, 0, 1)],
    "cohort_definition_overlap": [
        (True, True, 2, 0),
        (True, False, 1, 0),
        (False, True, 1, 0),
    ],
    "metastatic_definition_overlap": [(True, True, True, 2), (False, False, False, 1)],
    "any_position_cohort": [
        ("A", to_date(0), 5, True),
        ("B", to_date(10), 2, True),
        ("C", to_date(400), 1, True),
        ("E", to_date(5), 1, False),
    ],
    "patient_summary": [
        ("A", to_date(0), to_date(220), to_date(260), 3, to_date(230), 2),
        ("B", to_date(10), to_date(10), to_date(10), 1, to_date(0), 1),
        ("C", to_date(400), None, to_date(700), 3, None, 0),
    ],
    "later_metastatic_lines": [
        ("A", to_date(0), 2, to_date(220)),
        ("A", to_date(220), 2, to_date(220)),
        ("A", to_date(260), 1, to_date(260)),
        ("B", to_date(10), 2, to_date(10)),
        ("C", to_date(400), 0, None),
    ],
    "care_episodes": [
        ("A", 1, to_date(0), 1, False),
        ("A", 2, to_date(220), 2, True),
        ("B", 1, to_date(10), 1, True),
        ("C", 1, to_date(400), 1, False),
    ],
    "fill_diagnosis_backfill": [
        ("A", to_date(230), "ALPHA", to_date(220), "C73"),
        ("A", to_date(250), "ALPHA", to_date(220), "C73"),
        ("B", to_date(0), "BETA", None, None),
        ("C", to_date(800), "OTHER", to_date(700), "E119"),
    ],
    "charges_around_metastasis": [(0, 2, 2, Decimal("1020.50"))],
    "top_payers_by_state": [("OR", 1, "P1", 1), ("OR", 2, "P2", 1)],
    "treated_metastatic": [(2, 2, 2)],
    "therapy_channels": [("ALPHA", 1, 1, 0), ("BETA", 1, 0, 1)],
    "time_to_therapy": [
        ("A", to_date(220), to_date(230), "ALPHA", 10, False),
        ("B", to_date(10), to_date(100), "BETA", 90, True),
    ],
    "therapy_share": [
        (to_date("2020-01-01"), "BETA", 1, 1, 1),
        (to_date("2020-04-01"), "BETA", 1, 0, 1),
        (to_date("2020-07-01"), "ALPHA", 1, 1, 1),
        (to_date("2021-01-01"), "BETA", 1, 1, 1),
    ],
    "therapy_switches": [(2, "ALPHA", "BETA", 1, 170)],
    "therapy_pathways": [("ALPHA>BETA", 2, 1), ("BETA", 1, 1)],
    "therapy_episodes": [
        ("A", "ALPHA", to_date(230), to_date(279), 2),
        ("A", "BETA", to_date(400), to_date(429), 1),
        ("B", "BETA", to_date(0), to_date(17), 1),
        ("B", "BETA", to_date(100), to_date(117), 1),
    ],
    "therapy_adherence": [
        ("A", "ALPHA", to_date(230), 60, 1 / 3),
        ("A", "BETA", to_date(400), 30, 1 / 6),
        ("B", "BETA", to_date(0), 36, 1 / 5),
    ],
    "resubmission_changes": [("north", 2, 1, 0, 0, 0, 0, 1)],
}


@pytest.fixture(scope="module")
def study(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    return write_input_tables(
        input_dir,
        mx_claims=MEDICAL_LINES,
        rx_claims=PHARMACY_LINES,
        prior_roster=ROSTER,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, study, name):
    assert_rows_equal(JOBS[name](spark, study), EXPECTED[name])


def test_coverage_counts_malformed_code_as_loose_match_only(spark, study):
    result_df = (
        JOBS["code_set_coverage"](spark, study)
        .filter("set_name = 'PRIMARY'")
        .drop("set_name")
    )
    expected = [
        ("C73", 7, 2, 8),
        ("193", 1, 1, 1),
        ("C750", 1, 1, 1),
        ("Z85850", 0, 0, 0),
    ]
    assert_rows_equal(result_df, expected)


def test_completeness_counts_nulls_per_vendor(spark, study):
    result_df = JOBS["column_completeness"](spark, study).filter(
        "column_name LIKE 'total%'"
    )
    assert_rows_equal(
        result_df.drop("column_name"), [("north", 3, 1, 0), (None, 10, 10, 0)]
    )


def test_metastasis_rates_split_days_at_risk_by_year(spark, study):
    """A is at risk for 220 days in 2020 and C for 300 days in 2021; B is never at risk."""
    row_2020, row_2021 = map(
        tuple, JOBS["metastasis_rates"](spark, study).orderBy("year").collect()
    )
    assert row_2020 == pytest.approx(
        (2020, 1, 0.60233, 1, 166.02, 23.386, 1178.6), rel=1e-4
    )
    assert row_2021 == (2021, 1, pytest.approx(0.82136, rel=1e-4), 0, 0, None, None)


def test_baseline_compares_patients_with_and_without_progression(spark, study):
    """A is compared with C; B is excluded for being metastatic at diagnosis."""
    result_df = JOBS["baseline_characteristics"](spark, study)
    expected = [
        ("index_year", "2020", 1, 0),
        ("index_year", "2021", 0, 1),
        ("coverage", "UNKNOWN", 1, 1),
        ("main_code", "193", 1, 0),
        ("main_code", "C750", 0, 1),
        ("second_code", "true", 1, 0),
        ("second_code", "false", 0, 1),
        ("surgery", "false", 1, 1),
    ]
    assert_rows_equal(
        result_df.select("characteristic", "value", "num_metastatic", "num_other"),
        expected,
    )


def test_patient_ids_sharing_a_claim_resolve_to_one_person(spark, tmp_path):
    """Without linking the IDs, the second would appear to be metastatic at diagnosis."""
    resubmitted_lines = [
        make_medical_line(patient_id, 90, "E119", **make_billing_fields("1", "5", "P1"))
        for patient_id in ("old", "new")
    ]
    medical_lines = [
        make_medical_line("old", 0),
        *resubmitted_lines,
        make_medical_line("new", 300, second="C787"),
    ]
    input_dir = write_input_tables(tmp_path, mx_claims=medical_lines)
    assert_rows_equal(JOBS["person_funnel"](spark, input_dir), [(1, 1, 1, 1)])
