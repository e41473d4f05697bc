"""Test jobs on small synthetic inputs against hand-calculated results."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from claimtrail.codes import TRACED_DRUG_CODES
from claimtrail.operators import signals
from claimtrail.plans import (
    audits,
    diagnoses,
    lookups,
    patients,
    treatment,
    upkeep,
    vendors,
)
from claimtrail.plans.catalogue import JOBS
from tests.samples import (
    to_date,
    make_pharmacy_line,
    make_medical_line,
    write_input_tables,
)
from tests.support import assert_rows_equal, collect_rows


def month_start(month_offset: int) -> str:
    """Return the first day of the month at the given offset from January 2020."""
    return f"{2020 + month_offset // 12}-{month_offset % 12 + 1:02}-01"


def make_vendor_line(vendor: str, service_month: int, received_month: int) -> dict:
    return make_medical_line(
        "A",
        month_start(service_month),
        vendorname=vendor,
        vendor_received_date=to_date(month_start(received_month)),
    )


def test_stopped_feed_and_long_outage_alert_for_every_missing_month(spark, tmp_path):
    lines = [make_vendor_line("dead", 0, month) for month in range(12)]
    lines += [
        make_vendor_line("paused", 0, month) for month in [*range(8), *range(18, 30)]
    ]
    data_dir = write_input_tables(
        tmp_path, mx_claims=lines * 40 + [make_vendor_line("paused", 0, 25)] * 100
    )
    alerts_df = vendors.check_delivery_volumes(spark, data_dir).dropna(subset="alert")
    missing_months = [
        *(("dead", n) for n in range(12, 30)),
        *(("paused", n) for n in range(8, 18)),
    ]
    expected = [
        (vendor, to_date(month_start(n)), 0, 40, "missing")
        for vendor, n in missing_months
    ]
    assert_rows_equal(
        alerts_df, [*expected, ("paused", to_date(month_start(25)), 140, 40, "surge")]
    )
    assert (
        vendors.check_delivery_volumes(spark, data_dir, as_of="2020-10-15").count()
        == 20
    )


def test_nowcast_accounts_for_very_late_lines_and_includes_all_vendors(spark, tmp_path):
    """Lines for north's historical month arrive with lags of 0 (50%), 1 (25%) and 20 (25%) months."""
    historical_lines = [
        make_vendor_line("north", 0, received_month) for received_month in (0, 0, 1, 20)
    ]
    recent_lines = [
        *[make_vendor_line("north", 22, 22)] * 2,
        make_vendor_line("north", 22, 23),
        *[make_vendor_line("north", 23, 23)] * 5,
    ]
    future_arrivals = [
        make_vendor_line("north", 23, 45),
        make_vendor_line("newcomer", 22, 38),
    ]
    data_dir = write_input_tables(
        tmp_path, mx_claims=historical_lines + recent_lines + future_arrivals
    )
    nowcast_df = vendors.nowcast_late_claims(
        spark, data_dir, as_of="2021-12-31", months=2
    )
    rounded_columns = {
        name: F.round(name, 6) for name in ("completeness", "expected_lines")
    }
    assert_rows_equal(
        nowcast_df.withColumns(rounded_columns),
        [
            ("north", to_date(month_start(22)), 3, 0.75, 4, 3),
            ("north", to_date(month_start(23)), 5, 0.5, 10, 6),
            ("newcomer", to_date(month_start(22)), 0, None, None, 1),
            ("newcomer", to_date(month_start(23)), 0, None, None, 0),
        ],
    )


def test_reports_drug_code_spelling_found_only_in_vendor_column(spark, tmp_path):
    code = TRACED_DRUG_CODES[0]
    line = make_medical_line(
        "A", 0, national_drug_code=code, vendor_national_drug_code="50419-0390-01"
    )
    actual_df = diagnoses.drug_code_spellings(
        spark, write_input_tables(tmp_path, mx_claims=[line] * 2)
    )
    assert_rows_equal(
        actual_df.drop("set_name"),
        [
            (code, "national_drug_code", code, 2, 0),
            (code, "vendor_national_drug_code", "50419-0390-01", 2, 0),
        ],
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("therapy_persistence", [("ALPHA", 1, 0, None, 1, None, None)]),
        ("observation_periods", [("A", 1, to_date(0), to_date(100), 6)]),
        ("confirmed_funnel", [(1, 0, 0, 0)]),
        (
            "therapy_outcome_comparison",
            [("ALPHA", None, 1, 0, None, None, 730, *[None] * 6)],
        ),
    ],
)
def test_ignores_implausible_dates(spark, tmp_path, name, expected):
    sentinel_dates = ("1900-01-01", "2099-12-31")
    medical_lines = [
        make_medical_line("A", 40),
        *(
            make_medical_line("A", service_date, second="C787")
            for service_date in (0, *sentinel_dates)
        ),
    ]
    pharmacy_lines = [
        make_pharmacy_line("A", service_date)
        for service_date in (10, 40, 70, 100, *sentinel_dates)
    ]
    pharmacy_lines += [
        make_pharmacy_line("A", "2099-12-31", "BETA"),
        make_pharmacy_line("A", 400, "BETA", vendor_received_date=to_date(9)),
    ]
    data_dir = write_input_tables(
        tmp_path, mx_claims=medical_lines, rx_claims=pharmacy_lines
    )
    assert_rows_equal(JOBS[name](spark, data_dir), expected)


def test_claim_header_uses_latest_submission(spark, tmp_path, workspace):
    def make_claim_line(
        claim_number, service_number, received_day, charge, patient="A"
    ):
        key_columns = {
            "vendorname": "north",
            "vendor_claim_number": claim_number,
            "service_number": str(service_number),
        }
        submission_columns = {
            "vendor_received_date": to_date(received_day),
            "total_claim_charge_amount_vendor": charge,
        }
        return make_medical_line(
            patient, service_number, **key_columns, **submission_columns
        )

    lines = [
        make_claim_line("1", 1, None, "5"),
        make_claim_line("1", 1, 9, "$1,200"),
        make_claim_line("1", 2, 9, " 1200.00"),
        make_claim_line("2", 1, 9, "(3.5)"),
        make_claim_line("2", 1, 9, "-4"),
        make_claim_line("3", 1, None, "-(4)", patient=None),
        make_claim_line(None, 1, 9, "7"),
    ]
    data_dir = write_input_tables(tmp_path, mx_claims=lines)
    assert_rows_equal(
        upkeep.claim_header_table(spark, data_dir, workspace=workspace).drop(
            "vendorname"
        ),
        [
            ("1", 2, to_date(9), "A", to_date(1), to_date(2), 2, Decimal(1200), False),
            ("2", 1, to_date(9), "A", to_date(1), to_date(1), 1, Decimal("-3.5"), True),
            ("3", 1, None, None, to_date(1), to_date(1), 1, None, False),
        ],
    )
    assert workspace.table("unclaimed_lines").read().count() == 1


def test_month_panel_handles_empty_months_and_overlapping_supplies(spark, tmp_path):
    medical_lines = [
        make_medical_line("A", "2020-01-05", "E119"),
        *[make_medical_line("A", "2020-01-20")] * 2,
    ]
    medical_lines += [
        make_medical_line("A", "2020-04-30", second="C787"),
        make_medical_line("B", 0, "E119"),
    ]
    pharmacy_lines = [
        make_pharmacy_line("A", "2019-12-30", supply=5),
        make_pharmacy_line("A", "2020-01-25", "OTHER"),
    ]
    pharmacy_lines += [
        make_pharmacy_line("A", "2020-01-31", supply=32),
        make_pharmacy_line("A", "2020-02-03", "BETA", 3),
    ]
    data_dir = write_input_tables(
        tmp_path, mx_claims=medical_lines, rx_claims=pharmacy_lines
    )
    monthly_metrics = [
        (False, 2, 2, 4),
        (False, 0, 1, 29),
        (False, 0, 0, 2),
        (True, 1, 0, 0),
    ]
    expected = [
        ("A", to_date(month_start(n)), n, *values)
        for n, values in enumerate(monthly_metrics)
    ]
    assert_rows_equal(patients.patient_month_panel(spark, data_dir), expected)


def test_patient_lookups_filter_by_given_ids(spark, tmp_path):
    medical_lines = [
        make_medical_line("A", 5),
        make_medical_line("A", 5, None),
        make_medical_line("A", 9),
        make_medical_line("a", 1),
        make_medical_line(None, 1),
    ]
    data_dir = write_input_tables(
        tmp_path,
        mx_claims=medical_lines,
        rx_claims=[make_pharmacy_line("A", None), make_pharmacy_line("B", 1)],
    )
    patient_ids = ["A", "A", None, "unknown"]
    chart_df = lookups.patient_chart(spark, data_dir, ids=patient_ids)
    assert_rows_equal(
        chart_df.select("source", "service_date", "diagnosis_code_1", "is_index_line"),
        [
            ("medical", to_date(5), "C73", True),
            ("medical", to_date(5), None, False),
            ("medical", to_date(9), "C73", False),
            ("pharmacy", None, None, False),
        ],
    )
    assert_rows_equal(
        lookups.patient_diagnoses(spark, data_dir, ids="A"),
        [("A", "C73", *[None] * 5)] * 2,
    )
    missing_procedure_df = lookups.patient_missing_procedure(
        spark, data_dir, ids=patient_ids
    )
    assert_rows_equal(
        missing_procedure_df.select("patient_id", "service_from_date"),
        [("A", to_date(5))],
    )


def test_pharmacy_flag_audit_counts_and_saves_misflagged_rows(spark, empty, workspace):
    stored_rows = [
        ("A", to_date(0), "C787", 1, 1),
        ("A", to_date(5), None, 1, 0),
        ("B", to_date(3), "C787", 0, 7),
        ("B", None, "c787", None, 0),
        (None, to_date(0), "I10", 0, 1),
    ]
    schema = "patient_id string, date_of_service date, diagnosis_code string"
    pharmacy_df = spark.createDataFrame(
        stored_rows, f"{schema}, first_diagnosis int, secondary_diagnosis int"
    )
    table = workspace.table("theirs").save(pharmacy_df)
    assert_rows_equal(
        audits.pharmacy_flag_audit(spark, empty, table=table.name, workspace=workspace),
        [
            ("first_diagnosis", 1, 2, 1, 1, 1, 2),
            ("secondary_diagnosis", 1, 2, 1, 0, 1, 1),
        ],
    )
    expected_flags = [(0, 0), (1, 1), (0, 0), (0, 0)]
    misflagged_df = workspace.table("misflagged_fills").read()
    assert_rows_equal(
        misflagged_df,
        [row + flags for row, flags in zip(stored_rows[1:], expected_flags)],
    )
    assert_rows_equal(table.read(), stored_rows)


def test_signals_count_only_first_diagnoses_near_first_fill(spark, tmp_path):
    onset_days_by_code = {"RASH": [1, 2, 3, 180, 181], "PAIN": [-180, -5, 0, 7, -181]}
    medical_lines = [
        make_medical_line(str(patient), onset_day + repeat_offset, code)
        for code, onset_days in onset_days_by_code.items()
        for patient, onset_day in enumerate(onset_days)
        for repeat_offset in (0, 190)
    ]
    pharmacy_lines = [
        make_pharmacy_line(str(patient), fill_day)
        for patient in range(5)
        for fill_day in (0, 100)
    ]
    data_dir = write_input_tables(
        tmp_path, mx_claims=medical_lines, rx_claims=pharmacy_lines
    )
    pain_row, rash_row = sorted(
        collect_rows(treatment.therapy_diagnosis_signals(spark, data_dir))
    )
    assert pain_row == ("ALPHA", "PAIN", 2, 1, 1, 1)
    assert rash_row == (
        "ALPHA",
        "RASH",
        0,
        4,
        pytest.approx(1 / 8),
        pytest.approx(1 / 4),
    )


@pytest.mark.parametrize(
    ("fewer", "more"), [(0, 1), (5, 5), (3, 30), (1900, 2101), (10, 900)]
)
def test_sign_test_matches_exact_binomial_p_value(spark, fewer, more):
    tail_outcomes = sum(math.comb(fewer + more, count) for count in range(fewer + 1))
    expected = max(min(2 * tail_outcomes / 2 ** (fewer + more), 1), 1e-12)
    (p_value,) = spark.range(1).select(signals.sign_test(lit(more), lit(fewer))).first()
    assert p_value == pytest.approx(expected, rel=1e-10, abs=0)
