"""Tests for the study rules, using synthetic patients with hand-calculated expected results."""

import pytest

from claimtrail import StudyCodes
from claimtrail.operators.cohort import index_lines
from claimtrail.plans import (
    audits,
    funnel,
    lookups,
    patients,
    tables,
    treatment,
    vendors,
)
from tests.samples import (
    to_date,
    make_pharmacy_line,
    make_medical_line,
    write_input_tables,
)
from tests.support import assert_rows_equal, collect_rows

MEDICAL_LINES = [
    # Two lines on the index date; metastatic exactly seven months later.
    make_medical_line("seven", "2019-01-15"),
    make_medical_line("seven", "2019-01-15", main="193"),
    make_medical_line("seven", "2019-08-15", second="C787"),
    # One day short of seven months, but well over 180 days.
    make_medical_line("short", "2019-01-15", second="I10"),
    make_medical_line("short", "2019-08-14", second="C770"),
    # Month-end to the end of a shorter month does not count as a complete month.
    make_medical_line("month_end", "2020-07-31", main="Z85850", second="I10"),
    make_medical_line("month_end", "2021-02-28", second="C7B00"),
    # Metastatic on the index date, which is also the cutoff date.
    make_medical_line("at_index", "2018-07-01", second="I10"),
    make_medical_line("at_index", "2018-07-01", main="C750", second="C7951"),
    # Metastatic on the day before the treatment window starts.
    make_medical_line("early", "2016-03-01", main="193", second="I10"),
    make_medical_line("early", "2016-12-31", main="193", second="197"),
    make_medical_line("undated", None, second="C787"),
    make_medical_line("stable", "2020-01-01", second="1970"),
    make_medical_line("old_list", "2017-02-02", main="C75"),
    make_medical_line("outside", "2020-01-01", main="E119", second="C787"),
    make_medical_line(None, "2019-09-09", second="C787"),
]
PHARMACY_LINES = [
    make_pharmacy_line("seven", "2019-09-01", diagnosis_code="C787"),
    make_pharmacy_line("seven", "2019-10-01", diagnosis_code="C73"),
    make_pharmacy_line("short", "2019-09-01", "alpha"),
    make_pharmacy_line("month_end", "2015-01-01"),
    make_pharmacy_line("early", "2017-01-10"),
    make_pharmacy_line("stable", None),
    make_pharmacy_line(None, "2020-02-01"),
]


@pytest.fixture(scope="module")
def study(tmp_path_factory):
    roster = [
        {"patient_id": "seven", "roster_source": "registry"},
        {"patient_id": " AT_INDEX", "roster_source": "manual"},
        {"patient_id": None, "roster_source": "manual"},
    ]
    folder = tmp_path_factory.mktemp("study")
    return write_input_tables(
        folder, mx_claims=MEDICAL_LINES, rx_claims=PHARMACY_LINES, prior_roster=roster
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (funnel.progressed_after_months, [(2,)]),
        (funnel.progressed_after_days, [("short",), ("month_end",), ("early",)]),
        (funnel.metastatic_by_index_cutoff, [("at_index",), ("early",), ("undated",)]),
        (audits.flag_counts_mx, [(6, 6, 1)]),
        (audits.flag_counts_rx, [(4, 1)]),
        (audits.roster_gap, [(2, 1)]),
        (audits.surely_off_roster, [("registry", 5, 5), ("manual", 6, 0)]),
        (treatment.treated_metastatic, [(2, 1, 1)]),
    ],
)
def test_jobs_match_hand_calculated_results(spark, study, job, expected):
    assert_rows_equal(job(spark, study), expected)


@pytest.mark.parametrize(
    ("options", "counts"),
    [
        ({}, [7, 6, 5, 2]),
        ({"months": 5}, [7, 6, 5, 4]),
        ({"codes": StudyCodes(primary=["E119"])}, [1, 1, 0, 0]),
        ({"codes": StudyCodes(metastatic=["197"])}, [7, 1, 1, 1]),
    ],
)
def test_funnel_respects_parameters(spark, study, options, counts):
    assert [
        count
        for *_, count in collect_rows(funnel.patient_funnel(spark, study, **options))
    ] == counts


@pytest.mark.parametrize(
    ("job", "codes"),
    [
        (funnel.patient_funnel, StudyCodes(primary=[])),
        (funnel.patient_funnel, StudyCodes(metastatic=[])),
        (tables.cohort_table, StudyCodes(broad=[])),
        (tables.flagged_medical_table, StudyCodes(metastatic=[])),
    ],
)
def test_rejects_empty_code_list(spark, study, job, codes):
    with pytest.raises(ValueError, match="empty"):
        job(spark, study, codes=codes)


@pytest.mark.parametrize(
    ("job", "option", "value"),
    [
        (funnel.patient_funnel, "months", -1),
        (funnel.progression_threshold_sweep, "max_months", -1),
        (patients.care_episodes, "length_days", 0),
        (treatment.therapy_adherence, "period_days", 0),
    ],
)
def test_rejects_period_below_minimum(spark, study, job, option, value):
    with pytest.raises(ValueError, match=f"{option} must be at least"):
        job(spark, study, **{option: value})


def test_custom_primary_codes_exclude_default_thyroid_codes(spark, study):
    cohort_df = tables.cohort_table(spark, study, codes=StudyCodes(primary=["E119"]))
    assert_rows_equal(cohort_df.select("patient_id"), [("outside",)])


def test_error_names_missing_code_list(spark, tmp_path):
    with pytest.raises(ValueError, match="METASTATIC is empty"):
        funnel.patient_funnel(spark, write_input_tables(tmp_path, code_sets=[]))


def test_index_lines_is_idempotent(spark, dirty):
    index_df = lookups.index_records(spark, dirty)
    assert_rows_equal(index_lines(index_df), collect_rows(index_df))


def test_care_episode_spans_180_days_from_its_start(spark, tmp_path):
    visits = [make_medical_line("A", day) for day in (0, 0, 179, 200, 379, 380)]
    folder = write_input_tables(
        tmp_path, mx_claims=[*visits, make_medical_line("A", 379, second="C787")]
    )
    assert_rows_equal(
        patients.care_episodes(spark, folder).drop("patient_id"),
        [
            (1, to_date(0), 2, False),
            (2, to_date(200), 2, True),
            (3, to_date(380), 1, False),
        ],
    )


def test_new_line_of_therapy_requires_drug_outside_regimen(spark, tmp_path):
    history = [(0, "BETA"), (27, "ALPHA"), (400, "BETA"), (500, "GAMMA"), (500, "BETA")]
    fills = [make_pharmacy_line("A", *entry) for entry in [*history, (528, "ALPHA")]]
    assert_rows_equal(
        treatment.derive_lines_of_therapy(
            spark, write_input_tables(tmp_path, rx_claims=fills)
        ),
        [
            ("A", 1, to_date(0), to_date(400), "ALPHA+BETA"),
            ("A", 2, to_date(500), to_date(500), "BETA+GAMMA"),
            ("A", 3, to_date(528), to_date(528), "ALPHA"),
        ],
    )


def test_leftover_supply_counts_for_adherence_but_not_for_episodes(spark, tmp_path):
    supplies = [(0, 30), (0, 5), (10, 10), (90, 10), (161, 30), (120, 0), (130, None)]
    folder = write_input_tables(
        tmp_path,
        rx_claims=[
            make_pharmacy_line("A", day, supply=days_supply)
            for day, days_supply in supplies
        ],
    )
    assert_rows_equal(
        treatment.therapy_episodes(spark, folder).drop("patient_id", "therapy"),
        [(to_date(0), to_date(99), 3), (to_date(161), to_date(190), 1)],
    )
    covered_days_df = treatment.therapy_adherence(spark, folder).select("covered_days")
    assert_rows_equal(covered_days_df, [(30 + 10 + 10 + 19,)])


def test_anomalous_monthly_volumes_trigger_alerts(spark, tmp_path):
    lines = [
        make_medical_line("A", 0, vendor_received_date=to_date(f"2020-{month:02}-15"))
        for month, count in enumerate([100, 110, 90, 0, 100, 400, 30, 120], start=1)
        for _ in range(count)
    ]
    volumes_df = vendors.check_delivery_volumes(
        spark, write_input_tables(tmp_path, mx_claims=lines)
    )
    alerts_df = volumes_df.where("alert IS NOT NULL").selectExpr(
        "month(received_month)", "alert"
    )
    assert_rows_equal(alerts_df, [(4, "missing"), (6, "surge"), (7, "drop")])


def test_nowcast_has_much_lower_error_than_unadjusted_counts(spark, large):
    nowcast_pdf = (
        vendors.nowcast_late_claims(spark, large, as_of="2020-02-29")
        .toPandas()
        .dropna()
    )
    total_abs_error = (nowcast_pdf.expected_lines - nowcast_pdf.num_arrived).abs().sum()
    assert total_abs_error < (nowcast_pdf.num_arrived - nowcast_pdf.num_known).sum() / 3
