"""Check physical plans for column pruning, predicate pushdown and redundant scans or shuffles."""

import re

import pytest

from claimtrail.operators import deliveries
from claimtrail.plans.catalogue import JOBS
from claimtrail.plans.terms import Study
from claimtrail.sources.merged import MergedTable
from tests.support import get_physical_plan


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_funnel_uses_one_pruned_scan_and_one_shuffle(spark, small, capsys):
    plan = get_physical_plan(JOBS["patient_funnel"](spark, small), capsys)
    expected_columns = {
        "patient_id",
        "service_from_date",
        "diagnosis_code_1",
        "diagnosis_code_2",
    }
    assert get_scanned_columns(plan) == expected_columns
    assert plan.count("ReadSchema") == plan.count("hashpartitioning") == 1
    assert "partial_min" in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("cohort_size", "In(diagnosis_code_1"),
        ("drug_by_ndc_mx", "In(national_drug_code"),
        ("drug_by_ndc_rx", "In(ndc_nationaldrugcode"),
        ("drug_by_name", "EqualTo(ndc_druginformation"),
        ("metastatic_code_profile", "StringStartsWith(diagnosis_code_2,C77)"),
        ("treated_metastatic", "GreaterThanOrEqual(service_from_date,2017-01-01)"),
        ("top_payers_by_state", "In(diagnosis_code_2"),
        ("therapy_episodes", "In(ndc_proprietaryname"),
        ("patient_missing_procedure", "IsNull(procedure_code)"),
    ],
)
def test_filter_is_pushed_down(spark, small, capsys, name, pushed):
    plan = get_physical_plan(JOBS[name](spark, small), capsys)
    assert pushed in " ".join(re.findall(r"PushedFilters: (.*)", plan))


@pytest.mark.parametrize(
    "name",
    [
        "progressed_after_days",
        "metastatic_by_index_cutoff",
        "index_procedures",
        "index_claims_per_patient",
        "later_metastatic_lines",
        "metastasis_free_survival",
        "rolling_prevalence",
        "incidence_restatement",
        "funnel_sensitivity",
    ],
)
def test_claims_are_scanned_once_without_self_join(spark, small, capsys, name):
    plan = get_physical_plan(JOBS[name](spark, small), capsys)
    assert plan.count("ReadSchema") == 1
    assert "Join" not in plan


def test_merged_table_deduplicates_without_shuffle(spark, small, workspace, capsys):
    medical = Study(spark, small).medical
    table = workspace.table("lines", bucket_by=deliveries.LINE_KEY)
    merged = (
        MergedTable(table, deliveries.latest_versions).merge(medical).merge(medical)
    )
    assert "Exchange" not in get_physical_plan(merged.read(), capsys)
