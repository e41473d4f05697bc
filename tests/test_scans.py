"""Check that jobs reuse intermediate results to limit scans of large tables."""

import re
from collections import Counter

import pytest

from claimtrail.operators import progression
from claimtrail.operators.cohort import drop_nulls
from claimtrail.operators.keyset import BROADCAST_SETTING
from claimtrail.plans import reporting, tables
from claimtrail.plans.catalogue import get_reference_sql
from claimtrail.sources import claims
from tests.samples import (
    write_parquet_file,
    make_pharmacy_line,
    make_medical_line,
    write_input_tables,
)
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    assert_tables_equal,
    get_physical_plan,
    collect_rows,
)

OTHER_VENDORS_SQL = "(FROM mx_claims WHERE vendorname IS DISTINCT FROM 'feed_dune')"


@pytest.fixture
def written(spark, monkeypatch):
    """Capture every DataFrame written, whether to a table or as an intermediate result."""
    written_dfs = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def record_write(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(record_write))
    return written_dfs


@pytest.fixture
def odd(tmp_path):
    """Write edge-case claims: every line is duplicated, and some lack an ID, date or vendor."""
    withdrawn_vendor = {"vendorname": "feed_dune"}
    medical = [
        make_medical_line(None, 0, second="C787", **withdrawn_vendor),
        make_medical_line(None, 1, second="C7B", procedure_code="1"),
        make_medical_line("", 0, procedure_code="1"),
        make_medical_line("undated", None, second="C787"),
        make_medical_line("undated and lost", None, **withdrawn_vendor),
        make_medical_line("early list only", -400, "C75", "C787", procedure_code="1"),
        make_medical_line("early list first", 0, "C75", "C787"),
        make_medical_line("early list first", 9),
        make_medical_line("early list left", 0, second="C787", **withdrawn_vendor),
        make_medical_line("early list left", 9, "C75"),
        make_medical_line("redated", -1500, **withdrawn_vendor),
        make_medical_line("redated", -1200, second="C770"),
        make_medical_line("redated", 300, second="C787"),
        make_medical_line("date lost", 0, second="C787", **withdrawn_vendor),
        make_medical_line("date lost", None),
        make_medical_line(
            "tied", 0, second="C787", procedure_code="1", **withdrawn_vendor
        ),
        make_medical_line("tied", 0, "193", procedure_code="2"),
        make_medical_line("long ago", -1200, second="C770"),
    ]
    pharmacy = [
        make_pharmacy_line(patient_id, day, diagnosis_code=code)
        for patient_id in {"stranger", *(line["patient_id"] for line in medical)}
        for day, code in [(None, "C787"), (3, None), (8, "I10")]
        if day is None or patient_id != "undated"
    ]
    return write_input_tables(
        tmp_path / "odd", mx_claims=medical * 2, rx_claims=pharmacy * 2
    )


def count_table_scans(dfs, capsys) -> Counter:
    """Count the scans of each input or stored table in the physical plans of ``dfs``."""
    plans = "".join(get_physical_plan(df, capsys) for df in dfs)
    return Counter(re.findall(r"Location: .*/(\w+)(?:\.parquet|/v\d+)\]", plans))


def assert_vendor_excluded(workspace, folder):
    for name, *_ in collect_rows(
        query_duckdb(folder, get_reference_sql("full_study_run"))
    ):
        expected = query_duckdb(
            folder, get_reference_sql(name).replace("mx_claims", OTHER_VENDORS_SQL)
        )
        assert_tables_equal(workspace.table(name).read(), expected)


def test_withdrawal_aggregates_cohort_once_per_build_and_flags_fills_once(
    spark, odd, written, capsys
):
    reporting.feed_withdrawal(spark, odd)
    scans = count_table_scans(written, capsys)
    # cohort_table: three scans per build (dates and two line-level tables), plus one for the rewrite.
    assert (scans["mx_claims"], scans["rx_claims"], scans["cohort_table"]) == (1, 2, 7)


def test_completed_study_is_not_recomputed(spark, odd, workspace, written):
    tables.full_study_run(spark, odd, workspace=workspace)
    written.clear()
    tables.full_study_run(spark, odd, workspace=workspace)
    assert not written


@pytest.mark.parametrize("joined", [False, True])
def test_withdrawal_matches_rebuild_without_vendor_on_edge_cases(
    spark, odd, workspace, configure, monkeypatch, joined
):
    if joined:
        configure(BROADCAST_SETTING, "0")
        monkeypatch.setattr(claims, "MAX_INLINE_CODES", 1)
    affected = reporting.feed_withdrawal(spark, odd, workspace=workspace)
    assert_tables_equal(
        affected, query_duckdb(odd, get_reference_sql("feed_withdrawal"))
    )
    assert_vendor_excluded(workspace, odd)


def test_withdrawal_can_remove_all_rows(spark, tmp_path, workspace):
    line = make_medical_line("A", 0, second="C787", vendorname="feed_dune")
    folder = write_input_tables(
        tmp_path, mx_claims=[line], rx_claims=[make_pharmacy_line("A", 1)]
    )
    affected = reporting.feed_withdrawal(spark, folder, workspace=workspace)
    assert_tables_equal(
        affected, query_duckdb(folder, get_reference_sql("feed_withdrawal"))
    )
    assert_vendor_excluded(workspace, folder)


def test_withdrawal_includes_late_arriving_fills(spark, odd, workspace):
    tables.full_study_run(spark, odd, workspace=workspace)
    write_parquet_file(odd, "rx_claims", [make_pharmacy_line("tied", 1)])
    reporting.feed_withdrawal(spark, odd, workspace=workspace)
    assert_vendor_excluded(workspace, odd)


def test_reports_share_scans(spark, odd, workspace, written, capsys):
    tables.full_study_run(spark, odd, workspace=workspace)
    written.clear()
    report = reporting.study_report(spark, odd, workspace=workspace)
    assert count_table_scans([*written, report], capsys)["flagged_medical_table"] == 1

    report.collect()
    final_plan = get_physical_plan(report, capsys).partition("== Initial Plan ==")[0]
    assert final_plan.count(".first_diagnosis_table") == 3


def test_report_counts_match_individual_jobs_on_edge_cases(spark, odd):
    assert_tables_equal(
        reporting.study_report(spark, odd),
        query_duckdb(odd, get_reference_sql("study_report")),
    )


def test_flag_counts_match_at_line_and_patient_level(spark):
    flags = [("apart", 1, 0), ("apart", 0, 1), ("both", 1, 1), ("half", None, 1)]
    flags += [("none", 0, 0), ("invalid", 2, None), (None, 1, 1)]
    schema = "patient_id string, first_diagnosis int, secondary_diagnosis int"
    lines = spark.createDataFrame(flags * 2, schema)
    patients = (
        drop_nulls(lines, "patient_id")
        .groupBy("patient_id")
        .agg(*progression.flag_aggregates())
    )
    assert_rows_equal(progression.count_flags(lines), [(2, 3, 1)])
    assert_rows_equal(progression.count_flags(patients, per_patient=True), [(2, 3, 1)])
    assert_rows_equal(progression.count_flags(lines.limit(0)), [(0, 0, 0)])
