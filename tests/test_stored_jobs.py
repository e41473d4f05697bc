"""Tests for the tables that jobs persist in a workspace, and for rerunning jobs against them."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from claimtrail import StudyCodes, Workspace
from claimtrail.operators import cohort, progression
from claimtrail.plans import audits, incidence, reporting, tables, upkeep
from claimtrail.plans.catalogue import get_reference_sql
from tests.samples import (
    CODE_SETS,
    to_date,
    write_parquet_file,
    make_medical_line,
    write_input_tables,
)
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    assert_tables_equal,
    collect_rows,
)


def cut_off(lines, *_):
    """Stub an operator so that the job fails when its output is written."""
    return lines.withColumn("patient_id", raise_error("power cut").cast("string"))


def test_study_run_resumes_after_failure(spark, dirty, workspace, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="power cut"
    ):
        patch.setattr(cohort, "flag_pharmacy", cut_off)
        tables.full_study_run(spark, dirty, workspace=workspace)
    finished_locations = {
        name: table.location() for name, table in workspace.finished_tables().items()
    }
    assert len(finished_locations) == 4

    restarted = Workspace(spark, f"{workspace.database}_restarted", workspace.path)
    sizes_df = tables.full_study_run(spark, dirty, workspace=restarted)
    assert_tables_equal(
        sizes_df, query_duckdb(dirty, get_reference_sql("full_study_run"))
    )
    assert {
        name: restarted.table(name).location() for name in finished_locations
    } == finished_locations
    for name, *_ in collect_rows(sizes_df):
        assert_tables_equal(
            spark.table(f"{restarted.database}.{name}"),
            query_duckdb(dirty, get_reference_sql(name)),
        )


def test_failed_rebuild_leaves_no_stale_tables(
    spark, small, dirty, workspace, monkeypatch
):
    tables.full_study_run(spark, small, workspace=workspace)
    with monkeypatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="power cut"
    ):
        patch.setattr(cohort, "flag_pharmacy", cut_off)
        tables.full_study_run(spark, dirty, workspace=workspace, overwrite=True)
    sizes_df = tables.full_study_run(spark, dirty, workspace=workspace)
    assert_tables_equal(
        sizes_df, query_duckdb(dirty, get_reference_sql("full_study_run"))
    )


def test_table_created_but_never_loaded_is_rebuilt(spark, dirty, workspace):
    workspace.table("progression_table").create(progression.INTERVAL_COLUMNS)
    loaded_df = tables.progression_table(spark, dirty, workspace=workspace)
    assert_tables_equal(
        loaded_df, query_duckdb(dirty, get_reference_sql("progression_table"))
    )
    assert_rows_equal(
        workspace.table("progression_patients").read(),
        collect_rows(loaded_df.select("patient_id")),
    )


def test_registration_is_idempotent_and_copies_no_data(spark, dirty, workspace):
    paths_before = sorted(Path(dirty).rglob("*"))
    tables.register_claims_table(spark, dirty, workspace=workspace)
    rerun_df = tables.register_claims_table(spark, dirty, workspace=workspace)
    assert_tables_equal(
        rerun_df, query_duckdb(dirty, get_reference_sql("register_claims_table"))
    )
    assert sorted(Path(dirty).rglob("*")) == paths_before
    assert not list(Path(workspace.path).rglob("*.parquet"))


@pytest.mark.parametrize(
    "job", [tables.first_diagnosis_table, tables.progression_table]
)
def test_rebuild_requires_overwrite_and_adds_no_duplicates(
    spark, dirty, workspace, job
):
    job(spark, dirty, workspace=workspace)
    with pytest.raises(FileExistsError):
        job(spark, dirty, workspace=workspace)
    rebuilt_df = job(spark, dirty, workspace=workspace, overwrite=True)
    assert_tables_equal(
        rebuilt_df, query_duckdb(dirty, get_reference_sql(job.__name__))
    )


def test_jobs_return_same_results_on_clustered_copy(spark, dirty, workspace):
    tables.cluster_claims_by_patient(spark, dirty, workspace=workspace)
    clustered_dir = workspace.folder("clustered")
    for job in (tables.flagged_medical_table, tables.flagged_pharmacy_table):
        assert_tables_equal(
            job(spark, clustered_dir),
            query_duckdb(dirty, get_reference_sql(job.__name__)),
        )


def test_inventory_lists_non_empty_data_files(spark, tmp_path):
    folder = write_input_tables(tmp_path)
    write_parquet_file(folder, "mx_claims", [make_medical_line("A", 0)])
    write_parquet_file(
        folder, "mx_claims", [make_medical_line("A", 0)] * 3, name="March 100% +1"
    )
    files = list((tmp_path / "mx_claims.parquet").iterdir())
    (tmp_path / "mx_claims.parquet" / "_SUCCESS").touch()
    file_stats = [
        (file.name, file.stat().st_size, pq.read_metadata(file).num_rows)
        for file in files
    ]
    assert_rows_equal(
        tables.build_file_inventory(spark, folder),
        [entry for entry in file_stats if entry[2]],
    )


def test_inventory_row_counts_sum_to_table_count(spark, small):
    total_df = tables.build_file_inventory(spark, small).agg(F.sum("num_of_rows"))
    assert collect_rows(total_df) == collect_rows(
        query_duckdb(small, "SELECT count(*) FROM mx_claims")
    )


@pytest.mark.parametrize(
    ("data", "wanted"), [("dirty", 5), ("dirty", 5000), ("empty", 5)]
)
def test_preview_is_subset_of_index_lines(spark, request, data, wanted):
    folder = request.getfixturevalue(data)
    index_lines = Counter(
        collect_rows(query_duckdb(folder, get_reference_sql("first_diagnosis_table")))
    )
    preview = Counter(
        collect_rows(tables.index_preview_copy(spark, folder, rows=wanted))
    )
    assert preview <= index_lines
    assert preview.total() == min(wanted, index_lines.total())


def test_export_drops_excluded_columns_and_ignores_unknown_names(spark, dirty):
    export_df = tables.flat_export(
        spark, dirty, leave_out=["patient_id", "no_such_column"]
    )
    assert_tables_equal(
        export_df,
        query_duckdb(dirty, get_reference_sql("cohort_table")).drop_columns(
            "patient_id"
        ),
    )


def test_detects_stale_tables_after_late_claims(spark, tmp_path, workspace):
    folder = write_input_tables(
        tmp_path, mx_claims=[make_medical_line("A", "2020-05-01")]
    )
    assert_rows_equal(
        incidence.yearly_new_patients(spark, folder, workspace=workspace), [(2020, 1)]
    )
    tables.flagged_medical_table(spark, folder, workspace=workspace)

    write_parquet_file(
        folder,
        "mx_claims",
        [
            make_medical_line("A", "2019-05-01"),
            make_medical_line("A", 400, second="C787"),
        ],
    )
    with pytest.raises(ValueError, match="disagrees with the claims"):
        incidence.yearly_new_patients(spark, folder, workspace=workspace)
    mismatches_df = audits.flag_audit(spark, folder, workspace=workspace).filter(
        "NOT agrees"
    )
    assert_rows_equal(mismatches_df, [("num_secondary", 0, 1, False)])


def test_validation_splits_lines_losslessly_into_valid_and_quarantined(
    spark, dirty, workspace
):
    upkeep.validate_claims(spark, dirty, workspace=workspace)
    quarantined_df = workspace.table("quarantined_lines").read()
    assert quarantined_df.filter("verdict = 'valid'").isEmpty()
    stored_df = (
        workspace.table("valid_lines").read().union(quarantined_df.drop("verdict"))
    )
    assert_tables_equal(stored_df, query_duckdb(dirty, "FROM mx_claims"))


def test_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    lines = pa.table({"patient_id": ["A"], "service_from_date": ["2020-01-01"]})
    pq.write_table(lines, tmp_path / "mx_claims.parquet")
    with pytest.raises(
        ValueError, match="service_from_date is string.*vendorname is missing"
    ):
        upkeep.validate_claims(spark, str(tmp_path))


def test_upsert_handles_repeated_and_overlapping_loads(spark, dirty, workspace):
    for since in ("2021-01-01", "2021-01-01", "2018-06-01"):
        current_df = upkeep.claim_line_upsert(
            spark, dirty, since=since, workspace=workspace
        )
    assert_tables_equal(
        current_df, query_duckdb(dirty, get_reference_sql("claim_line_upsert"))
    )
    null_key_sql = "FROM mx_claims WHERE vendorname || vendor_claim_number || service_number IS NULL"
    assert_tables_equal(
        workspace.table("unkeyed_lines").read(), query_duckdb(dirty, null_key_sql)
    )


def test_upsert_handles_out_of_order_deliveries_from_separate_folders(
    spark, tmp_path, workspace
):
    def write_delivery(name, received_date, charge):
        line = make_medical_line("A", 0, vendor_received_date=to_date(received_date))
        line |= {"total_claim_charge_amount_vendor": charge, "vendorname": "north"}
        keyed_line = line | {"vendor_claim_number": "1", "service_number": "1"}
        return write_input_tables(tmp_path / name, mx_claims=[keyed_line, line, line])

    march_dir = write_delivery("march", "2021-03-01", "3")
    february_dir = write_delivery("february", "2021-02-01", "2")
    for folder in (march_dir, february_dir, march_dir):
        current_df = upkeep.claim_line_upsert(spark, folder, workspace=workspace)
        assert_rows_equal(
            current_df.select("total_claim_charge_amount_vendor"), [("3",)]
        )
    unkeyed_df = (
        workspace.table("unkeyed_lines")
        .read()
        .select("total_claim_charge_amount_vendor")
    )
    assert_rows_equal(unkeyed_df, [("2",), ("2",), ("3",), ("3",)])


def test_incremental_refresh_needs_only_stored_table_and_new_claims(
    spark, tmp_path, workspace
):
    def write_delivery(received_date, lines):
        received_lines = [
            line | {"vendor_received_date": to_date(received_date)} for line in lines
        ]
        return write_input_tables(tmp_path / received_date, mx_claims=received_lines)

    def refresh(folder, compact=False):
        refreshed_df = upkeep.refresh_progression(
            spark, folder, workspace=workspace, compact=compact
        )
        return refreshed_df.select("patient_id", "month_difference", "change_kind")

    initial_lines = [make_medical_line(patient, "2020-03-01") for patient in "ABCD"]
    initial_lines += [
        make_medical_line(patient, "2020-06-01", second="C787") for patient in "AB"
    ]
    refresh(write_delivery("2020-12-31", initial_lines))
    incremental_dir = write_delivery(
        "2021-01-01",
        [
            make_medical_line("B", "2020-01-01"),
            make_medical_line("C", 366, second="C787"),
        ],
    )
    expected = [("A", 3, "unchanged"), ("B", 5, "updated"), ("C", 10, "inserted")]
    for compact in (False, False, True):
        assert_rows_equal(refresh(incremental_dir, compact=compact), expected)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_merge_is_append_only_regardless_of_received_date(
    spark, tmp_path, workspace, order
):
    lines = [
        make_medical_line("A", "2020-09-01", second="C787"),
        make_medical_line(
            "A", "2020-01-01", vendor_received_date=to_date("2020-02-01")
        ),
        make_medical_line(
            "A", "2020-05-01", vendor_received_date=to_date("2021-03-01")
        ),
    ]
    files = set()
    for index in order:
        key = {
            "vendorname": "north",
            "vendor_claim_number": "1",
            "service_number": str(index),
        }
        folder = write_input_tables(
            tmp_path / str(index), mx_claims=[lines[index] | key]
        )
        current_df = upkeep.claim_line_upsert(spark, folder, workspace=workspace)
        refreshed_df = upkeep.refresh_progression(spark, folder, workspace=workspace)
        previous_files = files
        files = {*current_df.inputFiles(), *refreshed_df.inputFiles()}
        assert previous_files < files
    assert_rows_equal(
        refreshed_df,
        [("A", to_date("2020-01-01"), to_date("2020-09-01"), 8, "unchanged")],
    )
    assert {folder.name[:10] for folder in Path(workspace.path).glob("*/v*")} == {
        "v000000001"
    }
    assert_rows_equal(current_df.select("service_number"), [("0",), ("1",), ("2",)])

    compacted_df = upkeep.claim_line_upsert(
        spark, folder, workspace=workspace, compact=True
    )
    assert_rows_equal(compacted_df, collect_rows(current_df))
    assert workspace.table("line_versions").scan().count() == 3


def test_report_reuses_stored_tables_without_source_claims(
    spark, dirty, workspace, tmp_path
):
    table_names = {
        table: workspace.table_name(table) for table in ("mx_claims", "rx_claims")
    }
    for table, name in table_names.items():
        spark.catalog.createTable(name, f"{dirty}/{table}.parquet")
    code_sets_dir = str(tmp_path / "lists")
    write_parquet_file(code_sets_dir, "code_sets", CODE_SETS)
    reporting.study_report(
        spark,
        code_sets_dir,
        workspace=workspace,
        storage_format="orc",
        medical_table=table_names["mx_claims"],
        pharmacy_table=table_names["rx_claims"],
    )
    assert {file.suffix for file in Path(workspace.path).rglob("part-*")} == {".orc"}

    restarted = Workspace(spark, f"{workspace.database}_restarted", workspace.path)
    report_df = reporting.study_report(spark, code_sets_dir, workspace=restarted)
    assert_tables_equal(
        report_df, query_duckdb(dirty, get_reference_sql("study_report"))
    )
    for job, codes in [
        (reporting.study_report, StudyCodes(metastatic=["C787"])),
        (tables.full_study_run, StudyCodes(primary=["E119"])),
        (tables.flat_export, StudyCodes(primary=["E119"])),
    ]:
        with pytest.raises(ValueError, match="other code lists"):
            job(spark, dirty, codes=codes, workspace=restarted)


def test_resumed_withdrawal_matches_build_without_vendor(
    spark, dirty, workspace, monkeypatch
):
    tables.full_study_run(spark, dirty, workspace=workspace)
    with monkeypatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="power cut"
    ):
        patch.setattr(cohort, "flag_pharmacy", cut_off)
        reporting.feed_withdrawal(spark, dirty, workspace=workspace)
    for _ in range(2):
        affected_df = reporting.feed_withdrawal(spark, dirty, workspace=workspace)
        assert_tables_equal(
            affected_df, query_duckdb(dirty, get_reference_sql("feed_withdrawal"))
        )
    other_vendors_sql = "(FROM mx_claims WHERE vendorname IS DISTINCT FROM 'feed_dune')"
    for name, *_ in collect_rows(
        query_duckdb(dirty, get_reference_sql("full_study_run"))
    ):
        expected = query_duckdb(
            dirty, get_reference_sql(name).replace("mx_claims", other_vendors_sql)
        )
        assert_tables_equal(spark.table(f"{workspace.database}.{name}"), expected)
