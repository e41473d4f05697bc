"""Test that jobs return the same rows from catalog tables or a saved study as from files."""

import pytest

from claimtrail import StudyCodes, Workspace
from claimtrail.cli import main
from claimtrail.plans import tables
from claimtrail.plans.catalogue import JOBS, get_reference_sql
from claimtrail.sources.claims import ClaimsFolder
from claimtrail.sources.schemas import TABLE_SCHEMAS
from claimtrail.sources.tables import register_table
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    assert_tables_equal,
    collect_rows,
)


@pytest.fixture(scope="module")
def saved(spark, dirty):
    workspace = Workspace.scratch(spark)
    tables.cohort_table(spark, dirty, workspace=workspace)
    return workspace


@pytest.fixture(scope="module")
def named(spark, dirty, saved):
    catalog_tables = {
        table: saved.table_name(f"raw_{table}") for table in TABLE_SCHEMAS
    }
    for table, qualified_name in catalog_tables.items():
        register_table(
            spark,
            qualified_name,
            TABLE_SCHEMAS[table],
            ClaimsFolder(spark, dirty).location(table),
        )
    return catalog_tables


@pytest.mark.parametrize(
    "name",
    [
        "patient_funnel",
        "confirmed_funnel",
        "cohort_size",
        "index_procedures",
        "cohort_definition_overlap",
    ],
)
def test_report_runs_from_saved_study_without_raw_claims(
    spark, dirty, empty, saved, name
):
    actual_df = JOBS[name](spark, ClaimsFolder(spark, empty, saved=saved))
    assert_tables_equal(actual_df, query_duckdb(dirty, get_reference_sql(name)))


def test_rejects_saved_study_missing_requested_code(spark, empty, saved):
    claims = ClaimsFolder(spark, empty, saved=saved)
    extended_codes = StudyCodes(primary=["C73", "E119"])
    with pytest.raises(ValueError, match="without the codes .'E119'"):
        JOBS["patient_funnel"](spark, claims, codes=extended_codes)


@pytest.mark.parametrize(
    "name", ["treated_metastatic", "roster_gap", "stream_monthly_patients"]
)
def test_job_runs_from_catalog_tables_with_empty_data_dir(
    spark, dirty, named, tmp_path, name
):
    actual_df = JOBS[name](spark, ClaimsFolder(spark, str(tmp_path), named))
    assert_tables_equal(actual_df, query_duckdb(dirty, get_reference_sql(name)))


def test_rejects_unknown_input_table_name(spark, empty):
    with pytest.raises(ValueError, match="mx_claim"):
        ClaimsFolder(spark, empty, {"mx_claim": "raw.medical"})


def test_cli_combines_saved_study_and_catalog_table_inputs(
    spark, dirty, named, saved, tmp_path
):
    source_args = [
        "--saved",
        saved.database,
        saved.path,
        "--input",
        "code_sets",
        named["code_sets"],
    ]
    main(
        [
            "flag_counts_mx",
            str(tmp_path),
            *source_args,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    expected = collect_rows(query_duckdb(dirty, get_reference_sql("flag_counts_mx")))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "counts")), expected)
