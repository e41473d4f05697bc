"""Test the CLI and ad hoc SQL queries over the study tables."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimtrail import Workspace, register_views
from claimtrail.cli import COMMANDS, build_parser, main
from claimtrail.plans.catalogue import get_reference_sql
from claimtrail.plans.tables import full_study_run
from tests.samples import make_medical_line, write_input_tables
from tests.support import query_duckdb, assert_rows_equal, collect_rows


def test_every_command_has_help_text(capsys):
    parser = build_parser()
    help_text = parser.format_help()
    for name in COMMANDS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert name in help_text
        assert "data_dir" in capsys.readouterr().out


def test_options_and_code_lists_are_passed_to_job(spark, tmp_path):
    lines = [
        make_medical_line("A", 0, main="C50"),
        make_medical_line("A", 70, main="C50", second="X1"),
    ]
    data_dir = write_input_tables(tmp_path / "claims", mx_claims=lines)
    codes_path = tmp_path / "codes.json"
    output_path = str(tmp_path / "funnel")
    codes_path.write_text(json.dumps({"primary": ["C50"], "metastatic": ["X1"]}))
    main(
        [
            "patient_funnel",
            data_dir,
            "--months",
            "1",
            "--codes",
            str(codes_path),
            "--output",
            output_path,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_path).select("num_of_patients"), [(1,)] * 4
    )


def test_csv_preserves_whitespace_quotes_and_empty_strings(spark, tmp_path):
    synthetic_codes = [" C78 ", 'a,"b"', "", None]
    data_dir = write_input_tables(
        tmp_path / "claims",
        mx_claims=[make_medical_line("A", 0, second=c) for c in synthetic_codes],
    )
    main(["co_diagnoses", data_dir, "--csv", "--output", str(tmp_path / "report")])
    actual = query_duckdb(
        data_dir,
        f"FROM read_csv('{tmp_path}/report/*.csv', allow_quoted_nulls = false)",
    )
    assert set(collect_rows(actual)) == {(code, 1) for code in synthetic_codes}


def test_logs_missing_input_column(spark, tmp_path, caplog):
    pq.write_table(
        pa.table({"patient_id": ["A"], "dx1": ["C73"]}), tmp_path / "mx_claims.parquet"
    )
    main(["cohort_size", str(tmp_path)])
    assert "mx_claims: diagnosis_code_1 is missing" in caplog.text


def test_rejects_data_dir_without_input_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="none of the tables"):
        main(["cohort_size", str(tmp_path)])


def test_unknown_code_list_is_usage_error(tmp_path, capsys):
    codes_path = tmp_path / "codes.json"
    codes_path.write_text(json.dumps({"secondary": ["X1"]}))
    with pytest.raises(SystemExit):
        main(["patient_funnel", "claims", "--codes", str(codes_path)])
    assert "secondary" in capsys.readouterr().err


def test_sql_command_reads_table_saved_by_job(dirty, workspace, capsys):
    workspace_args = ["--workspace", workspace.database, workspace.path]
    main(["index_preview_copy", dirty, *workspace_args, "--rows", "3", "--show", "0"])
    query = "SELECT count(*) || ' lines' AS stored FROM first_diagnosis_preview"
    main(["sql", dirty, *workspace_args, "--query", query])
    assert "3 lines" in capsys.readouterr().out


@pytest.fixture(scope="module")
def views(spark, dirty):
    workspace = Workspace.scratch(spark)
    full_study_run(spark, dirty, workspace=workspace)
    return register_views(spark, dirty, workspace)


REFERENCE_QUERIES = {
    "yearly_new_patients": """
        SELECT year(service_from_date), count(DISTINCT patient_id)
        FROM first_diagnosis_table GROUP BY 1""",
    "first_service_flag": """
        SELECT *, if((patient_id, service_from_date) IN (
            SELECT patient_id, service_from_date FROM first_diagnosis_table), 1, 0) AS flag
        FROM mx_claims""",
    "progressed_after_months": "SELECT count_if(month_difference > 6) FROM progression_table",
    "metastatic_by_index_cutoff": """
        WITH known AS (SELECT * FROM flagged_medical_table WHERE patient_id IS NOT NULL),
        recent AS (SELECT * FROM known WHERE service_from_date >= '2018-07-02')
        SELECT patient_id FROM known GROUP BY 1 HAVING max(secondary_diagnosis) = 1
        AND patient_id NOT IN (SELECT patient_id FROM recent WHERE first_diagnosis = 1)""",
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_sql_over_saved_tables_matches_job_reference_sql(spark, dirty, views, job):
    assert_rows_equal(
        spark.sql(REFERENCE_QUERIES[job]),
        collect_rows(query_duckdb(dirty, get_reference_sql(job))),
    )
