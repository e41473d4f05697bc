"""Test that sketches stay within error bounds and panel samples retain full patient histories."""

import math

import pytest

from claimtrail.operators import sketches
from claimtrail.plans import estimates
from claimtrail.plans.terms import STUDY_CTES_SQL
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    assert_tables_equal,
    collect_rows,
)

LINES_PER_PATIENT_SQL = """
SELECT patient_id, count(*) FILTER (medical), count(*) FILTER (NOT medical)
FROM (SELECT patient_id, true AS medical FROM mx_claims
      UNION ALL SELECT patient_id, false FROM rx_claims)
WHERE patient_id IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["large", "dirty", "empty"])
def claims(request):
    return request.getfixturevalue(request.param)


def test_approx_patient_counts_are_within_tolerance(spark, claims):
    exact_counts = query_duckdb(
        claims,
        """SELECT year(service_from_date) AS year, diagnosis_code_1, count(DISTINCT patient_id)
           FROM mx_claims WHERE patient_id || diagnosis_code_1 || service_from_date IS NOT NULL
           GROUP BY CUBE (year, diagnosis_code_1)""",
    )
    approx_counts = collect_rows(estimates.approx_patient_counts(spark, claims))
    assert len(approx_counts) == exact_counts.num_rows
    assert {row[:2]: row[2] for row in approx_counts} == {
        row[:2]: pytest.approx(row[2], rel=0.03, abs=1)
        for row in collect_rows(exact_counts)
    }


def test_approx_quartiles_are_observed_gaps_within_rank_tolerance(spark, claims):
    exact_gaps = query_duckdb(
        claims,
        f"""{STUDY_CTES_SQL} SELECT year, coalesce(list(gap ORDER BY gap), [])
            FROM (SELECT year(index_date) AS year, metastasis_date - index_date AS gap
                  FROM patients)
            WHERE gap > 0 GROUP BY ROLLUP (year)""",
    )
    gaps_by_year = dict(collect_rows(exact_gaps))
    actual_rows = collect_rows(estimates.approx_progression_quantiles(spark, claims))
    assert len(actual_rows) == len(gaps_by_year)
    for year, count, *quartiles in actual_rows:
        gaps = gaps_by_year[year]
        assert count == len(gaps)
        for probability, quartile in zip([0.25, 0.5, 0.75], quartiles):
            rank_tolerance = 0.002 * count + 1
            acceptable_gaps = [
                gap
                for rank, gap in enumerate(gaps, 1)
                if abs(rank - probability * count) <= rank_tolerance
            ]
            assert quartile in (acceptable_gaps or [None])


def test_heavy_hitters_include_all_above_threshold_and_none_below_half_threshold(
    spark, claims
):
    exact_counts = {
        patient: line_count
        for patient, line_count, _ in collect_rows(
            query_duckdb(claims, LINES_PER_PATIENT_SQL)
        )
    }
    total_lines = sum(exact_counts.values())
    heavy_hitters = dict(collect_rows(estimates.heavy_patient_ids(spark, claims)))
    assert {
        patient
        for patient, line_count in exact_counts.items()
        if line_count > 0.01 * total_lines
    } <= heavy_hitters.keys()
    for patient, estimate in heavy_hitters.items():
        assert exact_counts[patient] >= 0.005 * total_lines
        assert abs(estimate - exact_counts[patient]) <= 0.0025 * total_lines


def test_heavy_hitters_are_detected_when_sketch_capacity_is_exceeded(spark):
    lines_df = spark.range(200_000, numPartitions=7).selectExpr(
        """CASE WHEN id % 1000 < 11 THEN 'heavy' WHEN id % 1000 < 15 THEN 'light'
                ELSE string(id) END AS patient_id"""
    )
    assert collect_rows(sketches.find_heavy_hitter_ids(lines_df)) == [
        ("heavy", pytest.approx(2200, abs=500))
    ]


def test_panel_contains_all_lines_for_about_ten_percent_of_patients(
    spark, claims, workspace
):
    population = collect_rows(query_duckdb(claims, LINES_PER_PATIENT_SQL))
    panel = collect_rows(
        estimates.patient_panel_sample(spark, claims, workspace=workspace)
    )
    assert set(panel) <= set(population)
    assert abs(len(panel) - len(population) / 10) <= math.sqrt(len(population))


def test_panel_tables_preserve_source_lines(spark, dirty, workspace):
    panel_df = estimates.patient_panel_sample(
        spark, dirty, share=0.3, workspace=workspace
    )
    sampled_ids = [patient for patient, *_ in collect_rows(panel_df)]
    for table in ("mx_claims", "rx_claims"):
        expected = query_duckdb(
            dirty, f"FROM {table} WHERE patient_id IN {sampled_ids}"
        )
        assert_tables_equal(workspace.table(f"panel_{table}").read(), expected)


def test_panel_membership_depends_only_on_id_and_seed(spark):
    def sample_panel(num_patients, num_partitions, seed):
        ids_df = spark.range(num_patients, numPartitions=num_partitions).selectExpr(
            "string(id) AS patient_id"
        )
        return ids_df.filter(sketches.in_panel(0.1, seed))

    panel = collect_rows(sample_panel(1000, 1, seed=1))
    assert_rows_equal(
        sample_panel(5000, 3, seed=1).filter("int(patient_id) < 1000"), panel
    )
    assert collect_rows(sample_panel(1000, 1, seed=2)) != panel
