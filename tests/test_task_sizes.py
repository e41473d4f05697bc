"""Tests that the data per task stays bounded as claim volume grows."""

import re

import pytest
from pyspark.sql.functions import date_add, lit, spark_partition_id

from claimtrail.models import features
from claimtrail.operators import signals, skew
from claimtrail.operators.cohort import build_patient_lookup, patient_ids
from claimtrail.operators.comorbidity import additional_diagnoses
from claimtrail.plans.catalogue import JOBS
from claimtrail.plans.terms import Study
from tests.samples import make_pharmacy_line, make_medical_line, write_input_tables
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

LINES_PER_TASK_KEY = "spark.claimtrail.lookup.linesPerTask"


@pytest.fixture(scope="module")
def even(tmp_path_factory):
    """Write synthetic claims for 800 treated metastatic patients, with no key skew."""
    patients = [f"P{n}" for n in range(800)]
    visits = [
        line
        for patient in patients
        for line in (
            make_medical_line(patient, 0),
            make_medical_line(patient, 10, second="C787"),
        )
    ]
    fills = [make_pharmacy_line(patient, 20) for patient in patients]
    return write_input_tables(
        tmp_path_factory.mktemp("even"), mx_claims=visits, rx_claims=fills
    )


@pytest.fixture
def small_tasks(configure, monkeypatch):
    """Use two shuffle partitions, prevent automatic broadcasts and target 100 lines per task."""
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    configure(LINES_PER_TASK_KEY, "100")
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 0.5)


@pytest.fixture
def lines(spark):
    """Return lines with 20% on one hot key: over the task limit, under a shuffle partition's size."""
    return spark.range(2000, numPartitions=8).selectExpr(
        "CASE WHEN id % 5 = 0 THEN '0' WHEN id % 50 > 1 THEN string(id % 997) END AS patient_id"
    )


@pytest.fixture
def facts(spark):
    return spark.range(0, 997, 2).selectExpr("string(id) AS patient_id", "id AS fact")


@pytest.mark.parametrize(
    "name",
    [
        "uncoded_metastasis_score",
        "patient_segments",
        "matched_controls",
        "progression_risk",
        "co_diagnoses_lookback",
        "therapy_diagnosis_signals",
    ],
)
def test_join_partitions_scale_with_line_count(
    spark, even, small_tasks, monkeypatch, name
):
    class JoinCaptured(Exception):
        """Aborts the job after the patient lookup join and carries the joined DataFrame."""

    def stop_after_join(lookup, *args):
        raise JoinCaptured(original_join(lookup, *args))

    original_join = skew.Lookup.join
    monkeypatch.setattr(skew.Lookup, "join", stop_after_join)
    with pytest.raises(JoinCaptured) as exc_info:
        JOBS[name](spark, even)

    partition_ids = (
        exc_info.value.args[0]
        .select(spark_partition_id().alias("task"))
        .toPandas()
        .task
    )
    assert len(partition_ids) >= 1600
    assert partition_ids.value_counts().max() <= 200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_bounded_partitions(
    lines, facts, small_tasks, how
):
    joined_df = skew.Lookup(facts).join(lines, how)
    assert_rows_equal(joined_df, collect_rows(lines.join(facts, "patient_id", how)))
    partition_ids = joined_df.withColumn("task", spark_partition_id()).toPandas().task
    assert partition_ids.value_counts().max() <= 200


def test_small_lookup_avoids_shuffle(lines, facts, small_tasks, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    assert "hashpartitioning" not in get_physical_plan(
        skew.Lookup(facts).join(lines), capsys
    )


def get_shuffle_keys(plan: str) -> set[tuple[str, ...]]:
    """Return the hash partitioning columns of each shuffle in the plan."""
    shuffles = re.findall(r"hashpartitioning\((.*?)\)", plan)
    return {tuple(re.findall(r"(\w+)#", keys)) for keys in shuffles}


def test_additional_diagnoses_are_aggregated_by_patient(spark, even, capsys):
    medical_df = Study(spark, even).medical
    diagnoses_df = additional_diagnoses(
        medical_df.union(medical_df), build_patient_lookup(patient_ids(medical_df))
    )
    assert get_shuffle_keys(get_physical_plan(diagnoses_df, capsys)) == {
        ("patient_no",)
    }
    assert_rows_equal(diagnoses_df.select("code"), [("C787",)] * 800)


@pytest.mark.parametrize(
    "job",
    [
        "matched_controls",
        "progression_risk",
    ],
)
def test_features_are_aggregated_by_patient(spark, even, monkeypatch, capsys, job):
    class FeaturesCaptured(Exception):
        """Aborts the job once patient features are built and carries the features DataFrame."""

    def stop_after_features(features_df):
        raise FeaturesCaptured(features_df)

    monkeypatch.setattr(features, "materialize", stop_after_features)
    with pytest.raises(FeaturesCaptured) as exc_info:
        JOBS[job](spark, even)
    assert get_shuffle_keys(get_physical_plan(exc_info.value.args[0], capsys)) == {
        ("patient_no",)
    }


def test_lookback_diagnoses_are_aggregated_by_patient(spark, even, capsys):
    plan = get_physical_plan(JOBS["co_diagnoses_lookback"](spark, even), capsys)
    assert get_shuffle_keys(plan) == {("patient_no",), ("diagnosis_code",)}


def test_join_filters_out_onsets_after_last_window(spark, tmp_path, capsys):
    visits = [
        make_medical_line("P", 480, second="R51"),
        make_medical_line("P", 481, second="R52"),
    ]
    study = Study(
        spark,
        write_input_tables(
            tmp_path, mx_claims=visits, rx_claims=[make_pharmacy_line("P", 0)]
        ),
    )
    first_start_df = study.fills().select(
        "patient_id", lit("FIRST").alias("therapy"), "fill_date"
    )
    last_start_df = first_start_df.select(
        "patient_id", lit("LAST"), date_add("fill_date", 300)
    )

    pairs_df = signals.onsets_around_starts(
        study.medical, first_start_df.union(last_start_df)
    )
    assert re.search(
        r"Join condition: .*service_from_date", get_physical_plan(pairs_df, capsys)
    )
    assert_rows_equal(pairs_df, [("LAST", "C73", 0, 1), ("LAST", "R51", 0, 1)])
