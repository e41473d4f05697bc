"""Test that joins spread a hot key (a placeholder id shared by many patients) across tasks."""

import pytest
from pyspark.sql.functions import spark_partition_id

from claimtrail.operators import skew
from claimtrail.plans.catalogue import JOBS
from tests.samples import (
    write_parquet_file,
    make_pharmacy_line,
    make_medical_line,
    write_input_tables,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write four skewed synthetic files, with one patient id on half the lines of each."""
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("crowded"),
        rx_claims=[make_pharmacy_line("unknown", 20)],
    )
    claim_key = {"vendorname": "north", "vendor_claim_number": "1"}
    for file_index in range(4):
        lines = [
            make_medical_line("unknown", 0),
            make_medical_line("unknown", 10, second="C787"),
        ] * 100
        lines += [make_medical_line(f"P{file_index}-{n}", n) for n in range(200)]
        write_parquet_file(data_dir, "mx_claims", [line | claim_key for line in lines])
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "charges_around_metastasis",
        "uncoded_metastasis_score",
        "matched_controls",
        "patient_segments",
        "co_diagnoses_lookback",
        "progression_risk",
        "therapy_diagnosis_signals",
    ],
)
def test_join_distributes_hot_key_across_tasks(
    spark, crowded, configure, monkeypatch, name
):
    class JoinCompleted(Exception):
        """Raised to stop the job once claim lines are joined to patient attributes."""

    def stop_after_join(lookup, *args):
        raise JoinCompleted(original_join(lookup, *args))

    original_join = skew.Lookup.join
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.files.maxPartitionBytes", "1m")
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 0.5)
    monkeypatch.setattr(skew.Lookup, "join", stop_after_join)
    with pytest.raises(JoinCompleted) as exc_info:
        JOBS[name](spark, crowded)

    partition_ids_df = exc_info.value.args[0].select(
        "patient_id", spark_partition_id().alias("task")
    )
    hot_rows_per_task = (
        partition_ids_df.toPandas().query("patient_id == 'unknown'").task.value_counts()
    )
    assert hot_rows_per_task.sum() >= 800
    assert hot_rows_per_task.max() <= 200
