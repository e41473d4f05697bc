"""Test code paths used at scale: large lookups, hot keys, long code lists and linkage chains."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from claimtrail.operators import linkage, skew
from claimtrail.plans.catalogue import JOBS, get_reference_sql
from claimtrail.sources import claims
from claimtrail.sources.claims import ClaimsFolder
from claimtrail.sources.schemas import MEDICAL_SCHEMA
from tests.samples import (
    generate_dirty_tables,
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


@pytest.fixture
def everything_is_large(configure, monkeypatch):
    """Disable automatic broadcast joins and lower the hot-key threshold to 50 rows."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 0.5)


@pytest.fixture
def lines(spark):
    """Return skewed lines: a third share one patient ID and a sixth have a null ID."""
    return spark.range(300_000, numPartitions=32).selectExpr(
        "CASE WHEN id % 3 = 0 THEN '0' WHEN id % 6 > 1 THEN string(id % 9973) END AS patient_id"
    )


@pytest.fixture
def facts(spark):
    return spark.range(0, 9973, 2).selectExpr("string(id) AS patient_id", "id AS fact")


@pytest.fixture(scope="module")
def copied(tmp_path_factory):
    """Write the dirty dataset with duplicates of one line making up a third of each claims table."""
    tables = generate_dirty_tables()
    line_key = {
        "vendorname": "north",
        "vendor_claim_number": "0",
        "service_number": "1",
    }
    line = make_medical_line(
        "copied", 0, second="C787", total_claim_charge_amount_vendor="5", **line_key
    )
    tables["mx_claims"] += [line] * (len(tables["mx_claims"]) // 2)
    tables["rx_claims"] += [make_pharmacy_line("copied", 5)] * (
        len(tables["rx_claims"]) // 2
    )
    tables["review_requests"].append({"request_id": -1, "patient_id": "copied"})
    return write_input_tables(tmp_path_factory.mktemp("copied"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "index_records",
        "first_service_flag",
        "flagged_pharmacy_table",
        "patient_diagnoses",
        "fill_diagnosis_backfill",
        "co_diagnoses_lookback",
        "charges_around_metastasis",
        "comorbidity_sets",
    ],
)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, copied, everything_is_large, name
):
    assert_tables_equal(
        JOBS[name](spark, copied), query_duckdb(copied, get_reference_sql(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        "patient_funnel",
        "progressed_after_days",
        "patient_summary",
        "metastatic_definition_overlap",
        "drug_match_agreement",
        "code_set_coverage",
        "funnel_sensitivity",
        "stream_progression",
        "stream_treated_metastatic",
    ],
)
def test_job_matches_reference_sql_when_codes_exceed_inline_limit(
    spark, dirty, monkeypatch, name
):
    monkeypatch.setattr(claims, "MAX_INLINE_CODES", 2)
    assert_tables_equal(
        JOBS[name](spark, dirty), query_duckdb(dirty, get_reference_sql(name))
    )


def test_join_strategy_depends_on_materialized_lookup_size(
    lines, facts, configure, capsys
):
    lookup = skew.Lookup(facts)
    for threshold, join_strategy in [
        ("1m", "BroadcastHashJoin"),
        ("1k", "SortMergeJoin"),
    ]:
        configure("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert join_strategy in get_physical_plan(lookup.join(lines), capsys)


def test_clustering_splits_only_hot_keys_across_partitions(lines, configure):
    configure("spark.sql.adaptive.enabled", "false")
    clustered = skew.cluster_by_keys(lines, ["patient_id"]).withColumn(
        "task", spark_partition_id()
    )
    partitions_per_key = clustered.toPandas().groupby("patient_id").task.nunique()
    assert partitions_per_key["0"] > 4
    assert (partitions_per_key.drop("0") == 1).all()


def test_lookup_spreads_hot_and_null_keys_across_partitions(lines, facts, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Scale down the AQE skew thresholds for this small, highly compressible dataset.
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "0")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    joined = skew.Lookup(facts).join(lines, "left")
    partition_ids = (
        joined.withColumn("task", spark_partition_id()).toArrow().to_pandas().task
    )
    assert len(partition_ids) == 300_000
    assert partition_ids.value_counts(normalize=True).max() < 1 / 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_matches_plain_join(lines, facts, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", "0")
    assert len(skew.find_hot_keys(lines, ["patient_id"])) == 2
    result = skew.Lookup(facts).join(lines, how)
    expected = lines.join(facts, "patient_id", how)
    assert result.columns == expected.columns
    assert_rows_equal(
        result.groupBy(*result.columns).count(),
        collect_rows(expected.groupBy(*expected.columns).count()),
    )


@pytest.mark.parametrize(
    "name", ["first_service_flag", "flag_claims", "yearly_new_patients"]
)
def test_large_lookup_uses_one_pruned_and_one_full_width_scan(
    spark, copied, everything_is_large, name
):
    def get_executed_plans():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(50)
        )
        return {
            executions.apply(n).physicalPlanDescription()
            for n in range(executions.size())
        }

    previous_plans = get_executed_plans()
    JOBS[name](spark, copied).write.format("noop").mode("overwrite").save()
    scan_pattern = r"Location: .*mx_claims.*\n(?:\w+Filters: .*\n)*ReadSchema: (.*)"
    column_counts = [
        schema.count(":")
        for plan in get_executed_plans() - previous_plans
        for schema in re.findall(scan_pattern, plan)
    ]
    assert sorted(column_counts) == [3, len(MEDICAL_SCHEMA)]


def test_lookup_rejects_mismatched_join_key_types(lines, facts):
    with pytest.raises(TypeError, match="same types"):
        skew.Lookup(facts.select(col("fact").alias("patient_id"))).join(lines)


def test_rows_are_numbered_without_gaps_in_each_group(spark):
    members = spark.range(3000).selectExpr(
        "least(id % 7, 2) AS team", "string(id) AS name"
    )
    numbered = skew.number_rows(members, ["team"], "name", "number")
    sizes = collect_rows(members.groupBy("team").count())
    assert_rows_equal(
        numbered.drop("name"), [(team, n) for team, size in sizes for n in range(size)]
    )


def test_linkage_resolves_long_chain_and_hot_claim_to_one_person_each(
    spark, tmp_path, everything_is_large
):
    chain_ids = [f"chain{i:03}" for i in range(100)]
    hot_claim_patient_ids = [f"crowd{i:03}" for i in range(400)]
    random.Random(0).shuffle(chain_ids)
    patient_claims = [
        (patient_id, str(n + offset))
        for n, patient_id in enumerate(chain_ids)
        for offset in (0, 1)
    ]
    patient_claims += [
        (patient_id, "crowded") for patient_id in hot_claim_patient_ids
    ] + [("alone", None), (hot_claim_patient_ids[0], None)]
    visits = [
        make_medical_line(patient_id, 0, vendorname="north", vendor_claim_number=claim)
        for patient_id, claim in patient_claims
    ]
    medical = ClaimsFolder(spark, write_input_tables(tmp_path, mx_claims=visits)).read(
        "mx_claims"
    )

    persons = Counter(collect_rows(linkage.link_patients(medical).drop("patient_id")))
    assert persons == {("chain000", 100): 100, ("crowd000", 400): 400, ("alone", 1): 1}
