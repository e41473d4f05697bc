"""Check that full-width claim lines are never shuffled, even when the IDs can't be broadcast."""

import re

import pytest

from claimtrail.operators.keyset import BROADCAST_SETTING, KeySet
from claimtrail.plans.catalogue import JOBS, get_reference_sql
from claimtrail.sources.tables import StoredTable
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    assert_tables_equal,
    get_physical_plan,
)


@pytest.fixture
def saved_plans(monkeypatch):
    """Capture the table name and DataFrame of each ``StoredTable.save`` call."""
    save_calls, original_save = [], StoredTable.save

    def record_save(table, df, *args, **kwargs):
        save_calls.append((table.name.partition(".")[2], df))
        return original_save(table, df, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "save", record_save)
    return save_calls


def get_shuffled_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle exchange in the plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "feed_withdrawal",
        "first_service_flag",
        "study_report",
        "full_study_run",
    ],
)
def test_full_width_lines_are_not_shuffled(
    spark, dirty, configure, saved_plans, capsys, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    result = JOBS[name](spark, dirty)
    for _, df in [*saved_plans, (name, result)]:
        columns = " ".join(get_shuffled_columns(get_physical_plan(df, capsys)))
        assert "vendor_claim_number" not in columns
    assert_tables_equal(result, query_duckdb(dirty, get_reference_sql(name)))


@pytest.mark.parametrize(("most", "broadcast"), [("1000", True), ("10", False)])
def test_key_set_matches_composite_keys_with_and_without_broadcast(
    spark, configure, capsys, most, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    configure(BROADCAST_SETTING, most)
    matched_keys = [
        ("ab", "c"),
        ("", ""),
        ("Ü", "1:"),
        *((str(n), "x") for n in range(0, 400, 2)),
    ]
    null_keys = [(None, "c"), ("ab", None), (None, None)]
    unmatched_keys = [
        ("a", "bc"),
        ("AB", "c"),
        ("ab ", "c"),
        *((str(n), "x") for n in range(1, 400, 2)),
    ]
    key_set = KeySet(
        spark.createDataFrame(matched_keys + null_keys, "one string, two string")
    )
    lines = spark.createDataFrame(
        matched_keys * 2 + null_keys + unmatched_keys, "one string, two string"
    )

    flagged = key_set.flag(lines, "held")
    assert ("BroadcastHashJoin" in get_physical_plan(flagged, capsys)) == broadcast
    assert_rows_equal(
        flagged,
        [
            (*key, int(key in matched_keys))
            for key in matched_keys * 2 + null_keys + unmatched_keys
        ],
    )
    assert_rows_equal(key_set.select(lines), matched_keys * 2)


def test_claims_are_rolled_up_in_one_shuffle(spark, dirty, saved_plans, capsys):
    name = "claim_header_table"
    assert_tables_equal(
        JOBS[name](spark, dirty), query_duckdb(dirty, get_reference_sql(name))
    )
    plan = get_physical_plan(dict(saved_plans)[name], capsys)
    assert len(get_shuffled_columns(plan)) == 1
    assert "partial_max" in plan
