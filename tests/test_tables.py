"""Tests for stored tables: writes, updates, failure recovery and preserving data they don't own."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from claimtrail import Workspace
from claimtrail.sources.tables import register_table
from claimtrail.sources.workspace import materialize, shared_folder
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture
def people(spark):
    return spark.sql(
        "VALUES ('a', 1), ('b', 2), ('b', 2), (NULL, NULL) AS people(id, visits)"
    )


@pytest.fixture
def table(workspace, people):
    return workspace.table("people").save(people)


PEOPLE = [("a", 1), ("b", 2), ("b", 2), (None, None)]


def simulate_restart(workspace: Workspace) -> Workspace:
    """Return a workspace with the same path and a database that is not yet in the catalog."""
    return Workspace(workspace.spark, f"{workspace.database}_restarted", workspace.path)


def test_save_writes_snappy_parquet_and_registers_table(spark, workspace, table):
    assert_rows_equal(spark.table(f"{workspace.database}.people"), PEOPLE)
    footers = [
        pq.read_metadata(file)
        for file in Path(workspace.path, "people").rglob("*.parquet")
    ]
    assert sum(footer.num_rows for footer in footers) == len(PEOPLE)
    assert {footer.row_group(0).column(0).compression for footer in footers} == {
        "SNAPPY"
    }


def test_save_requires_overwrite_to_replace_rows(spark, table, people):
    with pytest.raises(FileExistsError):
        table.save(people)
    table.save(people.select("id").filter("id = 'a'"), overwrite=True)
    assert_rows_equal(spark.table(table.name), [("a",)])


def test_unrelated_files_are_neither_read_nor_deleted(workspace, people):
    people.write.parquet(workspace.folder("people"))
    unrelated_files = list(Path(workspace.folder("people")).iterdir())
    with pytest.raises(FileExistsError):
        workspace.table("people").save(people)
    assert_rows_equal(
        workspace.table("people").save(people, overwrite=True).read(), PEOPLE
    )
    assert all(file.exists() for file in unrelated_files)


def test_append_resolves_columns_by_position_and_casts_types(workspace, people):
    table = workspace.table("typed").create(
        {"patient": "string", "amount": "decimal(38,2)"}
    )
    assert_rows_equal(table.read(), [])
    single_row_df = people.filter("id = 'a'")
    assert_rows_equal(
        table.append(single_row_df).append(single_row_df).read(),
        [("a", Decimal("1.00"))] * 2,
    )
    assert table.read().dtypes == [("patient", "string"), ("amount", "decimal(38,2)")]


def test_added_column_is_null_until_updated(spark, table):
    table.add_column("frequent", "int")
    assert_rows_equal(table.read(), [(*person, None) for person in PEOPLE])
    table.update({"frequent": col("visits") > 1})
    assert_rows_equal(
        spark.table(table.name), [("a", 1, 0), ("b", 2, 1), ("b", 2, 1), (None,) * 3]
    )


def test_update_rejects_unknown_column(table):
    with pytest.raises(ValueError, match="has columns"):
        table.update({"misspelt": lit(1)})


def test_upsert_inserts_replaces_and_deletes(spark, table):
    changes_df = spark.sql("VALUES ('a', 0), ('b', 5), ('c', 1) AS changes(id, visits)")
    for _ in range(2):
        table.upsert(changes_df, ["id"], keep=col("visits") > 0)
        assert_rows_equal(table.read(), [("b", 5), ("c", 1), (None, None)])


def test_failed_update_leaves_table_unchanged(workspace, table):
    with pytest.raises(SparkRuntimeException, match="power cut"):
        table.update({"visits": when(col("id") == "b", raise_error("power cut"))})
    assert_rows_equal(table.read(), PEOPLE)
    recovered_table = simulate_restart(workspace).table("people")
    assert_rows_equal(recovered_table.read(), PEOPLE)
    assert_rows_equal(
        recovered_table.update({"visits": lit(0)}).read().select("visits"), [(0,)] * 4
    )


def test_failed_first_write_can_be_retried(workspace, people):
    table = workspace.table("people")
    with pytest.raises(SparkRuntimeException, match="power cut"):
        table.save(
            workspace.spark.range(1).select(raise_error("power cut").cast("int"))
        )
    assert not table.exists()
    assert_rows_equal(table.save(people).read(), PEOPLE)


def test_append_ignores_uncommitted_files_from_killed_append(table, people):
    assert_rows_equal(table.read(), PEOPLE)
    uncommitted_dir = Path(
        table.location(), "_temporary/0/task_202001010000_0001_m_000000"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(people.toArrow(), uncommitted_dir / "part-00000.parquet")
    assert_rows_equal(table.append(people).read(), PEOPLE * 2)


def test_existing_reader_keeps_snapshot_after_update(table):
    snapshot_df = table.read()
    table.update({"visits": lit(0)})
    assert_rows_equal(snapshot_df, PEOPLE)


def test_cleanup_deletes_only_old_versions_from_current_run(workspace, table):
    recovered_table = simulate_restart(workspace).table("people")
    for _ in range(5):
        recovered_table.update({"visits": col("visits") + 1})
    versions = sorted(int(folder.name[1:]) for folder in Path(table.path).iterdir())
    assert versions == [1, 4, 5, 6]


def test_restart_recovers_column_present_only_in_newer_files(spark, workspace, table):
    table.add_column("note", "string").append(spark.sql("VALUES ('c', 3, 'new')"))
    recovered_df = simulate_restart(workspace).table("people").read()
    assert_rows_equal(
        recovered_df, [*((*person, None) for person in PEOPLE), ("c", 3, "new")]
    )


def test_restart_recovers_column_absent_from_data_files(workspace, table):
    table.add_column("note", "string")
    recovered_table = simulate_restart(workspace).table("people")
    for stored_df in (recovered_table.read(), recovered_table.scan()):
        assert_rows_equal(stored_df, [(*person, None) for person in PEOPLE])


def test_update_preserves_storage_format_and_notes(workspace, people):
    workspace.table("people").save(
        people, storage_format="orc", notes={"made": "by hand"}
    )
    table = (
        simulate_restart(workspace).table("people").update({"visits": col("visits")})
    )
    assert_rows_equal(workspace.spark.read.orc(table.location()), PEOPLE)
    assert table.notes() == {"made": "by hand"}


def test_bucketed_table_avoids_shuffle_after_restart(
    workspace, people, configure, capsys
):
    workspace.table("people", bucket_by=["id"]).save(people)
    configure("spark.sql.shuffle.partitions", "3")
    table = simulate_restart(workspace).table("people", bucket_by=["id"])
    counts_df = table.update({"visits": lit(0)}).read().groupBy("id").count()
    assert "Exchange" not in get_physical_plan(counts_df, capsys)
    assert_rows_equal(counts_df, [("a", 1), ("b", 2), (None, 1)])


def test_register_table_does_not_drop_managed_table(spark, workspace, people, tmp_path):
    name = workspace.table_name("managed")
    people.write.saveAsTable(name)
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, name, {"id": "string"}, str(tmp_path))
    assert_rows_equal(spark.table(name), PEOPLE)


def test_materialize_writes_to_shared_folder(spark, people):
    materialized_df = materialize(people)
    assert_rows_equal(materialized_df, PEOPLE)
    folder = shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in materialized_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"


def test_versions_from_earlier_runs_are_listed_as_expired_but_not_deleted(
    spark, workspace
):
    assert workspace.table("numbers").expired() == []
    version_dirs = [
        workspace.table("numbers").save(spark.range(n), True).location()
        for n in range(5)
    ]
    table = workspace.table("numbers")
    Path(table.path, "v000000006").mkdir()
    assert table.expired() == version_dirs[:2]
    assert table.expired(keep=1) == version_dirs[:4]
    assert table.expired(keep=9) == []
    assert all(Path(folder, "_SUCCESS").exists() for folder in version_dirs)
    with pytest.raises(ValueError):
        table.expired(keep=0)
