"""A stream's table doesn't depend on how lines are batched, nor on stops along the way."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from claimtrail.plans import live
from claimtrail.plans.catalogue import get_reference_sql
from claimtrail.plans.terms import Study
from claimtrail.sources.claims import BATCH_SETTING
from claimtrail.sources.tables import StoredTable
from claimtrail.streaming.patients import build_monthly_counts_feed
from tests.samples import (
    to_date,
    write_parquet_file,
    generate_dirty_tables,
    make_medical_line,
    write_input_tables,
)
from tests.support import query_duckdb, assert_rows_equal, assert_tables_equal


def fail_after_write(write):
    """A table change that succeeds, after which the job stops before it can record its batch."""

    def write_and_fail(*arguments):
        write(*arguments)
        raise OSError("power cut")

    return write_and_fail


@pytest.mark.parametrize(
    "job",
    [
        live.stream_cohort_ingest,
        live.stream_progression,
        live.stream_monthly_patients,
        live.stream_treated_metastatic,
    ],
)
def test_shuffled_deliveries_and_a_replayed_batch_give_the_batch_result(
    spark, tmp_path, workspace, configure, monkeypatch, job
):
    configure("spark.sql.shuffle.partitions", "2")
    claims = {
        name: rows
        for name, rows in generate_dirty_tables().items()
        if name.endswith("_claims")
    }
    for lines in claims.values():
        random.Random(1).shuffle(lines)
    folder = write_input_tables(
        tmp_path, **{name: lines[::4] for name, lines in claims.items()}
    )

    def arrive(*parts):
        for name, lines in claims.items():
            for part in parts:
                write_parquet_file(folder, name, lines[part::4])

    job(spark, folder, workspace=workspace)
    arrive(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredTable, "append", fail_after_write(StoredTable.append))
        patch.setattr(StoredTable, "rewrite", fail_after_write(StoredTable.rewrite))
        job(spark, folder, workspace=workspace)
    arrive(2, 3)
    configure(BATCH_SETTING, "1")
    assert_tables_equal(
        job(spark, folder, workspace=workspace),
        query_duckdb(folder, get_reference_sql(job.__name__)),
    )


def test_late_claims_add_change_and_remove_a_patient(
    spark, tmp_path, workspace, configure
):
    configure("spark.sql.shuffle.partitions", "2")
    folder = write_input_tables(
        tmp_path, mx_claims=[make_medical_line("A", "2020-10-01", second="C787")]
    )
    for late_claim, listed in [
        (make_medical_line("A", "2020-03-01"), [("A", 7)]),
        (make_medical_line("A", "2020-01-01"), [("A", 9)]),
        (make_medical_line("A", "2020-02-01", second="C770"), []),
    ]:
        write_parquet_file(folder, "mx_claims", [late_claim])
        progressed = live.stream_progression(spark, folder, workspace=workspace)
        assert_rows_equal(progressed.select("patient_id", "month_difference"), listed)
    assert len(list(Path(workspace.folder("live_progression_states")).iterdir())) == 1


def test_copies_in_a_small_later_file_are_dropped(spark, tmp_path, workspace):
    lines = generate_dirty_tables()["mx_claims"]
    folder = write_input_tables(tmp_path, mx_claims=lines[20:])
    live.stream_cohort_ingest(spark, folder, workspace=workspace)
    write_parquet_file(folder, "mx_claims", lines[:100])
    stored = live.stream_cohort_ingest(spark, folder, workspace=workspace)
    assert_tables_equal(
        stored, query_duckdb(folder, get_reference_sql("stream_cohort_ingest"))
    )


@pytest.mark.parametrize("earlier", [[], [make_medical_line("A", 0, "I10")]])
def test_the_first_lines_are_stored_without_a_cache(
    spark, tmp_path, workspace, monkeypatch, earlier
):
    # Made up for the test: lines without id or dates, and lines that differ only in their nulls.
    lines = [
        make_medical_line(None, None, diagnosis_array=codes)
        for codes in (None, [], [None], [""])
    ]
    lines.append(
        make_medical_line("A", 0, second="C787", vendor_received_date=to_date(5))
    )
    folder = write_input_tables(tmp_path, mx_claims=earlier)
    frame, cached = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(
        frame, "persist", lambda batch: cached.append(batch) or persist(batch)
    )

    def ingest():
        stored = live.stream_cohort_ingest(spark, folder, workspace=workspace)
        assert_tables_equal(
            stored, query_duckdb(folder, get_reference_sql("stream_cohort_ingest"))
        )

    if earlier:
        ingest()
    write_parquet_file(folder, "mx_claims", lines * 2)
    write_parquet_file(folder, "mx_claims", lines)
    ingest()
    assert not cached
    write_parquet_file(folder, "mx_claims", [*lines, make_medical_line("B", None)])
    ingest()


def test_a_replayed_first_batch_doubles_no_line(spark, dirty, workspace, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredTable, "append", fail_after_write(StoredTable.append))
        live.stream_cohort_ingest(spark, dirty, workspace=workspace)
    stored = live.stream_cohort_ingest(spark, dirty, workspace=workspace)
    assert_tables_equal(
        stored, query_duckdb(dirty, get_reference_sql("stream_cohort_ingest"))
    )


def test_a_batch_of_one_day_reads_only_its_own_month(spark, tmp_path, workspace):
    january, march = (
        make_medical_line("A", 0, vendor_received_date=to_date(when))
        for when in (5, 70)
    )
    folder = write_input_tables(tmp_path, mx_claims=[january, march])
    live.stream_cohort_ingest(spark, folder, workspace=workspace)
    (other_month,) = Path(workspace.path).rglob("received_month=202001/*.parquet")
    content = other_month.read_bytes()
    # Spoilt on purpose for the length of the batch, which would fail if it opened the file.
    other_month.write_bytes(b"not Parquet")
    write_parquet_file(folder, "mx_claims", [march, march | {"patient_id": "B"}])
    live.stream_cohort_ingest(spark, folder, workspace=workspace)
    other_month.write_bytes(content)
    stored = live.stream_cohort_ingest(spark, folder, workspace=workspace)
    assert_rows_equal(stored.select("patient_id"), [("A",), ("A",), ("B",)])


def test_a_running_feed_picks_up_new_files(spark, tmp_path, workspace, configure):
    configure("spark.sql.shuffle.partitions", "2")
    folder = write_input_tables(
        tmp_path,
        mx_claims=[make_medical_line("A", 0), make_medical_line("A", "2099-12-31")],
    )
    feed = build_monthly_counts_feed(
        Study(spark, folder, streaming=True).cohort_lines()
    )
    table = workspace.table("months")
    stream = feed.start(table, workspace.folder("checkpoint"), every="100 milliseconds")
    try:
        stream.processAllAvailable()
        write_parquet_file(
            folder,
            "mx_claims",
            [
                make_medical_line("A", 1),
                make_medical_line("B", 2),
                make_medical_line(None, 3),
            ],
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows_equal(table.read(), [(to_date(0), 4, 2), (to_date("2099-12-01"), 1, 1)])
