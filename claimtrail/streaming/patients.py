"""Incrementally updated patient lists and counts.

Each feed is a streaming aggregation. Partial aggregation within each task prevents skew from hot
keys, and each batch emits only the patients or months that it updated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
)

from claimtrail.functions import in_year_or_later
from claimtrail.operators import progression
from claimtrail.operators.cohort import drop_nulls
from claimtrail.sources.tables import StoredTable
from claimtrail.streaming.feed import Feed

MONTHLY_COLUMNS = {
    "month_start": "date",
    "num_of_lines": "bigint",
    "num_of_patients": "bigint",
}


def build_progressed_patients_feed(cohort_df: DataFrame, months: int = 6) -> Feed:
    """Build a feed of patients who progressed after more than ``months`` complete months.

    The state holds each patient's two milestone dates. A late-arriving claim can move either one
    earlier, which may add the patient to the list, update their row or remove them.
    """
    changes_df = progression.intervals(
        progression.patient_milestones(drop_nulls(cohort_df, "service_from_date"))
    )
    return _build_patient_list_feed(changes_df, listed=col("month_difference") > months)


def build_treated_patients_feed(
    lines_df: DataFrame, therapy_df: DataFrame, since_year: int = 2017
) -> Feed:
    """Build a feed of patients with both a claim line since ``since_year`` and a therapy fill.

    Either may arrive years before the other. A stream-stream join would keep every row of both in
    state indefinitely; aggregating their union keeps only two dates and a flag per patient.
    """
    visits_df = lines_df.filter(in_year_or_later("service_from_date", since_year))
    fills_df = therapy_df.select(
        "patient_id", "date_of_service", lit(True).alias("filled")
    )
    events_df = visits_df.select("patient_id", "service_from_date").unionByName(
        fills_df, allowMissingColumns=True
    )
    changes_df = (
        drop_nulls(events_df, "patient_id")
        .groupBy("patient_id")
        .agg(
            F.min("service_from_date").alias("first_qualifying_date"),
            F.min("date_of_service").alias("first_fill_date"),
            bool_or("filled").alias("filled"),
        )
        .filter(col("filled") & isnotnull("first_qualifying_date"))
        .drop("filled")
    )
    return _build_patient_list_feed(changes_df, listed=lit(True))


def latest_states(stored: DataFrame) -> DataFrame:
    """Return the latest row for each patient, by ``batch_id``."""
    value_cols = [
        name for name in stored.columns if name not in ("patient_id", "batch_id")
    ]
    latest_state = F.max(struct("batch_id", *value_cols)).alias("state")
    return (
        stored.groupBy("patient_id").agg(latest_state).select("patient_id", "state.*")
    )


def _build_patient_list_feed(changes_df: DataFrame, listed: Column) -> Feed:
    """Build an append-only feed whose result is the patients whose latest row matches ``listed``.

    Writes don't read or rewrite existing data files, and a replayed batch only duplicates its own
    rows, which are deduplicated on read.
    """

    def append_batch(batch: DataFrame, batch_id: int, table: StoredTable) -> None:
        table.append(batch.withColumn("batch_id", lit(batch_id)))

    def get_current_patients(stored: DataFrame) -> DataFrame:
        return latest_states(stored).filter(listed).drop("batch_id")

    return Feed(
        changes_df,
        {**dict(changes_df.dtypes), "batch_id": "bigint"},
        append_batch,
        get_current_patients,
    )


def build_monthly_counts_feed(lines_df: DataFrame) -> Feed:
    """Build a feed of line counts and exact distinct patient counts per service month.

    The state has one row per month and patient, used to detect the first batch containing that
    pair, and one row per month (with a null patient) that counts all of the month's lines.
    """
    patient_keys = array_distinct(array(lit(None), "patient_id"))
    changes_df = (
        drop_nulls(lines_df, "service_from_date")
        .select(
            trunc("service_from_date", "month").alias("month_start"),
            explode(patient_keys).alias("patient_id"),
            current_timestamp().alias("batch_time"),
        )
        .groupBy("month_start", "patient_id")
        .agg(
            count("*").alias("lines"),
            (F.min("batch_time") == F.max("batch_time")).alias("first_seen"),
        )
    )
    return Feed(changes_df, MONTHLY_COLUMNS, _merge_monthly_counts)


def _merge_monthly_counts(batch: DataFrame, _batch_id: int, table: StoredTable) -> None:
    monthly_df = batch.groupBy("month_start").agg(
        F.max("lines").alias("lines"),
        count_if(col("first_seen") & isnotnull("patient_id")).alias("new_patients"),
    )
    # If a month's stored line count already matches, this batch is a replay and adds no patients.
    increment = when(col("lines") > col("num_of_lines"), col("new_patients")).otherwise(
        0
    )
    totals = [
        greatest("lines", "num_of_lines").alias("num_of_lines"),
        (col("num_of_patients") + increment).alias("num_of_patients"),
    ]
    table.rewrite(
        lambda stored: monthly_df.join(stored, "month_start", "full")
        .fillna(0)
        .select("month_start", *totals)
    )
