"""Incrementally merge new claim deliveries into stored results without reprocessing old claims.

Both merges take a maximum or a minimum, so they are idempotent and independent of delivery order.
"""

import datetime
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    equal_null,
    isnull,
    lit,
    sha2,
    size,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from claimtrail.functions import parse_signed_charge
from claimtrail.operators.cohort import drop_nulls
from claimtrail.operators.linkage import CLAIM_KEY
from claimtrail.operators.progression import interval_columns, patient_milestones

LINE_KEY = (*CLAIM_KEY, "service_number")
# In order of precedence: the latest received version is kept, and the other columns break ties.
LINE_VALUES = (
    "vendor_received_date",
    "patient_id",
    "service_from_date",
    "diagnosis_code_1",
    "diagnosis_code_2",
    "total_claim_charge_amount_vendor",
)


def received_since(cutoff: datetime.date) -> Column:
    """Return whether a line was received on or after ``cutoff``; false if the date is null."""
    received_date = col("vendor_received_date")
    return received_date.isNotNull() & (received_date >= lit(cutoff))


def null_key_lines(
    lines: DataFrame, key_columns: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Return the lines with a null key column, which can't be matched to their other versions.

    The result is small, so it is rebalanced to avoid writing many small files.
    """
    return lines.filter(reduce(operator.or_, map(isnull, key_columns))).hint(
        "rebalance"
    )


def find_new_lines(existing_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``lines`` not in ``existing_lines``. Duplicates are kept and share a partition."""
    row_hash = sha2(to_json(struct(*existing_lines.columns)), 256).alias("digest")
    new_lines = lines.select("*", row_hash).join(
        existing_lines.select(row_hash), "digest", "left_anti"
    )
    return new_lines.repartition("digest").select(*existing_lines.columns)


def latest_versions(lines: DataFrame) -> DataFrame:
    """Return the latest version of each claim line with a complete key. Nulls rank lowest."""
    by_line_key = drop_nulls(lines, *LINE_KEY).groupBy(*LINE_KEY)
    return by_line_key.agg(F.max(struct(*LINE_VALUES)).alias("line")).select(
        *LINE_KEY, "line.*"
    )


def earliest_dates(df: DataFrame, delivery_id: Column) -> DataFrame:
    """Return the earliest ``index_date`` and ``metastasis_date`` per patient and delivery."""
    return df.groupBy("patient_id", delivery_id.alias("delivery")).agg(
        F.min("index_date").alias("index_date"),
        F.min("metastasis_date").alias("metastasis_date"),
    )


def line_dates(cohort: DataFrame) -> DataFrame:
    """Add candidate index and metastasis dates per line, dropping lines with no patient or date."""
    date = col("service_from_date")
    return drop_nulls(cohort, "patient_id", "service_from_date").withColumns(
        {
            "index_date": date,
            "metastasis_date": when(col("secondary_diagnosis") == 1, date),
        }
    )


def delivery_fingerprint(dates: DataFrame) -> str:
    """Return a content-based id for an aggregated delivery."""
    checksum = bit_xor(xxhash64("patient_id", "index_date", "metastasis_date"))
    return "{}:{}".format(*dates.agg(count("*"), checksum).first())


def progression_changes(dates: DataFrame, delivery_id: str) -> DataFrame:
    """Compute intervals from all ``earliest_dates`` and label how one delivery changes each."""
    is_other_delivery = ~col("delivery").eqNullSafe(delivery_id)
    new_index = F.min("index_date")
    new_metastasis = F.min("metastasis_date")
    old_index, old_metastasis = (
        F.min(when(is_other_delivery, col(column)))
        for column in ("index_date", "metastasis_date")
    )
    change_kind = (
        when(old_metastasis.isNull(), "inserted")
        .when((new_index < old_index) | (new_metastasis < old_metastasis), "updated")
        .otherwise("unchanged")
    )
    patients = dates.groupBy("patient_id").agg(
        new_index.alias("index_date"),
        new_metastasis.alias("metastasis_date"),
        change_kind.alias("change_kind"),
    )
    return drop_nulls(patients, "metastasis_date").select(
        *interval_columns(), "change_kind"
    )


def withdrawal_effects(
    cohort: DataFrame, pharmacy: DataFrame, is_withdrawn: Column
) -> DataFrame:
    """Return patients who leave the cohort or whose dates change if withdrawn lines are removed."""
    date = col("service_from_date")
    is_metastatic = col("secondary_diagnosis") == 1
    patients = patient_milestones(
        cohort,
        bool_and(is_withdrawn).alias("removed"),
        F.min(when(~is_withdrawn, date)).alias("new_index_date"),
        F.min(when(~is_withdrawn & is_metastatic, date)).alias("new_metastasis_date"),
    )
    is_removed = col("removed")
    same_index = equal_null("index_date", "new_index_date")
    same_metastasis = equal_null("metastasis_date", "new_metastasis_date")
    return (
        patients.filter(is_removed | ~same_index | ~same_metastasis)
        .join(pharmacy.groupBy("patient_id").count(), "patient_id", "left")
        .select(
            "patient_id",
            when(is_removed, "removed").otherwise("redated").alias("change_kind"),
            col("index_date").alias("old_index_date"),
            "new_index_date",
            col("metastasis_date").alias("old_metastasis_date"),
            "new_metastasis_date",
            zeroifnull(when(is_removed, col("count"))).alias("num_of_fills_removed"),
        )
    )


def claim_headers(medical: DataFrame) -> DataFrame:
    """Build one header row per claim with a complete key, from its latest submission.

    Values are ordered by submission date first, so one aggregation and one shuffle are enough.
    """
    received_date = col("vendor_received_date")
    latest_first = [
        received_date.isNull().alias("undated"),
        (-unix_date(received_date)).alias("age"),
    ]

    def max_in_latest(column: str) -> Column:
        return F.max(struct(received_date, column))[column]

    def min_in_latest(column: str) -> Column:
        return F.min(struct(*latest_first, isnull(column).alias("missing"), column))[
            column
        ]

    def is_current(line: Column) -> Column:
        return (
            line.vendor_received_date.eqNullSafe(received_date)
            & line.service_number.isNotNull()
        )

    has_conflict = (min_in_latest("patient_id") < max_in_latest("patient_id")) | (
        min_in_latest("charge") < max_in_latest("charge")
    )
    submission_dates = array_distinct("lines.vendor_received_date")
    return (
        drop_nulls(medical, *CLAIM_KEY)
        .withColumn("charge", parse_signed_charge("total_claim_charge_amount_vendor"))
        .groupBy(*CLAIM_KEY)
        .agg(
            collect_set(struct(received_date, "service_number")).alias("lines"),
            F.max(received_date).alias("vendor_received_date"),
            max_in_latest("patient_id").alias("patient_id"),
            min_in_latest("service_from_date").alias("first_service_date"),
            max_in_latest("service_from_date").alias("last_service_date"),
            max_in_latest("charge").cast("decimal(38,2)").alias("total_charge"),
            coalesce(has_conflict, lit(False)).alias("has_conflict"),
        )
        .select(
            *CLAIM_KEY,
            size(submission_dates).cast("bigint").alias("num_of_submissions"),
            "vendor_received_date",
            "patient_id",
            "first_service_date",
            "last_service_date",
            size(F.filter("lines", is_current)).cast("bigint").alias("num_of_lines"),
            "total_charge",
            "has_conflict",
        )
    )
