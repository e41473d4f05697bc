"""Build a panel with one row per patient and calendar month, starting at diagnosis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_set,
    dayofmonth,
    greatest,
    inline,
    last_day,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    trunc,
    unix_date,
    when,
)

from claimtrail.functions import Codes, is_listed, month_number
from claimtrail.operators.cohort import drop_nulls


def patient_months(
    medical: DataFrame,
    pharmacy: DataFrame,
    cohort_codes: Codes,
    metastatic_codes: Codes,
    therapies: Codes,
) -> DataFrame:
    """Return each patient's monthly stage, visit days, fill days and days on therapy.

    Rows run from the index month to the last observed month. Input lines must have non-null dates.
    They are aggregated into per-patient date sets in a single shuffle. Set sizes are bounded by
    the date range, regardless of how many lines a patient has.
    """
    service_date = col("service_from_date")
    fill_date = col("date_of_service")
    in_cohort = is_listed("diagnosis_code_1", cohort_codes)
    is_metastatic = in_cohort & is_listed("diagnosis_code_2", metastatic_codes)
    visits = medical.select(
        "patient_id",
        service_date.alias("visit"),
        when(in_cohort, service_date).alias("diagnosed"),
        when(is_metastatic, service_date).alias("spread"),
    )
    start_day = unix_date(fill_date).cast("bigint")
    supply = struct(
        start_day.alias("start"), (start_day + col("days_supply")).alias("end")
    )
    is_therapy_fill = is_listed("ndc_proprietaryname", therapies) & (
        col("days_supply") >= 1
    )
    fills = pharmacy.select(
        "patient_id",
        fill_date.alias("fill"),
        when(is_therapy_fill, supply).alias("supply"),
    )
    patients = (
        drop_nulls(visits.unionByName(fills, allowMissingColumns=True), "patient_id")
        .groupBy("patient_id")
        .agg(
            F.min("diagnosed").alias("index_date"),
            F.min("spread").alias("metastasis_date"),
            F.max(coalesce("visit", "fill")).alias("last_seen"),
            *(collect_set(name).alias(name) for name in ("visit", "fill", "supply")),
        )
    )
    month_offsets = sequence(
        lit(0), month_number("last_seen") - month_number("index_date")
    )
    months = inline(transform(month_offsets, _month_struct))
    return drop_nulls(patients, "index_date").select("patient_id", months)


def _month_struct(number: Column) -> Column:
    month_start = add_months(trunc("index_date", "month"), number)
    month_end = last_day(month_start)

    def count_days(column: str) -> Column:
        return size(F.filter(column, lambda d: d.between(month_start, month_end))).cast(
            "bigint"
        )

    def mask_before(day: Column) -> Column:
        """Return a bitmask with one bit set for each day of the month before ``day``."""
        n = least(greatest(day - unix_date(month_start), lit(0)), dayofmonth(month_end))
        return F.pow(2, n).cast("bigint") - 1

    covered_days_mask = aggregate(
        "supply",
        lit(0).cast("bigint"),
        lambda acc, span: acc.bitwiseOR(
            mask_before(span["end"]) - mask_before(span["start"])
        ),
    )
    return struct(
        month_start.alias("month_start"),
        number.alias("month_no"),
        coalesce(col("metastasis_date") <= month_end, lit(False)).alias("metastatic"),
        count_days("visit").alias("num_of_visit_days"),
        count_days("fill").alias("num_of_fill_days"),
        bit_count(covered_days_mask).cast("bigint").alias("therapy_days"),
    )
