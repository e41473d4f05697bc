"""Payer rankings and claim charge summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    row_number,
    when,
)

from claimtrail.functions import month_number, parse_charge
from claimtrail.operators.cohort import drop_nulls, build_patient_lookup
from claimtrail.operators.counts import count_patients


def top_payers(lines: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` payers by patient count per state, breaking ties by smallest id."""
    counts = count_patients(
        drop_nulls(lines, "patient_id", "vendor_payer_id"),
        "vendor_payer_state",
        "vendor_payer_id",
    )
    state_window = Window.partitionBy("vendor_payer_state").orderBy(
        desc("num_of_patients"), "vendor_payer_id"
    )
    return counts.select(
        "vendor_payer_state",
        row_number().over(state_window).alias("payer_rank"),
        "vendor_payer_id",
        "num_of_patients",
    ).filter(col("payer_rank") <= top_n)


def charges_around(
    medical: DataFrame, events: DataFrame, months: int = 12
) -> DataFrame:
    """Aggregate claims, patients and charges by calendar month relative to each patient's event.

    ``events`` has two columns, patient id and event date, with one row per patient. Every line
    repeats its claim's total, so lines are deduplicated by claim, keeping the earliest date and the
    maximum parseable charge.
    """
    required = ["patient_id", "vendorname", "vendor_claim_number", "service_from_date"]
    lines = drop_nulls(medical, *required).select(
        *required, "total_claim_charge_amount_vendor"
    )
    claim_key = ["patient_no", "vendorname", "vendor_claim_number"]
    event_lookup = build_patient_lookup(events.toDF("patient_id", "event_date"))
    line_charges = event_lookup.join(lines).select(
        *claim_key,
        (month_number("service_from_date") - month_number("event_date")).alias("month"),
        parse_charge("total_claim_charge_amount_vendor").alias("charge"),
    )
    return (
        line_charges.groupBy(*claim_key)
        .agg(
            F.min(when(isnotnull("charge"), col("month"))).alias("relative_month"),
            F.max("charge").alias("charge"),
        )
        .filter(col("relative_month").between(-months, months))
        .groupBy("relative_month")
        .agg(
            count("*").alias("num_of_claims"),
            count_distinct("patient_no").alias("num_of_patients"),
            F.sum("charge").cast("decimal(38,2)").alias("total_charge"),
        )
    )
