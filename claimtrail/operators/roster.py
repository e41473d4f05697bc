"""Reconcile patients found in the claims with an externally maintained roster."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    trim,
    when,
)

from claimtrail.functions import ever
from claimtrail.operators.cohort import patient_ids


def roster_gap(patients: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the roster size and the number of ``patients`` missing from the roster.

    ``patients`` must have one row per patient. Roster entries with a null id are ignored.
    """
    roster_ids = patient_ids(roster).withColumn("listed", lit(True))
    return patients.join(roster_ids, "patient_id", "full").agg(
        count("listed").alias("num_on_roster"),
        count_if(isnull("listed")).alias("num_of_patients"),
    )


def reconcile(patients: DataFrame, roster: DataFrame) -> DataFrame:
    """Assign a ``status`` to each id that is ``metastatic`` in ``patients`` or is on the roster."""
    roster_ids = patient_ids(roster).withColumn("listed", lit(True))
    on_roster = isnotnull("listed")
    is_metastatic = col("metastatic")
    in_cohort = is_metastatic.isNotNull()
    normalized_id_window = Window.partitionBy(lower(trim("patient_id")))
    status = (
        when(is_metastatic & on_roster, "confirmed")
        .when(
            is_metastatic & bool_or(on_roster).over(normalized_id_window),
            "listed_misspelt",
        )
        .when(is_metastatic, "missing")
        .when(in_cohort, "not_metastatic")
        .when(bool_or(in_cohort).over(normalized_id_window), "misspelt")
        .otherwise("not_in_cohort")
    )
    return (
        patients.join(roster_ids, "patient_id", "full")
        .withColumn("status", status)
        .filter(on_roster | is_metastatic)
        .select("patient_id", "status")
    )


def unlisted_by_source(lines: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the patients in ``lines`` that are missing from each roster source.

    ``num_surely_unlisted`` is 0 for a source with a null id, since that could be any patient.
    Counts are total patients minus matches, which avoids a cross join of patients and sources.
    """
    patients = patient_ids(lines)
    source_matches = (
        roster.select("roster_source", "patient_id")
        .distinct()
        .join(patients.withColumn("found", lit(True)), "patient_id", "left")
        .groupBy("roster_source")
        .agg(
            count("found").alias("hits"),
            ever(isnull("patient_id")).alias("unidentified"),
        )
    )
    total_patients = patients.agg(count("*")).scalar()
    return source_matches.withColumn(
        "num_unlisted", total_patients - col("hits")
    ).select(
        "roster_source",
        "num_unlisted",
        when(col("unidentified"), 0)
        .otherwise(col("num_unlisted"))
        .alias("num_surely_unlisted"),
    )
