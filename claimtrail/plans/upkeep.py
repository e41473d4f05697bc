"""Data maintenance: validation, late-arriving and resubmitted claims, and patient id linkage."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from claimtrail.codes import THYROID, StudyCodes
from claimtrail.operators import deliveries, linkage, quality
from claimtrail.plans.terms import STUDY_CTES_SQL, Study
from claimtrail.session import run_concurrently
from claimtrail.sources.claims import Claims, ClaimsFolder
from claimtrail.sources.merged import MergedTable
from claimtrail.sources.workspace import Workspace, materialize


def validate_claims(
    spark: SparkSession, data_dir: Claims, *, workspace: Workspace | None = None
) -> DataFrame:
    """Save the valid medical lines, quarantine the rest with a reason, and count rows per vendor.

    A line's ``verdict`` is the first check it fails (patient id, then dates, then primary
    diagnosis), or 'valid' if all pass. The schema is read from the files, so schema drift in a
    delivery fails the job. Each run overwrites ``valid_lines`` and ``quarantined_lines``, and the
    counts are computed from those two tables.
    """
    workspace = workspace or Workspace.scratch(spark)
    raw_df = ClaimsFolder.of(spark, data_dir).read_as_delivered("mx_claims")
    checked_df = quality.with_verdict(raw_df)
    is_valid = col("verdict") == quality.VALID
    valid_table = workspace.table("valid_lines")
    quarantine_table = workspace.table("quarantined_lines")
    run_concurrently(
        spark,
        lambda: valid_table.save(
            checked_df.filter(is_valid).drop("verdict"), overwrite=True
        ),
        # Few lines are invalid, so rebalance to avoid writing one small file per task.
        lambda: quarantine_table.save(
            checked_df.filter(~is_valid).hint("rebalance"), overwrite=True
        ),
    )
    saved_df = (
        valid_table.read()
        .withColumn("verdict", lit(quality.VALID))
        .unionByName(quarantine_table.read())
    )
    return saved_df.groupBy("vendorname", "verdict").agg(
        count("*").alias("num_of_rows")
    )


CLAIM_VALIDATION_SQL = """
SELECT vendorname,
       CASE WHEN coalesce(patient_id, '') = '' THEN 'no_patient'
            WHEN service_from_date IS NULL THEN 'no_date'
            WHEN service_from_date <= DATE '1900-01-01' THEN 'bad_date'
            WHEN service_from_date > vendor_received_date THEN 'bad_date'
            WHEN service_to_date < service_from_date THEN 'reversed_dates'
            WHEN coalesce(diagnosis_code_1, '') = '' THEN 'no_diagnosis'
            WHEN NOT regexp_full_match(diagnosis_code_1, '[A-Z0-9.]+') THEN 'bad_diagnosis'
            ELSE 'valid' END AS verdict,
       count(*) AS num_of_rows
FROM mx_claims GROUP BY ALL
"""


def claim_line_upsert(
    spark: SparkSession,
    data_dir: Claims,
    *,
    since: str = "2021-01-01",
    workspace: Workspace | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert a folder's claim lines into a table and return the latest version of each line.

    Vendors resend lines to correct them, so the most recently received version takes precedence.
    Every line in the folder is merged regardless of its received date; ``since`` only splits the
    first run into an initial load and an incremental merge. Lines with a null key column are
    quarantined in ``unkeyed_lines``.

    Merges only append to ``line_versions``, so they can be interrupted, retried or run out of
    order. If ``compact`` is set, the table is then rewritten without its superseded versions.
    """
    workspace = workspace or Workspace.scratch(spark)
    medical_df = Study(spark, data_dir).medical
    is_new = deliveries.received_since(datetime.date.fromisoformat(since))
    versions_table = workspace.table("line_versions", bucket_by=deliveries.LINE_KEY)
    merged_table = MergedTable(versions_table, deliveries.latest_versions)
    quarantine_table = workspace.table("unkeyed_lines")

    def merge_lines() -> None:
        if versions_table.exists():
            merged_table.merge(medical_df)
        else:
            merged_table.merge(medical_df.filter(~is_new)).merge(
                medical_df.filter(is_new)
            )

    def quarantine_null_key_lines() -> None:
        if quarantine_table.exists():
            quarantine_table.append(
                deliveries.find_new_lines(
                    quarantine_table.read(), deliveries.null_key_lines(medical_df)
                )
            )
        else:
            quarantine_table.save(deliveries.null_key_lines(medical_df))

    run_concurrently(spark, merge_lines, quarantine_null_key_lines)
    if compact:
        merged_table.compact()
    return merged_table.read()


CLAIM_LINE_UPSERT_SQL = f"""
SELECT {", ".join(deliveries.LINE_KEY + deliveries.LINE_VALUES)} FROM mx_claims
WHERE vendorname || vendor_claim_number || service_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vendorname, vendor_claim_number, service_number
    ORDER BY vendor_received_date DESC NULLS LAST, patient_id DESC NULLS LAST,
             service_from_date DESC NULLS LAST, diagnosis_code_1 DESC NULLS LAST,
             diagnosis_code_2 DESC NULLS LAST, total_claim_charge_amount_vendor DESC NULLS LAST
) = 1
"""


def claim_header_table(
    spark: SparkSession,
    data_dir: Claims,
    *,
    workspace: Workspace | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save one row per medical claim from its latest submission, parsing the charge to a number.

    Every line repeats its claim's total, so charges can only be summed at this grain. A submission
    is the lines of a claim that share a received date, with null dates ordered first. Reversals are
    negative. ``has_conflict`` flags a submission with multiple patient ids or amounts, in which case
    the maximum is kept. Lines with a null vendor or claim number go to ``unclaimed_lines``.
    """
    workspace = workspace or Workspace.scratch(spark)
    medical_df = Study(spark, data_dir).medical
    header_table = workspace.table("claim_header_table")
    quarantine_table = workspace.table("unclaimed_lines")
    # If only one of the tables exists, an earlier run was interrupted, so rebuild both.
    overwrite = overwrite or header_table.exists() != quarantine_table.exists()
    run_concurrently(
        spark,
        lambda: header_table.save(deliveries.claim_headers(medical_df), overwrite),
        lambda: quarantine_table.save(
            deliveries.null_key_lines(medical_df, linkage.CLAIM_KEY), overwrite
        ),
    )
    return header_table.read()


_AMOUNT = r"[0-9]{1,12}(\.[0-9]{1,2})?"
CLAIM_HEADER_TABLE_SQL = rf"""
WITH ranked AS (
    SELECT *, translate(total_claim_charge_amount_vendor, ' ,$', '') AS bare, dense_rank() OVER (
        PARTITION BY vendorname, vendor_claim_number ORDER BY vendor_received_date NULLS FIRST
    ) AS num_of_submissions
    FROM mx_claims WHERE vendorname || vendor_claim_number IS NOT NULL
),
latest AS (
    SELECT *, if(regexp_full_match(bare, '-?{_AMOUNT}|\({_AMOUNT}\)'),
                 try_cast(translate(bare, '()', '-') AS DECIMAL(38, 2)), NULL) AS charge
    FROM ranked QUALIFY
    num_of_submissions = max(num_of_submissions) OVER (PARTITION BY vendorname, vendor_claim_number)
)
SELECT vendorname, vendor_claim_number, num_of_submissions, vendor_received_date,
       max(patient_id) AS patient_id, min(service_from_date) AS first_service_date,
       max(service_from_date) AS last_service_date, count(DISTINCT service_number) AS num_of_lines,
       max(charge) AS total_charge,
       count(DISTINCT patient_id) > 1 OR count(DISTINCT charge) > 1 AS has_conflict
FROM latest GROUP BY 1, 2, 3, 4
"""


def refresh_progression(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    since: str = "2021-01-01",
    workspace: Workspace | None = None,
    compact: bool = False,
) -> DataFrame:
    """Incrementally refresh the progression intervals from a folder's claims and report changes.

    Every line is merged, and the result matches a full rebuild from all ingested claims, even when
    a late-arriving claim changes a patient's dates. ``change_kind`` is 'inserted', 'updated' or
    'unchanged', relative to all stored data except the folder's lines received on or after
    ``since``, so a rerun returns the same result.

    Each delivery appends its own earliest dates to ``progression_dates`` without rewriting existing
    rows. If ``compact`` is set, all earlier deliveries are then compacted into one.
    """
    line_dates_df = deliveries.line_dates(Study(spark, data_dir, codes).marked_lines())
    is_new = deliveries.received_since(datetime.date.fromisoformat(since))
    earliest_df = materialize(deliveries.earliest_dates(line_dates_df, is_new))
    baseline_df = earliest_df.filter("NOT delivery")
    incremental_df = earliest_df.filter("delivery")
    delivery_id = deliveries.delivery_fingerprint(incremental_df)

    dates_table = (workspace or Workspace.scratch(spark)).table(
        "progression_dates", bucket_by=["patient_id"]
    )
    delivery_group = when(col("delivery") == delivery_id, delivery_id)
    merged_table = MergedTable(
        dates_table, lambda df: deliveries.earliest_dates(df, delivery_group)
    )
    merged_table.merge(baseline_df.withColumn("delivery", lit(None)))
    merged_table.merge(incremental_df.withColumn("delivery", lit(delivery_id)))
    if compact:
        merged_table.compact()
    return deliveries.progression_changes(dates_table.read(), delivery_id)


PROGRESSION_REFRESH_SQL = f"""{STUDY_CTES_SQL},
first_build AS (
    SELECT patient_id, min(service_from_date) AS old_index,
           min(service_from_date) FILTER (metastatic) AS old_metastasis
    FROM cohort WHERE coalesce(vendor_received_date < DATE '2021-01-01', true) GROUP BY ALL
)
SELECT patient_id, index_date AS first_diagnosis_date, metastasis_date AS secondary_diagnosis_date,
       gap_months::DECIMAL(38, 2) AS month_difference,
       CASE WHEN old_metastasis IS NULL THEN 'inserted'
            WHEN old_index = index_date AND old_metastasis = metastasis_date THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM patients LEFT JOIN first_build USING (patient_id) WHERE metastasis_date IS NOT NULL
"""


def link_patient_ids(spark: SparkSession, data_dir: Claims) -> DataFrame:
    """Map each patient id to a ``person_id``, so that a patient whose id changed is counted once.

    Two ids are linked if a vendor sent the same claim number under both, and links are transitive.
    The ``person_id`` is the smallest patient id in each connected component.
    """
    return linkage.link_patients(Study(spark, data_dir).medical)


PATIENT_ID_LINKAGE_SQL = """
WITH RECURSIVE ids AS (
    SELECT DISTINCT vendorname, vendor_claim_number, patient_id FROM mx_claims
    WHERE patient_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.patient_id AS here, b.patient_id AS there
    FROM ids a JOIN ids b USING (vendorname, vendor_claim_number)
),
reached(patient_id, other) AS (
    SELECT patient_id, patient_id FROM ids
    UNION SELECT patient_id, there FROM reached JOIN links ON other = here
)
SELECT patient_id, min(other) AS person_id, count(DISTINCT other) AS num_of_ids
FROM reached GROUP BY ALL
"""
