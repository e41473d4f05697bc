"""Jobs that run on the saved study tables: reporting and vendor feed withdrawal."""

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from claimtrail.codes import THYROID, StudyCodes
from claimtrail.functions import matches_any
from claimtrail.operators import counts, deliveries, progression, therapy
from claimtrail.operators.cohort import filter_by_codes
from claimtrail.plans import audits, diagnoses, funnel, incidence, treatment
from claimtrail.plans.saved import SavedStudy
from claimtrail.plans.terms import BASE_TABLE, STUDY_CTES_SQL, Study
from claimtrail.sources.claims import Claims
from claimtrail.sources.workspace import Workspace, materialize


def study_report(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
    storage_format: str = "parquet",
    medical_table: str | None = None,
    pharmacy_table: str | None = None,
    code_sets_table: str | None = None,
) -> DataFrame:
    """Compute the study metrics from the five saved tables, building them first if needed.

    Each ``report`` is named after the job that computes the same metric from the raw claims, and
    has one row per ``year`` and ``item``, both nullable. Once the tables are saved, in any Spark
    ``storage_format``, the claims are not read again. Tables built with different code lists raise
    ``ValueError``. Inputs given as ``database.table`` are read from the catalog.
    """
    if not set(codes.early) <= set(codes.broad):
        raise ValueError("The broad code list must include the early one")
    input_tables = {
        "mx_claims": medical_table,
        "rx_claims": pharmacy_table,
        "code_sets": code_sets_table,
    }
    study = Study(spark, data_dir, codes, named=input_tables)
    tables = SavedStudy.of(study, workspace, storage_format=storage_format).build_all()
    broad_lines = tables[BASE_TABLE]
    index_lines = tables["first_diagnosis_table"]
    medical = tables["flagged_medical_table"]
    pharmacy = tables["flagged_pharmacy_table"]
    year = F.year("service_from_date").alias("year")

    def count_by_code(
        lines: DataFrame, code_column: str, *group_by: Column
    ) -> DataFrame:
        return counts.count_patients(lines, *group_by, col(code_column).alias("item"))

    def unpivot_counts(df: DataFrame) -> DataFrame:
        return df.unpivot([], None, "item", "num_of_patients")

    metastatic_candidates = broad_lines.filter(
        matches_any("diagnosis_code_2", codes.metastatic_patterns)
    )
    procedures_by_year = count_by_code(index_lines, "procedure_code", year)
    # A patient's index lines share one date, so summing across years does not double count.
    procedure_totals = procedures_by_year.groupBy("item").agg(
        F.sum("num_of_patients").alias("num_of_patients")
    )
    patients = _medical_facts(medical)
    stage_counts = progression.funnel_counts(patients)
    # The latest metastatic date is enough to tell if a patient has such a line since a given year.
    latest_metastatic = patients.withColumnRenamed(
        "last_metastatic_date", "service_from_date"
    )
    treated_counts = therapy.count_treated(
        latest_metastatic,
        therapy.therapy_rows(pharmacy, study.therapies),
        per_patient=True,
    )
    reports = {
        "yearly_patients": counts.active_patients(
            filter_by_codes(broad_lines, codes.early)
        ),
        "yearly_new_patients": counts.active_patients(index_lines),
        "yearly_new_patients_by_code": count_by_code(
            index_lines, "diagnosis_code_1", year
        ),
        "index_procedures": procedure_totals,
        "index_procedures_by_year": procedures_by_year,
        "metastatic_code_profile": count_by_code(
            metastatic_candidates, "diagnosis_code_2"
        ),
        "patient_funnel": stage_counts.withColumnRenamed("stage", "item"),
        "flag_counts_mx": unpivot_counts(
            progression.count_flags(patients, per_patient=True)
        ),
        "flag_counts_rx": unpivot_counts(
            progression.count_flags(pharmacy).drop("num_both")
        ),
        "treated_metastatic": unpivot_counts(treated_counts),
    }
    labelled_reports = [
        df.withColumn("report", lit(name)) for name, df in reports.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_reports
    )
    return combined.select("report", "year", "item", "num_of_patients")


def _medical_facts(medical: DataFrame) -> DataFrame:
    """Aggregate the flagged medical lines to one materialized row per patient for the report."""
    metastatic_date = when(col("secondary_diagnosis") == 1, col("service_from_date"))
    latest_date = F.max(metastatic_date).alias("last_metastatic_date")
    return materialize(
        progression.patient_milestones(
            medical, latest_date, *progression.flag_aggregates()
        )
    )


_PER_COLUMN = "UNPIVOT (num_of_patients FOR item IN (COLUMNS(*)))"
STUDY_REPORT_SQL = f"""
SELECT 'yearly_patients' AS report, year, NULL::TEXT AS item, num_of_patients
FROM ({incidence.YEARLY_PATIENTS_SQL})
UNION ALL SELECT 'yearly_new_patients', year, NULL, num_of_new_patients
FROM ({incidence.YEARLY_NEW_PATIENTS_SQL})
UNION ALL SELECT 'yearly_new_patients_by_code', * FROM ({incidence.YEARLY_NEW_PATIENTS_BY_CODE_SQL})
UNION ALL SELECT 'index_procedures', NULL, * FROM ({incidence.INDEX_PROCEDURES_SQL})
UNION ALL SELECT 'index_procedures_by_year', * FROM ({incidence.INDEX_PROCEDURES_BY_YEAR_SQL})
UNION ALL SELECT 'metastatic_code_profile', NULL, * FROM ({diagnoses.METASTATIC_CODE_PROFILE_SQL})
UNION ALL SELECT 'patient_funnel', NULL, stage, num_of_patients FROM ({funnel.PATIENT_FUNNEL_SQL})
UNION ALL SELECT 'flag_counts_mx', NULL, * FROM ({audits.FLAG_COUNTS_MX_SQL}) {_PER_COLUMN}
UNION ALL SELECT 'flag_counts_rx', NULL, * FROM ({audits.FLAG_COUNTS_RX_SQL}) {_PER_COLUMN}
UNION ALL SELECT 'treated_metastatic', NULL, *
FROM ({treatment.TREATED_METASTATIC_SQL}) {_PER_COLUMN}
"""


def feed_withdrawal(
    spark: SparkSession,
    data_dir: Claims,
    *,
    vendor: str = "feed_dune",
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Delete a ``vendor``'s medical lines from the five saved tables and return affected patients.

    The resulting tables match a rebuild without those lines; the raw claims are not modified. A
    patient is 'removed' if they have no remaining cohort lines, and 'redated' if their index or
    metastasis date changed or became null. Affected patients are saved before any table is
    modified, so the job is idempotent and safe to rerun after an interruption.
    """
    saved_study = SavedStudy.of(Study(spark, data_dir, codes), workspace)
    pharmacy_table_existed = saved_study.workspace.table(
        "flagged_pharmacy_table"
    ).exists()
    tables = saved_study.build_all()
    medical = tables["flagged_medical_table"]
    pharmacy = tables["flagged_pharmacy_table"]
    is_withdrawn = col("vendorname").eqNullSafe(vendor)
    audit_table = saved_study.workspace.table(
        f"withdrawal_{hashlib.sha256(vendor.encode()).hexdigest()[:12]}"
    )
    has_vendor_lines = not tables[BASE_TABLE].filter(is_withdrawn).isEmpty()
    if has_vendor_lines or not audit_table.exists():
        affected_patients = deliveries.withdrawal_effects(
            medical, pharmacy, is_withdrawn
        )
        audit_table.save(
            affected_patients, overwrite=audit_table.exists(), notes={"vendor": vendor}
        )
    if has_vendor_lines:
        saved_study.workspace.table(BASE_TABLE).rewrite(
            lambda lines: lines.filter(~is_withdrawn)
        )
        # Rebuild a pharmacy table from an earlier run from source, as new claims may have arrived.
        saved_study.build_all(
            flagged_fills=None if pharmacy_table_existed else pharmacy
        )
    return audit_table.read()


FEED_WITHDRAWAL_SQL = f"""{STUDY_CTES_SQL},
remaining AS (
    SELECT patient_id, true AS stays, min(service_from_date) AS new_index_date,
           min(service_from_date) FILTER (metastatic) AS new_metastasis_date
    FROM cohort WHERE vendorname IS DISTINCT FROM 'feed_dune' GROUP BY patient_id
)
SELECT patient_id, if(stays, 'redated', 'removed') AS change_kind,
       index_date AS old_index_date, new_index_date,
       metastasis_date AS old_metastasis_date, new_metastasis_date,
       if(stays, 0, (SELECT count(*) FROM rx_claims r WHERE r.patient_id = p.patient_id))
           AS num_of_fills_removed
FROM patients p LEFT JOIN remaining USING (patient_id)
WHERE stays IS NULL OR index_date IS DISTINCT FROM new_index_date
   OR metastasis_date IS DISTINCT FROM new_metastasis_date
"""
