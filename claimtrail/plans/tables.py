"""Jobs that build, update and export the study's tables.

Each job reads back and returns the data it wrote. Unless noted otherwise, an existing workspace
table is replaced only if ``overwrite`` is set.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from claimtrail.codes import THYROID, StudyCodes
from claimtrail.functions import as_flag
from claimtrail.operators import cohort, progression
from claimtrail.operators.skew import cluster_by_keys
from claimtrail.plans.funnel import PROGRESSION_INTERVALS_SQL
from claimtrail.plans.saved import SavedStudy
from claimtrail.plans.terms import BASE_TABLE, STUDY_CTES_SQL, Study
from claimtrail.session import run_concurrently
from claimtrail.sources import files
from claimtrail.sources.claims import Claims, ClaimsFolder
from claimtrail.sources.schemas import (
    BILLING_SCHEMA,
    SERVICE_DATE_COLUMNS,
    TABLE_SCHEMAS,
)
from claimtrail.sources.tables import register_table
from claimtrail.sources.workspace import Workspace


def register_claims_table(
    spark: SparkSession, data_dir: Claims, *, workspace: Workspace | None = None
) -> DataFrame:
    """Register the medical claim files in the catalog so they can be queried with SQL.

    ``medical_claims`` is an external table of the billing columns; the clinical columns are not
    exposed. Registration is idempotent and does not copy or modify data.
    """
    table_name = (workspace or Workspace.scratch(spark)).table_name("medical_claims")
    register_table(
        spark,
        table_name,
        BILLING_SCHEMA,
        ClaimsFolder.of(spark, data_dir).location("mx_claims"),
    )
    return spark.table(table_name)


REGISTER_CLAIMS_TABLE_SQL = f"SELECT {', '.join(BILLING_SCHEMA)} FROM mx_claims"


def build_file_inventory(
    spark: SparkSession, data_dir: Claims, *, table: str = "mx_claims"
) -> DataFrame:
    """Return the size in bytes and row count of each data file in an input table.

    Use it to reconcile a delivery, or to find small or oversized files that slow down scans.
    Files without rows are not listed.
    """
    return files.list_data_files(ClaimsFolder.of(spark, data_dir).read(table))


def cluster_claims_by_patient(
    spark: SparkSession,
    data_dir: Claims,
    *,
    folder: str = "clustered",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Copy the input to a new ``folder``, clustered by patient, to speed up repeated analyses.

    Claims arrive in delivery order, so each patient spans many files and map-side aggregation has
    little effect. Any job can use the copy as its ``data_dir`` and produce the same result with
    less I/O and shuffling. Returns the row count of each copied table.
    """
    source = ClaimsFolder.of(spark, data_dir)
    target = ClaimsFolder(spark, (workspace or Workspace.scratch(spark)).folder(folder))

    def copy_table(table: str) -> DataFrame:
        df = source.read(table)
        if table in SERVICE_DATE_COLUMNS:
            df = cluster_by_keys(df, ["patient_id"], [SERVICE_DATE_COLUMNS[table]])
        df.write.parquet(target.location(table))
        agg_exprs = [lit(table).alias("table_name"), count("*").alias("num_of_rows")]
        return target.read(table).agg(*agg_exprs)

    copy_tasks = [partial(copy_table, table) for table in source.tables()]
    return reduce(DataFrame.union, run_concurrently(spark, *copy_tasks))


CLUSTERED_CLAIMS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS num_of_rows FROM {table}"
    for table in TABLE_SCHEMAS
)


def cohort_table(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save the broad cohort lines as the base table, so downstream jobs avoid a full claims scan.

    Every line whose primary diagnosis is on either cohort code list is kept unchanged, including
    duplicates and lines with a null patient id or date.
    """
    study = Study(spark, data_dir, codes)
    return (
        SavedStudy.of(study, workspace)
        .save(BASE_TABLE, study.broad_lines(), overwrite)
        .read()
    )


COHORT_TABLE_SQL = f"{STUDY_CTES_SQL} SELECT * FROM broad"


def first_diagnosis_table(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save the index lines: each patient's earliest broad cohort lines by service date.

    Ties and duplicates on that date are kept, so the table shows everything that was billed with
    the diagnosis. A line with a null patient id or date is never an index line.
    """
    saved_study = SavedStudy.of(Study(spark, data_dir, codes), workspace)
    return saved_study.save(
        "first_diagnosis_table", saved_study.study.index_lines(), overwrite
    ).read()


FIRST_DIAGNOSIS_TABLE_SQL = f"{STUDY_CTES_SQL} SELECT * FROM index_lines"


def flagged_medical_table(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save the cohort lines with two 0/1 flags that reduce most funnel queries to filters.

    ``first_diagnosis`` flags the lines on the patient's index date, and is 0 if the patient id or
    date is null. ``secondary_diagnosis`` flags the metastatic lines. No rows are added or dropped.
    """
    study = Study(spark, data_dir, codes)
    flagged_df = cohort.flag_medical(study.cohort_lines(), study.metastatic_codes)
    return (
        SavedStudy.of(study, workspace)
        .save("flagged_medical_table", flagged_df, overwrite)
        .read()
    )


FLAGGED_MEDICAL_TABLE_SQL = f"""{STUDY_CTES_SQL}
SELECT c.* EXCLUDE (metastatic),
       coalesce(c.service_from_date = p.index_date, false)::INT AS first_diagnosis,
       c.metastatic::INT AS secondary_diagnosis
FROM cohort c LEFT JOIN patients p ON c.patient_id = p.patient_id
"""


def flagged_pharmacy_table(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save the pharmacy lines of cohort patients with the same flag columns as the medical table.

    Here ``first_diagnosis`` flags the date of the patient's earliest fill of any drug, and
    ``secondary_diagnosis`` flags fills with a metastasis code. Pharmacy lines are not duplicated
    when a patient has multiple cohort lines.
    """
    study = Study(spark, data_dir, codes)
    flagged_df = cohort.flag_pharmacy(
        study.pharmacy, study.cohort_lines(), study.metastatic_codes
    )
    return (
        SavedStudy.of(study, workspace)
        .save("flagged_pharmacy_table", flagged_df, overwrite)
        .read()
    )


FLAGGED_PHARMACY_TABLE_SQL = f"""{STUDY_CTES_SQL}
SELECT *,
       (date_of_service IS NOT NULL AND rank() OVER (
           PARTITION BY patient_id ORDER BY date_of_service NULLS LAST
       ) = 1)::INT AS first_diagnosis,
       coalesce(diagnosis_code IN (FROM metastatic_codes), false)::INT AS secondary_diagnosis
FROM rx_claims SEMI JOIN patients USING (patient_id)
"""


def progression_table(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save the ``progression_intervals`` rows to one table and their patient ids to another.

    The table is created with an explicit schema and then loaded, so its types don't depend on the
    query. The ids in ``progression_patients`` are for joining to other data. Both tables are read
    back to check that their row counts match. An overwritten table keeps its old rows until the
    new write completes.
    """
    workspace = workspace or Workspace.scratch(spark)
    saved_study = SavedStudy(Study(spark, data_dir, codes), workspace)
    intervals_df = progression.intervals(saved_study.study.patients())
    table = workspace.table("progression_table")
    # A run interrupted before the load leaves an empty table, which is safe to overwrite.
    overwrite = overwrite or (table.exists() and table.read().isEmpty())
    if table.exists():
        table.save(intervals_df, overwrite)
    else:
        table.create(progression.INTERVAL_COLUMNS, overwrite).append(intervals_df)
    loaded_df = table.annotate(saved_study.code_lists("progression_table")).read()
    ids_table = workspace.table("progression_patients").save(
        loaded_df.select("patient_id"), overwrite
    )
    if ids_table.read().count() != loaded_df.count():
        raise RuntimeError(
            f"{ids_table.name} and {table.name} differ in size; is another job writing?"
        )
    return loaded_df


PROGRESSION_TABLE_SQL = PROGRESSION_INTERVALS_SQL


def full_study_run(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build the study's five tables, resuming any interrupted run in the workspace.

    Completed tables are reused unless ``overwrite`` forces a full rebuild. Tables that are
    partially written or older than the base table are rebuilt, and those built with different code
    lists are rejected. The raw medical claims are scanned once, for the base table; the other four
    are built from it concurrently. Returns the row and patient counts of each saved table.
    """
    tables = SavedStudy.of(Study(spark, data_dir, codes), workspace).build_all(
        overwrite
    )
    count_dfs = [
        df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("num_of_rows"),
            count_distinct("patient_id").alias("num_of_patients"),
        )
        for table_name, df in tables.items()
    ]
    return reduce(DataFrame.union, count_dfs)


FULL_STUDY_RUN_SQL = f"""{STUDY_CTES_SQL}
SELECT 'cohort_table' AS table_name, count(*) AS num_of_rows,
       count(DISTINCT patient_id) AS num_of_patients FROM broad
UNION ALL SELECT 'first_diagnosis_table', count(*), count(DISTINCT patient_id) FROM index_lines
UNION ALL SELECT 'flagged_medical_table', count(*), count(DISTINCT patient_id) FROM cohort
UNION ALL SELECT 'flagged_pharmacy_table', count(*), count(DISTINCT patient_id)
          FROM rx_claims SEMI JOIN patients USING (patient_id)
UNION ALL SELECT 'progression_table', count(*), count(DISTINCT patient_id)
          FROM patients WHERE metastasis_date IS NOT NULL
"""


def add_first_diagnosis_flag(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save a working copy of the broad cohort lines, then add and backfill a first-diagnosis flag.

    This shows how to add a column that depends on other rows to an existing table: the flag is 1
    on the patient's index lines. The copy keeps its name and stays readable throughout, and the
    source claims are not modified.
    """
    flag_col = "first_diagnosis_flag"
    table = (workspace or Workspace.scratch(spark)).table("cohort_working_copy")
    table.save(Study(spark, data_dir, codes).broad_lines(), overwrite).add_column(
        flag_col, "int"
    )
    return table.rewrite(
        lambda df: cohort.flag_days(df, cohort.first_dates(df), flag_col)
    ).read()


WORKING_COPY_FLAG_UPDATE_SQL = f"""{STUDY_CTES_SQL}
SELECT *, 1 AS first_diagnosis_flag FROM index_lines
UNION ALL SELECT *, 0 FROM broad ANTI JOIN broad_start USING (patient_id, service_from_date)
"""


def add_index_year_flag(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    year: int = 2020,
    workspace: Workspace | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save a working copy of the index lines, then add a flag for those in ``year``.

    The flag identifies that year's new patients. The saved copy keeps all its columns; the result
    contains only the patient id, service date and flag of each line.
    """
    flag_col = "first_diagnosis_flag"
    table = (workspace or Workspace.scratch(spark)).table(
        "first_diagnosis_working_copy"
    )
    table.save(Study(spark, data_dir, codes).index_lines(), overwrite).add_column(
        flag_col, "int"
    )
    table.update({flag_col: as_flag(F.year("service_from_date") == year)})
    return table.read().select("patient_id", "service_from_date", flag_col)


INDEX_YEAR_FLAG_UPDATE_SQL = f"""{STUDY_CTES_SQL}
SELECT patient_id, service_from_date, (year(service_from_date) = 2020)::INT AS first_diagnosis_flag
FROM index_lines
"""


def index_preview_copy(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    rows: int = 5,
    workspace: Workspace | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save up to ``rows`` index lines as a small preview table for testing changes.

    The selection is arbitrary, but each line falls on its patient's first diagnosis date as
    computed from the full dataset.
    """
    table = (workspace or Workspace.scratch(spark)).table("first_diagnosis_preview")
    return table.save(
        Study(spark, data_dir, codes).some_index_lines(rows), overwrite
    ).read()


def flat_export(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    leave_out: Sequence[str] = ("diagnosis_array",),
    folder: str = "cohort_flat",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Export the base table to a new ``folder`` for tools that can't read array columns.

    The base table is built first if it doesn't exist. All rows are exported. Columns in
    ``leave_out`` are dropped, and unknown column names are ignored. A base table built with
    different code lists is rejected.
    """
    saved_study = SavedStudy.of(Study(spark, data_dir, codes), workspace)
    base_table = saved_study.reuse(BASE_TABLE, saved_study.study.broad_lines)
    return files.export_parquet(
        base_table.scan(), saved_study.workspace.folder(folder), leave_out
    )


FLAT_EXPORT_SQL = f"{STUDY_CTES_SQL} SELECT * EXCLUDE (diagnosis_array) FROM broad"
