"""Streaming jobs that incrementally update tables as claim files arrive.

Each job processes new files and returns its table. Rerunning in the same workspace resumes from
the checkpoint. If ``every`` is set to a trigger interval (such as '10 minutes'), the job polls for
files until it is stopped. Patient state tables gain one row per updated patient per micro-batch;
``compact`` removes superseded rows before the stream starts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimtrail.codes import THYROID, StudyCodes
from claimtrail.operators.cohort import flag_metastatic
from claimtrail.operators.therapy import therapy_rows
from claimtrail.plans.funnel import PROGRESSION_INTERVALS_SQL
from claimtrail.plans.terms import STUDY_CTES_SQL, Study
from claimtrail.sources.claims import Claims
from claimtrail.sources.workspace import Workspace
from claimtrail.streaming import lines, patients
from claimtrail.streaming.feed import Feed


def _run_feed(
    feed: Feed,
    name: str,
    workspace: Workspace | None,
    every: str | None,
    **layout: Sequence[str],
) -> DataFrame:
    workspace = workspace or Workspace.scratch(feed.changes.sparkSession)
    table = workspace.table(name, **layout)
    feed.start(table, workspace.folder(f"checkpoints/{name}"), every).awaitTermination()
    return feed.current(table.read())


def _run_list_feed(
    feed: Feed, name: str, workspace: Workspace | None, every: str | None, compact: bool
) -> DataFrame:
    layout = {"bucket_by": ["patient_id"]}
    if compact and workspace and (table := workspace.table(name, **layout)).exists():
        table.rewrite(patients.latest_states)
    return _run_feed(feed, name, workspace, every, **layout)


def stream_cohort_ingest(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append broad cohort lines from incoming files to a table, with a metastatic flag.

    Lines are deduplicated against the table on all columns, no matter how late they arrive.
    Only exact duplicates are dropped.
    """
    study = Study(spark, data_dir, codes, streaming=True)
    feed = lines.build_distinct_lines_feed(
        flag_metastatic(study.broad_lines(), study.metastatic_codes)
    )
    return _run_feed(
        feed,
        "live_cohort_lines",
        workspace,
        every,
        partition_by=[lines.PARTITION_COLUMN],
    )


STREAM_COHORT_INGEST_SQL = f"""{STUDY_CTES_SQL}
SELECT DISTINCT *,
       coalesce(diagnosis_code_2 IN (FROM metastatic_codes), false)::INT AS secondary_diagnosis
FROM broad
"""


def stream_progression(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    months: int = 6,
    workspace: Workspace | None = None,
    every: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Incrementally update the list of patients in the last funnel stage as files arrive.

    A late-arriving claim can move the index date or metastasis date earlier, so patients may be
    added, updated or removed.
    """
    study = Study(spark, data_dir, codes, streaming=True)
    feed = patients.build_progressed_patients_feed(study.marked_lines(), months)
    return _run_list_feed(feed, "live_progression_states", workspace, every, compact)


STREAM_PROGRESSION_SQL = (
    f"SELECT * FROM ({PROGRESSION_INTERVALS_SQL}) WHERE month_difference > 6"
)


def stream_monthly_patients(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    workspace: Workspace | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update cohort line and patient counts per service month as files arrive.

    Patient counts are exact, and months are never finalized: a claim that arrives years late is
    still counted in its service month.
    """
    feed = patients.build_monthly_counts_feed(
        Study(spark, data_dir, codes, streaming=True).cohort_lines()
    )
    return _run_feed(feed, "live_monthly_counts", workspace, every)


STREAM_MONTHLY_PATIENTS_SQL = f"""{STUDY_CTES_SQL}
SELECT date_trunc('month', service_from_date)::DATE AS month_start, count(*) AS num_of_lines,
       count(DISTINCT patient_id) AS num_of_patients
FROM cohort WHERE service_from_date IS NOT NULL GROUP BY 1
"""


def stream_treated_metastatic(
    spark: SparkSession,
    data_dir: Claims,
    *,
    codes: StudyCodes = THYROID,
    since_year: int = 2017,
    workspace: Workspace | None = None,
    every: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Incrementally update the ``treated_metastatic`` list as medical and pharmacy files arrive.

    The metastatic line and the therapy fill may arrive in either order, with any delay between
    them. Each row includes the earliest date of each event.
    """
    study = Study(spark, data_dir, codes, streaming=True)
    therapy_fills = therapy_rows(study.pharmacy, study.therapies)
    feed = patients.build_treated_patients_feed(
        study.metastatic_lines(), therapy_fills, since_year
    )
    return _run_list_feed(feed, "live_treatment_states", workspace, every, compact)


STREAM_TREATED_METASTATIC_SQL = f"""{STUDY_CTES_SQL}
SELECT * FROM (
    SELECT patient_id, min(service_from_date) AS first_qualifying_date
    FROM cohort WHERE metastatic AND year(service_from_date) >= 2017 GROUP BY ALL
) JOIN (
    SELECT patient_id, min(date_of_service) AS first_fill_date FROM therapy_rows GROUP BY ALL
) USING (patient_id)
"""
