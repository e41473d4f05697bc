"""Build longitudinal patient histories: summaries, timelines, episodes and as-of joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    exists,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from claimtrail.arguments import require_range
from claimtrail.functions import Codes, ever, fold_runs, is_listed
from claimtrail.operators.cohort import drop_nulls, patient_ids

# Duplicate rows are restored in batches of this size to avoid building one very large array.
_COPIES_PER_BATCH = 10_000


def summarize_patients(
    medical: DataFrame, fills: DataFrame, cohort_codes: Codes, metastatic_codes: Codes
) -> DataFrame:
    """Return one row per cohort patient summarizing diagnosis, follow-up and therapy.

    Follow-up includes lines with any diagnosis, so the cohort is identified in the same scan. The
    set of visit dates is bounded by the date range and avoids a distinct count's second shuffle.
    """
    date = col("service_from_date")
    in_cohort = is_listed("diagnosis_code_1", cohort_codes)
    is_metastatic = in_cohort & is_listed("diagnosis_code_2", metastatic_codes)
    visits = (
        drop_nulls(medical, "patient_id")
        .groupBy("patient_id")
        .agg(
            ever(in_cohort).alias("in_cohort"),
            F.min(when(in_cohort, date)).alias("index_date"),
            F.min(when(is_metastatic, date)).alias("metastasis_date"),
            F.max(date).alias("last_service_date"),
            size(collect_set(date)).cast("bigint").alias("num_of_visit_days"),
        )
    )
    therapies = fills.groupBy("patient_id").agg(
        F.min("fill_date").alias("first_therapy_date"),
        count_distinct("therapy").alias("num_of_therapies"),
    )
    return (
        visits.filter("in_cohort")
        .drop("in_cohort")
        .join(therapies, "patient_id", "left")
        .fillna({"num_of_therapies": 0})
    )


def build_timeline(cohort: DataFrame, fills: DataFrame) -> DataFrame:
    """Number the distinct diagnosis, metastasis and therapy events of each indexed patient."""

    def build_event(event_type: str, code: Column) -> Column:
        return struct(lit(event_type).alias("event_type"), code.alias("code"))

    site_code = when(col("secondary_diagnosis") == 1, col("diagnosis_code_2"))
    medical_events = drop_nulls(cohort, "patient_id", "service_from_date").select(
        "patient_id",
        col("service_from_date").alias("event_date"),
        inline(
            array(
                build_event("diagnosis", col("diagnosis_code_1")),
                build_event("metastasis", site_code),
            )
        ),
    )
    therapy_events = fills.select("patient_id", "fill_date", lit("therapy"), "therapy")
    events = drop_nulls(medical_events, "code").union(therapy_events).distinct()

    event_window = Window.partitionBy("patient_id").orderBy(
        "event_date", "event_type", "code"
    )
    unbounded_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    index_date = F.min(when(col("event_type") == "diagnosis", col("event_date"))).over(
        unbounded_window
    )
    numbered_events = events.select(
        "patient_id",
        row_number().over(event_window).alias("event_no"),
        "event_date",
        "event_type",
        "code",
        datediff("event_date", index_date).alias("days_from_index"),
        datediff("event_date", lag("event_date").over(event_window)).alias(
            "days_from_previous"
        ),
    )
    return drop_nulls(numbered_events, "days_from_index")


def metastatic_outlook(cohort: DataFrame) -> DataFrame:
    """Return the count and earliest date of metastatic lines on or after each patient visit date.

    A running total in descending date order avoids a self-join of each line to all later lines.
    """
    daily_counts = (
        drop_nulls(cohort, "patient_id", "service_from_date")
        .groupBy("patient_id", "service_from_date")
        .agg(F.sum("secondary_diagnosis").alias("lines"))
    )
    lookahead_window = Window.partitionBy("patient_id").orderBy(
        desc("service_from_date")
    )
    metastatic_date = when(col("lines") > 0, col("service_from_date"))
    return daily_counts.select(
        "patient_id",
        "service_from_date",
        F.sum("lines").over(lookahead_window).alias("num_of_later_lines"),
        F.min(metastatic_date).over(lookahead_window).alias("next_metastatic_date"),
    )


def fixed_episodes(cohort: DataFrame, length_days: int = 180) -> DataFrame:
    """Build episodes of ``length_days``, each starting at the first visit after the last ends."""
    require_range("length_days", length_days, 1)

    def is_in_episode(episode: Column, day: Column) -> Column:
        return datediff(day, episode["start_date"]).between(0, length_days - 1)

    def start_episode(day: Column) -> Column:
        return struct(day.alias("start_date"), lit(1).cast("bigint").alias("visits"))

    def extend_episode(episode: Column, _day: Column) -> Column:
        return episode.withField("visits", episode["visits"] + 1)

    date = col("service_from_date")
    visit_dates = (
        drop_nulls(cohort, "patient_id", "service_from_date")
        .groupBy("patient_id")
        .agg(
            sort_array(collect_set(date)).alias("days"),
            collect_set(when(col("secondary_diagnosis") == 1, date)).alias(
                "metastatic_days"
            ),
        )
    )
    episodes = posexplode(
        fold_runs(col("days"), start_episode, is_in_episode, extend_episode)
    )
    episode = col("episode")
    return visit_dates.select("*", episodes.alias("index", "episode")).select(
        "patient_id",
        (col("index") + 1).alias("episode_no"),
        "episode.start_date",
        episode["visits"].alias("num_of_visit_days"),
        exists("metastatic_days", lambda day: is_in_episode(episode, day)).alias(
            "has_metastasis"
        ),
    )


def active_periods(lines: DataFrame, max_gap_days: int = 365) -> DataFrame:
    """Sessionize each patient's lines, splitting at ``service_date`` gaps over ``max_gap_days``.

    Such a gap can't occur within a bucket of ``max_gap_days + 1`` days, so only each bucket's
    first and last dates are shuffled.
    """
    require_range("max_gap_days", max_gap_days, 0)
    date_bucket = floor(unix_date("service_date") / (max_gap_days + 1)).alias("block")
    bucket_window = Window.partitionBy("patient_id").orderBy("block")
    return (
        lines.groupBy("patient_id", date_bucket)
        .agg(
            F.min("service_date").alias("start_date"),
            F.max("service_date").alias("end_date"),
            count("*").alias("lines"),
        )
        .withColumn("gap", datediff("start_date", lag("end_date").over(bucket_window)))
        .withColumn("breaks", count_if(col("gap") > max_gap_days).over(bucket_window))
        .groupBy("patient_id", (col("breaks") + 1).cast("int").alias("period_no"))
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("lines").alias("num_of_lines"),
        )
    )


def backfill_diagnosis(
    fills: DataFrame, medical: DataFrame, max_age_days: int = 180
) -> DataFrame:
    """Add ``source_date`` and ``diagnosis_code`` from the latest visit within ``max_age_days``.

    This is an as-of join: visits and fills are unioned, and the latest diagnosis is forward-filled
    per patient. If a date has several primary diagnoses, the smallest code is used.
    """
    keys = ["patient_id", "date_of_service"]
    visits = drop_nulls(medical, "diagnosis_code_1").select(
        "patient_id",
        col("service_from_date").alias("date_of_service"),
        col("diagnosis_code_1").alias("code"),
    )
    # Collapse duplicate fills into one row with a ``copies`` count to avoid joining back later.
    timeline = (
        drop_nulls(visits.unionByName(fills, allowMissingColumns=True), *keys)
        .groupBy(*fills.columns)
        .agg(F.min("code").alias("code"), count_if(isnull("code")).alias("copies"))
        .join(patient_ids(fills), "patient_id", "left_semi")
    )
    visit = struct(
        col("date_of_service").alias("source_date"), col("code").alias("diagnosis_code")
    )
    as_of_window = Window.partitionBy("patient_id").orderBy("date_of_service")
    is_recent = datediff("date_of_service", "visit.source_date") <= max_age_days
    batch_offsets = sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_BATCH))
    copy_indices = sequence(
        lit(1), least(col("copies") - col("done"), lit(_COPIES_PER_BATCH))
    )
    backfilled = (
        timeline.withColumn(
            "visit", F.max(when(isnotnull("code"), visit)).over(as_of_window)
        )
        .filter(col("copies") > 0)
        .withColumn("visit", when(is_recent, col("visit")))
        .withColumn("done", explode(batch_offsets))
        .withColumn("copy", explode(copy_indices))
        .select(*fills.columns, "visit.*")
    )
    null_key_fills = fills.filter(isnull("patient_id") | isnull("date_of_service"))
    return backfilled.unionByName(null_key_fills, allowMissingColumns=True)
