"""Treatment patterns: therapy use, timing, sequencing, persistence and adherence.

``fills`` is always the output of ``therapy_fills``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_union,
    avg,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from claimtrail.arguments import require_range
from claimtrail.functions import Codes, ever, fold_runs, in_year_or_later
from claimtrail.operators.cohort import drop_nulls, patient_ids, filter_by_codes
from claimtrail.operators.survival import kaplan_meier


def therapy_rows(claims: DataFrame, therapies: Codes) -> DataFrame:
    """Filter claims to the listed therapies, keeping rows with a null id or date."""
    return filter_by_codes(claims, therapies, ["ndc_proprietaryname"])


def therapy_fills(pharmacy: DataFrame, therapies: Codes) -> DataFrame:
    """Return non-null ``patient_id``, ``fill_date``, ``therapy`` and nullable ``days_supply``."""
    return drop_nulls(
        therapy_rows(pharmacy, therapies), "patient_id", "date_of_service"
    ).select(
        "patient_id",
        col("date_of_service").alias("fill_date"),
        col("ndc_proprietaryname").alias("therapy"),
        "days_supply",
    )


def daily_therapy(fills: DataFrame) -> DataFrame:
    """Deduplicate fills by patient and date, keeping the therapy name that sorts first."""
    return fills.groupBy("patient_id", "fill_date").agg(
        F.min("therapy").alias("therapy")
    )


def count_treated(
    lines: DataFrame,
    rx_claims: DataFrame,
    since_year: int = 2017,
    per_patient: bool = False,
) -> DataFrame:
    """Count patients with a row in ``lines`` since ``since_year`` and a therapy in ``rx_claims``.

    Returns three counts: patients with any therapy claim, even one before the diagnosis; with one
    since ``since_year``; and with one that has no diagnosis code. Set ``per_patient`` if ``lines``
    is already deduplicated to the latest line per patient.
    """
    flags = {
        f"num_filled_since_{since_year}": in_year_or_later(
            "date_of_service", since_year
        ),
        "num_without_diagnosis": isnull("diagnosis_code"),
    }
    treated = rx_claims.groupBy("patient_id").agg(
        *(ever(c).alias(name) for name, c in flags.items())
    )
    recent_lines = lines.filter(in_year_or_later("service_from_date", since_year))
    candidates = (
        recent_lines.select("patient_id") if per_patient else patient_ids(recent_lines)
    )
    return treated.join(candidates, "patient_id").agg(
        count("*").alias("num_of_patients"),
        *(count_if(name).alias(name) for name in flags),
    )


def first_therapy(patients: DataFrame, fills: DataFrame) -> DataFrame:
    """Return the first fill on or after each non-null ``metastasis_date``, and days to therapy."""
    since_metastasis = col("fill_date") >= col("metastasis_date")
    first_fill = F.min(when(since_metastasis, struct("fill_date", "therapy")))
    return (
        drop_nulls(patients, "metastasis_date")
        .join(daily_therapy(fills), "patient_id", "left")
        .groupBy("patient_id", "metastasis_date")
        .agg(
            first_fill["fill_date"].alias("first_fill_date"),
            first_fill["therapy"].alias("therapy"),
            datediff(first_fill["fill_date"], "metastasis_date").alias(
                "days_to_therapy"
            ),
            ever(~since_metastasis).alias("treated_before"),
        )
    )


def quarterly_share(fills: DataFrame, cohort: DataFrame) -> DataFrame:
    """Compute cohort patients, new starts and share of treated patients per quarter and therapy.

    Each patient is flagged once per quarter, so summing the flags gives the distinct patient count.
    """
    quarter = trunc("fill_date", "quarter").alias("quarter_start")
    patient_quarters = (
        fills.select("patient_id", quarter, "therapy")
        .distinct()
        .join(patient_ids(cohort), "patient_id")
    )

    def is_first_row(within: str, order_by: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy("patient_id", within).orderBy(order_by)
            )
            == 1
        )

    num_treated = F.sum("marked").over(Window.partitionBy("quarter_start"))
    return (
        patient_quarters.withColumn(
            "start", is_first_row(within="therapy", order_by="quarter_start")
        )
        .withColumn("mark", is_first_row(within="quarter_start", order_by="therapy"))
        .groupBy("quarter_start", "therapy")
        .agg(
            count("*").alias("num_of_patients"),
            count_if("start").alias("num_of_starts"),
            count_if("mark").alias("marked"),
        )
        .withColumn("share", col("num_of_patients") / num_treated)
        .drop("marked")
    )


def therapy_lines(fills: DataFrame, regimen_days: int = 28) -> DataFrame:
    """Derive each patient's successive lines of therapy.

    A line's regimen is the set of therapies filled in its first ``regimen_days``. A later fill of
    any other therapy starts the next line, which includes all fills on that date. A treatment gap
    does not start a new line.
    """

    def start_line(day: Column) -> Column:
        return struct(
            day["fill_date"].alias("start_date"),
            day["fill_date"].alias("last_fill_date"),
            day["therapies"].alias("regimen"),
        )

    def is_in_line(line: Column, day: Column) -> Column:
        in_regimen_window = (
            datediff(day["fill_date"], line["start_date"]) < regimen_days
        )
        return in_regimen_window | (
            size(array_except(day["therapies"], line["regimen"])) == 0
        )

    def extend_line(line: Column, day: Column) -> Column:
        regimen = array_union(line["regimen"], day["therapies"])
        return line.withField("last_fill_date", day["fill_date"]).withField(
            "regimen", regimen
        )

    fill_histories = (
        fills.groupBy("patient_id", "fill_date")
        .agg(collect_set("therapy").alias("therapies"))
        .groupBy("patient_id")
        .agg(sort_array(collect_list(struct("fill_date", "therapies"))).alias("days"))
    )
    lines = posexplode(
        fold_runs(col("days"), start_line, is_in_line, extend_line)
    ).alias("index", "line")
    return fill_histories.select("patient_id", lines).select(
        "patient_id",
        (col("index") + 1).alias("line_no"),
        "line.start_date",
        "line.last_fill_date",
        array_join(sort_array("line.regimen"), "+").alias("regimen"),
    )


def count_regimen_switches(lines_of_therapy: DataFrame) -> DataFrame:
    """Compute patient counts and mean days to switch per line number and regimen transition."""
    patient_window = Window.partitionBy("patient_id").orderBy("line_no")
    switches = lines_of_therapy.select(
        "line_no",
        lag("regimen").over(patient_window).alias("from_regimen"),
        col("regimen").alias("to_regimen"),
        datediff("start_date", lag("start_date").over(patient_window)).alias("days"),
    )
    return (
        drop_nulls(switches, "from_regimen")
        .groupBy("line_no", "from_regimen", "to_regimen")
        .agg(
            count("*").alias("num_of_patients"),
            avg("days").alias("mean_days_to_switch"),
        )
    )


def billing_channels(
    medical: DataFrame, pharmacy: DataFrame, therapies: Codes
) -> DataFrame:
    """Count each therapy's patients by billing channel: pharmacy only, medical only or both."""

    def select_therapy_claims(claims: DataFrame, is_medical: bool) -> DataFrame:
        return drop_nulls(therapy_rows(claims, therapies), "patient_id").select(
            "patient_id",
            col("ndc_proprietaryname").alias("therapy"),
            lit(is_medical).alias("medical"),
        )

    return (
        select_therapy_claims(medical, True)
        .union(select_therapy_claims(pharmacy, False))
        .groupBy("patient_id", "therapy")
        .agg(bool_or("medical").alias("some"), bool_and("medical").alias("only"))
        .groupBy("therapy")
        .agg(
            count_if(~col("some")).alias("num_pharmacy_only"),
            count_if("only").alias("num_medical_only"),
            count_if(col("some") & ~col("only")).alias("num_both"),
        )
    )


def count_pathways(fills: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the patients in ``lines`` per treatment pathway (therapies ordered by first fill)."""
    ordered_therapies = sort_array(collect_list(struct("first_fill", "therapy")))[
        "therapy"
    ]
    return (
        fills.groupBy("patient_id", "therapy")
        .agg(F.min("fill_date").alias("first_fill"))
        .groupBy("patient_id")
        .agg(ordered_therapies.alias("therapies"))
        .join(patient_ids(lines), "patient_id")
        .groupBy(
            array_join("therapies", ">").alias("pathway"),
            size("therapies").alias("num_of_therapies"),
        )
        .agg(count("*").alias("num_of_patients"))
    )


def _daily_supplies(fills: DataFrame) -> DataFrame:
    """Deduplicate fills by patient, therapy and date, keeping the largest positive ``supply``."""
    return (
        fills.filter(col("days_supply") >= 1)
        .groupBy("patient_id", "therapy", "fill_date")
        .agg(F.max("days_supply").alias("supply"))
    )


def continuous_use(fills: DataFrame, max_gap_days: int = 60) -> DataFrame:
    """Build treatment episodes per patient and therapy, split at supply gaps over ``max_gap_days``.

    Leftover supply isn't carried over, but a long fill may outlast later short ones.
    """
    fill_window = Window.partitionBy("patient_id", "therapy").orderBy("fill_date")
    covered_until = F.max("last_day").over(
        fill_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _daily_supplies(fills)
        .withColumn("last_day", date_add("fill_date", col("supply") - 1))
        .withColumn("gap", datediff("fill_date", covered_until) - 1)
        .withColumn("episode", count_if(col("gap") > max_gap_days).over(fill_window))
        .groupBy("patient_id", "therapy", "episode")
        .agg(
            F.min("fill_date").alias("start_date"),
            F.max("last_day").alias("end_date"),
            count("*").alias("num_of_fill_days"),
        )
        .drop("episode")
    )


def persistence(
    fills: DataFrame,
    pharmacy: DataFrame,
    max_gap_days: int = 60,
    landmarks: Sequence[int] = (90, 180, 365),
) -> DataFrame:
    """Estimate each therapy's median first-episode duration and persistence at each landmark."""
    last_seen = pharmacy.groupBy("patient_id").agg(
        F.max("date_of_service").alias("last_seen")
    )
    first_episodes = (
        continuous_use(fills, max_gap_days)
        .groupBy("patient_id", "therapy")
        .agg(
            F.min("start_date").alias("start_date"), F.min("end_date").alias("end_date")
        )
        .join(last_seen, "patient_id")
        .select(
            "therapy",
            (datediff(least("last_seen", "end_date"), "start_date") + 1).alias(
                "duration_days"
            ),
            (datediff("last_seen", "end_date") > max_gap_days).alias("event"),
        )
    )
    duration = col("duration_days")
    survival = col("survival")
    landmark_cols = [
        when(
            (F.max(duration) >= landmark) | (F.min(survival) == 0),
            F.min(when(duration <= landmark, survival).otherwise(1)),
        ).alias(f"share_after_{landmark}")
        for landmark in landmarks
    ]
    return (
        kaplan_meier(first_episodes, ["therapy"])
        .groupBy("therapy")
        .agg(
            F.max("num_at_risk").alias("num_of_patients"),
            F.sum("num_events").alias("num_stopped"),
            # Round so that floating-point error can't push a survival of exactly 0.5 above it.
            F.min(when(F.round(survival, 9) <= 0.5, duration)).alias("median_days"),
            *landmark_cols,
        )
    )


def days_covered(fills: DataFrame, period_days: int = 180) -> DataFrame:
    """Compute the proportion of days covered (PDC) in the first ``period_days`` on a therapy.

    Early refills carry over. Each fill gives an upper bound on covered days: the supply dispensed
    before it plus the days left in the period. Coverage equals the minimum of these bounds and the
    total supply, so there is no need to iterate over individual days.
    """
    require_range("period_days", period_days, 1)
    fill_window = Window.partitionBy("patient_id", "therapy").orderBy("fill_date")
    prior_supply = F.sum("supply").over(fill_window) - col("supply")
    days_left = period_days - datediff(
        "fill_date", F.min("fill_date").over(fill_window)
    )
    return (
        _daily_supplies(fills)
        .withColumn("at_best", prior_supply + greatest(days_left, lit(0)))
        .groupBy("patient_id", "therapy")
        .agg(
            F.min("fill_date").alias("start_date"),
            least(F.min("at_best"), F.sum("supply")).cast("int").alias("covered_days"),
        )
        .withColumn("share_covered", col("covered_days") / period_days)
    )
