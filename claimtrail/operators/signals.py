"""Screen for side effects using sequence symmetry analysis.

A diagnosis unrelated to a therapy is equally likely to first appear shortly before or after the
therapy starts. Each patient is their own control, so time-invariant confounders cancel out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from claimtrail.arguments import require_range
from claimtrail.operators.cohort import drop_nulls, build_patient_lookup
from claimtrail.sources.schemas import DIAGNOSIS_COLUMNS
from claimtrail.sources.workspace import materialize

MIN_P_VALUE = 1e-12


def onsets_around_starts(
    medical: DataFrame, fills: DataFrame, days: int = 180
) -> DataFrame:
    """Count patients per therapy and diagnosis with onset up to ``days`` before or after start."""
    require_range("days", days, 1)
    therapy_starts = build_patient_lookup(
        fills.groupBy("patient_id", "therapy")
        .agg(F.min("fill_date").alias("start"))
        .groupBy("patient_id")
        .agg(
            collect_list(struct("therapy", "start")).alias("starts"),
            F.max("start").alias("last_start"),
        )
    )
    # Later lines fall outside every therapy's window and cannot change an onset inside one.
    within_cutoff = datediff("service_from_date", "last_start") <= days
    offset = datediff("onset", "start")
    return (
        therapy_starts.join(drop_nulls(medical, "service_from_date"))
        .filter(within_cutoff)
        .withColumn("diagnosis_code", explode(array(*DIAGNOSIS_COLUMNS)))
        .filter(col("diagnosis_code") != "")
        .groupBy("patient_no", "diagnosis_code")
        .agg(F.min("service_from_date").alias("onset"))
        .join(therapy_starts.facts.select("patient_no", inline("starts")), "patient_no")
        .filter(F.abs(offset).between(1, days))
        .groupBy("therapy", "diagnosis_code")
        .agg(
            count_if(offset < 0).alias("num_before"),
            count_if(offset > 0).alias("num_after"),
        )
    )


def sign_test(count_a: Column, count_b: Column) -> Column:
    """Return the p-value of the exact two-sided binomial test of two counts with p = 0.5.

    Terms are computed by recurrence from the mode outwards, which avoids factorials.
    Terms beyond twelve standard deviations are negligible at double precision and are skipped.
    """
    total = count_a + count_b
    min_count = least(count_a, count_b)
    mode = floor(total / 2)
    k_values = sequence(mode, greatest(mode - ceil(6 * sqrt(total)), lit(0)))

    def add_term(acc: Column, k: Column) -> Column:
        term, half_sum, tail_sum = acc[0], acc[1], acc[2]
        tail_term = when(k <= min_count, term).otherwise(0)
        return array(term * k / (total - k + 1), half_sum + term, tail_sum + tail_term)

    def to_p_value(acc: Column) -> Column:
        return 2 * acc[2] / (2 * acc[1] - (1 - total % 2))

    p_value = aggregate(k_values, lit([1.0, 0.0, 0.0]), add_term, to_p_value)
    return greatest(least(p_value, lit(1.0)), lit(MIN_P_VALUE))


def with_q_values(test_results: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg adjusted ``q_value``. Only distinct p-values are ranked."""
    test_results = materialize(test_results)
    rank = F.sum("count").over(Window.orderBy("p_value"))
    scaled_p_value = col("p_value") * F.sum("count").over(Window.partitionBy()) / rank
    q_values = (
        test_results.groupBy("p_value")
        .count()
        .withColumn("scaled", scaled_p_value)
        .withColumn("q_value", F.min("scaled").over(Window.orderBy(desc("p_value"))))
    )
    return test_results.join(q_values, "p_value").select(
        *test_results.columns, "q_value"
    )
