"""A Markov chain over therapies, estimated from transitions between consecutive fills."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    lead,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    struct,
    transform,
    when,
)

from claimtrail.operators.therapy import daily_therapy

STOPPED = "STOPPED"


def count_transitions(fills: DataFrame) -> DataFrame:
    """Count all transitions (``moves``) and initial ones (``starts``) per ``source`` and ``target``.

    A patient transitions from each fill date's therapy to the next, and from the last to STOPPED.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("fill_date")
    return (
        daily_therapy(fills)
        .select(
            col("therapy").alias("source"),
            lead("therapy", default=STOPPED).over(patient_window).alias("target"),
            (row_number().over(patient_window) == 1).alias("first"),
        )
        .groupBy("source", "target")
        .agg(count("*").alias("moves"), count_if("first").alias("starts"))
    )


def project_shares(transitions: DataFrame, steps: int = 24) -> DataFrame:
    """Project the ``share`` of patients in each ``state`` at each ``step``, from 0 to ``steps``.

    The chain has one state per listed therapy, regardless of the number of patients. It is
    therefore aggregated into a single row, where the distribution is updated as a map from state
    to share.
    """

    def sum_over(transitions: Column, value_fn: Callable[[Column], Column]) -> Column:
        return aggregate(transitions, lit(0.0), lambda acc, t: acc + value_fn(t))

    def filter_transitions(field: str, state: Column) -> Column:
        return F.filter("moves", lambda t: t[field] == state)

    def build_distribution(share_fn: Callable[[Column], Column]) -> Column:
        return map_from_arrays("states", transform("states", share_fn))

    def get_initial_share(state: Column) -> Column:
        return sum_over(
            filter_transitions("source", state), lambda t: t["starts"]
        ) / col("patients")

    def advance_chain(distributions: Column, _step: Column) -> Column:
        current = element_at(distributions, -1)

        def get_next_share(state: Column) -> Column:
            inflow = sum_over(
                filter_transitions("target", state),
                lambda t: current[t["source"]] * t["chance"],
            )
            return inflow + when(state == STOPPED, current[state]).otherwise(0)

        return array_append(distributions, build_distribution(get_next_share))

    probability = col("moves") / F.sum("moves").over(Window.partitionBy("source"))
    chain = transitions.withColumn("chance", probability).agg(
        array_union(collect_set("source"), collect_set("target")).alias("states"),
        collect_list(struct("source", "target", "chance", "starts")).alias("moves"),
        F.sum("starts").alias("patients"),
    )
    distributions = aggregate(
        array_repeat(lit(0), steps),
        array(build_distribution(get_initial_share)),
        advance_chain,
    )
    return chain.select(posexplode(distributions).alias("step", "shares")).select(
        "step", explode("shares").alias("state", "share")
    )
