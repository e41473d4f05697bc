"""Grouping patients by the common diagnoses they have, with k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    expr,
    getbit,
    lit,
    sequence,
    transform,
)

from claimtrail.operators.skew import Lookup
from claimtrail.sources.workspace import materialize

_PROFILES_PER_TASK = 200_000


def segment_patients(
    patients: Lookup,
    diagnoses: DataFrame,
    segments: int = 5,
    num_of_codes: int = 50,
    seed: int = 1,
) -> DataFrame:
    """A ``segment`` for each patient, from which of the commonest codes ``diagnoses`` gives them.

    A patient's profile is one 64-bit word, and k-means runs on the distinct profiles, weighted by
    their patients. They are laid out by value alone, so that the result doesn't depend on the
    order of the input or the size of the cluster.
    """
    if num_of_codes > 63:
        raise ValueError("A profile holds at most 63 codes")
    profiles = materialize(
        _profiles(patients.facts, materialize(diagnoses), num_of_codes)
    )
    places = sequence(lit(0), lit(num_of_codes - 1))
    bits = transform(places, lambda place: getbit("profile", place))
    features = array_to_vector(bits.cast("array<double>"))

    distinct = materialize(profiles.groupBy("profile").count())
    num_of_profiles = distinct.count()
    if num_of_profiles < 2:
        return profiles.select("patient_id", lit(0).alias("segment"))
    tasks = math.ceil(num_of_profiles / _PROFILES_PER_TASK)
    laid_out = distinct.repartition(tasks, "profile").sortWithinPartitions("profile")
    k_means = KMeans(
        k=segments, seed=seed, maxIter=50, weightCol="count", predictionCol="segment"
    )
    model = k_means.fit(laid_out.withColumn("features", features))
    assigned = model.transform(profiles.withColumn("features", features))
    return assigned.select("patient_id", "segment")


def _profiles(
    patients: DataFrame, diagnoses: DataFrame, num_of_codes: int
) -> DataFrame:
    """Per patient, a word whose bit i is set if they have the i-th commonest code."""
    ranked = diagnoses.groupBy("code").count().orderBy(desc("count"), "code")
    commonest = lit([row.code for row in ranked.take(num_of_codes)]).cast(
        "array<string>"
    )
    words = (
        diagnoses.withColumn("bit", array_position(commonest, col("code")) - 1)
        .filter(col("bit") >= 0)
        .groupBy("patient_no")
        .agg(expr("bit_or(shiftleft(1L, int(bit)))").alias("profile"))
    )
    return patients.join(words, "patient_no", "left").fillna({"profile": 0})
