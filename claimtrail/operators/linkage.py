"""Link patient ids that belong to the same person, using connected components over shared claims.

An edge is a row (``high``, ``low``) of two ids with ``high > low``. Components are found with the
alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The edge count never grows, and each iteration halves the length of a chain.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from claimtrail.operators.cohort import drop_nulls, patient_ids
from claimtrail.operators.skew import Lookup, find_hot_keys, skew_join
from claimtrail.sources.workspace import materialize

log = logging.getLogger(__name__)

CLAIM_KEY = ("vendorname", "vendor_claim_number")


def link_patients(medical: DataFrame) -> DataFrame:
    """Return every patient id with its ``person_id`` (smallest linked id) and ``num_of_ids``."""
    components = connected_components(shared_claim_links(medical))
    sizes = Lookup(
        components.groupBy("low").agg((count("*") + 1).alias("num_of_ids")), ["low"]
    )
    linked = (
        sizes.join(components)
        .union(sizes.facts.select("low", "low", "num_of_ids"))
        .toDF("patient_id", "person_id", "num_of_ids")
    )
    return (
        patient_ids(medical)
        .join(linked, "patient_id", "left")
        .withColumn("person_id", coalesce("person_id", "patient_id"))
        .fillna({"num_of_ids": 1})
    )


def shared_claim_links(medical: DataFrame) -> DataFrame:
    """Link each id on a claim to the claim's smallest id: k - 1 edges for k ids, not all pairs."""
    lines = drop_nulls(medical, "patient_id", *CLAIM_KEY).select(
        *CLAIM_KEY, col("patient_id").alias("high")
    )
    shared_claims = (
        lines.groupBy(*CLAIM_KEY)
        .agg(F.min("high").alias("low"), F.max("high").alias("highest"))
        .filter(col("low") < col("highest"))
        .drop("highest")
    )
    edges = Lookup(shared_claims, CLAIM_KEY).join(lines).select("high", "low")
    return edges.filter(col("high") > col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite distinct edges until each id points directly to the smallest id in its component."""
    edges = materialize(edges)
    while not _is_star_forest(edges):
        hot_keys = find_hot_keys(_link_endpoints(edges), ["id"])
        log.info("Shortening chains of ids, of which %d are hubs", len(hot_keys))
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))
    return edges


def _link_endpoints(edges: DataFrame) -> DataFrame:
    """Return one row per edge endpoint; ``side`` is 0 for ``high`` and 1 for ``low``."""
    return edges.select(posexplode(array("high", "low")).alias("side", "id"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id that points to a smaller id has exactly one edge."""
    ids = (
        _link_endpoints(edges)
        .groupBy("id")
        .agg(F.min("side").alias("side"), count("*").alias("links"))
    )
    return ids.filter((col("side") == 0) & (col("links") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Replace each edge's ``low`` endpoint with its minimum neighbour, if that is smaller."""
    min_neighbours = _min_neighbours(edges).toDF("low", "least")
    joined = skew_join(edges, min_neighbours, ["low"], "left", hot_keys)
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Connect each id and all its smaller neighbours to its minimum neighbour."""
    return (
        skew_join(edges, _min_neighbours(edges), ["high"], "inner", hot_keys)
        .select(explode(array("high", "low")).alias("high"), col("least").alias("low"))
        .filter(col("high") > col("low"))
        .distinct()
    )
