"""Analyze the cohort's comorbidities and co-occurring diagnoses."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from claimtrail.operators.cohort import first_dates, drop_nulls, build_patient_lookup
from claimtrail.operators.skew import Lookup
from claimtrail.sources.claims import inline_if_short
from claimtrail.sources.schemas import DIAGNOSIS_COLUMNS
from claimtrail.sources.workspace import materialize


def diagnoses_before_index(
    medical: DataFrame, cohort: DataFrame, months: int = 6
) -> DataFrame:
    """Return the patient count and share per diagnosis in the ``months`` before the index date."""
    index_lookup = build_patient_lookup(
        first_dates(cohort).toDF("patient_id", "index_date")
    )
    lines = drop_nulls(medical, "patient_id", "service_from_date").select(
        "patient_id", "service_from_date", *DIAGNOSIS_COLUMNS
    )
    in_lookback = col("service_from_date").between(
        add_months("index_date", -months), date_sub("index_date", 1)
    )
    patient_codes = (
        index_lookup.join(lines)
        .filter(in_lookback)
        .select(
            "patient_no", explode(array(*DIAGNOSIS_COLUMNS)).alias("diagnosis_code")
        )
    )
    return (
        _deduplicate_patient_codes(
            drop_nulls(patient_codes, "diagnosis_code"), "diagnosis_code"
        )
        .groupBy("diagnosis_code")
        .agg(count("*").alias("num_of_patients"))
        .withColumn("share", col("num_of_patients") / index_lookup.count)
    )


def additional_diagnoses(medical: DataFrame, patients: Lookup) -> DataFrame:
    """Return one row per ``patient_no`` and non-primary diagnosis ``code``."""
    additional_columns = DIAGNOSIS_COLUMNS[1:]
    patient_codes = (
        patients.join(
            drop_nulls(medical, "patient_id").select("patient_id", *additional_columns)
        )
        .select("patient_no", explode(array(*additional_columns)).alias("code"))
        .filter(col("code") != "")
    )
    return _deduplicate_patient_codes(patient_codes, "code")


def _deduplicate_patient_codes(patient_codes: DataFrame, code_column: str) -> DataFrame:
    """Return the distinct pairs of ``patient_no`` and non-null ``code_column``.

    Collecting a set per patient uses far less task memory than a hash table of all pairs.
    """
    code_sets = patient_codes.groupBy("patient_no").agg(
        collect_set(code_column).alias("codes")
    )
    return code_sets.select("patient_no", explode("codes").alias(code_column))


def _explode_next_item(df: DataFrame, item_column: str) -> DataFrame:
    """Explode the ``rest`` array into ``item_column``, leaving the subsequent items in ``rest``."""
    exploded = df.select("*", posexplode("rest").alias("position", item_column))
    remaining_items = F.slice("rest", col("position") + 2, size("rest"))
    return exploded.withColumn("rest", remaining_items).drop("position")


def frequent_itemsets(
    diagnoses: DataFrame,
    num_patients: int,
    min_share: float = 0.02,
    min_patients: int = 5,
) -> DataFrame:
    """Find code pairs and triples that meet the minimum support, and compute their lift.

    ``diagnoses`` comes from ``additional_diagnoses``. The search is level-wise (Apriori): each
    patient's basket contains only frequent codes, and only frequent pairs are extended. Itemsets
    are aggregated map-side, so only counts are shuffled. FP-growth has no itemset size limit and
    would enumerate every subset of the large baskets that chronic patients share.
    """
    min_support = max(min_patients, math.ceil(Fraction(str(min_share)) * num_patients))

    def count_frequent(df: DataFrame, *columns: str) -> DataFrame:
        counts = df.groupBy(*columns).agg(count("*").alias("num_of_patients"))
        return counts.filter(col("num_of_patients") >= min_support)

    diagnoses = materialize(diagnoses)
    frequent_codes = materialize(count_frequent(diagnoses, "code"))
    baskets = materialize(
        diagnoses.filter(
            col("code").isin(inline_if_short(frequent_codes.select("code")))
        )
        .groupBy("patient_no")
        .agg(sort_array(collect_list("code")).alias("rest"))
        .drop("patient_no")
    )
    candidate_pairs = _explode_next_item(
        _explode_next_item(baskets, "code_a"), "code_b"
    )
    frequent_pairs = materialize(count_frequent(candidate_pairs, "code_a", "code_b"))
    candidate_triples = _explode_next_item(
        candidate_pairs.join(frequent_pairs, ["code_a", "code_b"], "left_semi"),
        "code_c",
    )
    code_columns = ["code_a", "code_b", "code_c"]
    itemsets = count_frequent(candidate_triples, *code_columns).unionByName(
        frequent_pairs, allowMissingColumns=True
    )

    share = col("num_of_patients") / num_patients
    lift = share
    for column in code_columns:
        shares = frequent_codes.select(
            col("code").alias(column), share.alias(f"{column}_share")
        )
        itemsets = itemsets.join(shares, column, "left")
        lift = lift / coalesce(f"{column}_share", lit(1.0))
    return itemsets.select(*code_columns, "num_of_patients", lift.alias("lift"))


def count_metastasis_site_pairs(metastatic_lines: DataFrame) -> DataFrame:
    """Count patients per pair of metastasis codes, and how many had each code first.

    Lines are first aggregated to one row per patient and code. This bounds the work per patient
    by the length of the code list, and only the counts per pair are shuffled.
    """
    sites = (
        drop_nulls(metastatic_lines, "patient_id", "service_from_date")
        .groupBy("patient_id", col("diagnosis_code_2").alias("code"))
        .agg(F.min("service_from_date").alias("since"))
        .groupBy("patient_id")
        .agg(sort_array(collect_list(struct("code", "since"))).alias("rest"))
    )
    return (
        _explode_next_item(_explode_next_item(sites, "a"), "b")
        .groupBy(col("a.code").alias("code_a"), col("b.code").alias("code_b"))
        .agg(
            count("*").alias("num_of_patients"),
            count_if(col("a.since") < col("b.since")).alias("num_a_first"),
            count_if(col("b.since") < col("a.since")).alias("num_b_first"),
        )
    )
