"""Measure the sensitivity of study results to code lists and code formatting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    regexp_replace,
    transform,
    when,
)

from claimtrail.functions import (
    Codes,
    all_clean,
    clean_code,
    drug_code_forms,
    ever,
    is_listed,
    matches_any,
)
from claimtrail.operators.cohort import drop_nulls
from claimtrail.sources.claims import inline_if_short
from claimtrail.sources.schemas import DIAGNOSIS_COLUMNS
from claimtrail.sources.workspace import materialize


def count_rule_overlap(lines: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count patients per rule combination. A patient matches a rule if any of their lines does."""
    return (
        drop_nulls(lines, "patient_id")
        .groupBy("patient_id")
        .agg(*(ever(rule).alias(name) for name, rule in rules.items()))
        .groupBy(*rules)
        .agg(F.count("*").alias("num_of_patients"))
    )


def metastatic_overlap(
    cohort: DataFrame, listed_codes: Codes, draft_codes: Codes, patterns: Sequence[str]
) -> DataFrame:
    """Count cohort patients by which of three metastasis definitions they match."""
    rules = {
        "by_list": is_listed("diagnosis_code_2", listed_codes),
        "by_draft": is_listed("diagnosis_code_2", draft_codes),
        "by_pattern": matches_any("diagnosis_code_2", patterns),
    }
    return count_rule_overlap(cohort, rules)


def drug_overlap(
    medical: DataFrame, pharmacy: DataFrame, codes: Codes, drug_name: str
) -> DataFrame:
    """Count a drug's patients by whether they match on code or on name in each claim type."""
    visits = medical.select(
        "patient_id",
        is_listed("national_drug_code", codes).alias("mx_by_code"),
        (col("ndc_druginformation") == drug_name).alias("mx_by_name"),
    )
    matches_code = is_listed("national_drug_code", codes) | is_listed(
        "ndc_nationaldrugcode", codes
    )
    fills = pharmacy.select(
        "patient_id",
        matches_code.alias("rx_by_code"),
        (col("ndc_proprietaryname") == drug_name).alias("rx_by_name"),
    )
    matches = visits.filter(col("mx_by_code") | col("mx_by_name")).unionByName(
        fills.filter(col("rx_by_code") | col("rx_by_name")), allowMissingColumns=True
    )
    return count_rule_overlap(
        matches, {rule: col(rule) for rule in matches.columns[1:]}
    )


def drug_spellings(
    medical: DataFrame, pharmacy: DataFrame, codes_df: DataFrame
) -> DataFrame:
    """Count lines per ``spelling`` and ``column_name`` for each drug ``code`` in ``codes_df``.

    Lines are aggregated by raw value first, so only distinct values are parsed and joined.
    """

    def unpivot_drug_codes(
        claims: DataFrame, claim_type: str, alternate_column: str
    ) -> DataFrame:
        columns = ["national_drug_code", alternate_column]
        unpivoted = claims.select(*columns).unpivot(
            [], columns, "column_name", "spelling"
        )
        return drop_nulls(unpivoted, "spelling").withColumn("kind", lit(claim_type))

    counts = {
        f"num_of_{kind}_lines": count_if(col("kind") == kind) for kind in ("mx", "rx")
    }
    return (
        unpivot_drug_codes(medical, "mx", "vendor_national_drug_code")
        .union(unpivot_drug_codes(pharmacy, "rx", "ndc_nationaldrugcode"))
        .groupBy("column_name", "spelling")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("digits", regexp_replace("spelling", "[^0-9]", ""))
        .join(codes_df.withColumn("digits", explode(drug_code_forms("code"))), "digits")
        .select(*codes_df.columns, "column_name", "spelling", *counts)
    )


def cohort_overlap(
    medical: DataFrame, primary_codes: Codes, early_codes: Codes
) -> DataFrame:
    """Count patients matching either cohort code list, and those whose two index dates differ."""
    date = col("service_from_date")
    in_primary = is_listed("diagnosis_code_1", primary_codes)
    in_early = is_listed("diagnosis_code_1", early_codes)
    index_dates_differ = F.min(when(in_primary, date)) != F.min(when(in_early, date))
    return (
        drop_nulls(medical, "patient_id")
        .filter(in_primary | in_early)
        .groupBy("patient_id")
        .agg(
            ever(in_primary).alias("in_primary"),
            ever(in_early).alias("in_early"),
            index_dates_differ.alias("other_index"),
        )
        .groupBy("in_primary", "in_early")
        .agg(
            F.count("*").alias("num_of_patients"),
            count_if("other_index").alias("num_with_other_index"),
        )
    )


def loose_cohort(medical: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Find patients with a normalized cohort code in any position, and flag strict matches."""
    is_strict_match = is_listed("diagnosis_code_1", codes)
    target_codes = array(*(clean_code(lit(code)) for code in codes))
    raw_codes = concat(array(*DIAGNOSIS_COLUMNS), coalesce("diagnosis_array", array()))
    normalized_codes = when(
        all_clean(*DIAGNOSIS_COLUMNS, "diagnosis_array"), raw_codes
    ).otherwise(transform(raw_codes, clean_code))
    return (
        drop_nulls(medical, "patient_id")
        .filter(is_strict_match | arrays_overlap(normalized_codes, target_codes))
        .groupBy("patient_id")
        .agg(
            F.min("service_from_date").alias("first_date"),
            F.count("*").alias("num_of_lines"),
            ever(is_strict_match).alias("in_strict_cohort"),
        )
    )


def code_coverage(medical: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Count lines, patients and lines matched after normalization per ``code`` in ``codes_df``.

    A line counts once per code, regardless of which diagnosis columns contain it. Claims are
    aggregated by code before the join with ``codes_df``, so frequent codes don't skew the join.
    """
    code_lookup = codes_df.withColumn("cleaned", clean_code("code"))
    raw_codes = array(*DIAGNOSIS_COLUMNS)
    normalized_codes = when(all_clean(*DIAGNOSIS_COLUMNS), raw_codes).otherwise(
        array(*map(clean_code, DIAGNOSIS_COLUMNS))
    )
    target_codes = inline_if_short(
        code_lookup.select(explode(array("code", "cleaned")).alias("code"))
    )
    code_variants = array(array_distinct(raw_codes), array_distinct(normalized_codes))
    is_raw = col("reading") == 0
    code_counts = materialize(
        medical.select(
            "patient_id", posexplode(code_variants).alias("reading", "codes")
        )
        .select("patient_id", "reading", explode("codes").alias("code"))
        .filter(col("code").isin(target_codes))
        .groupBy("reading", "code")
        .agg(
            F.count("*").alias("num_of_lines"),
            count_distinct(when(is_raw, col("patient_id"))).alias("num_of_patients"),
        )
    )
    normalized_counts = code_counts.filter(~is_raw).select("code", "num_of_lines")
    count_columns = ["num_of_lines", "num_of_patients", "num_of_loose_lines"]
    return (
        code_lookup.join(code_counts.filter(is_raw), "code", "left")
        .join(
            normalized_counts.toDF("cleaned", "num_of_loose_lines"), "cleaned", "left"
        )
        .fillna(0, count_columns)
        .select(*codes_df.columns, *count_columns)
    )
