"""Test column expressions on edge cases. The malformed codes and amounts are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, date_add, explode, lit, timestamp_diff

from claimtrail import functions
from tests.samples import to_date
from tests.support import collect_rows


def assert_maps(spark, column_fn, expected: dict) -> None:
    input_df = spark.range(1).select(explode(lit(list(expected))).alias("text"))
    assert (
        dict(collect_rows(input_df.select("text", column_fn("text").alias("value"))))
        == expected
    )


def test_complete_months_matches_spark_timestamp_diff(spark):
    date_pairs_df = spark.range(430 * 430).select(
        date_add(lit(to_date(0)), (col("id") / 430).cast("int")).alias("start"),
        date_add(lit(to_date(0)), (col("id") % 430).cast("int")).alias("end"),
    )
    expected = timestamp_diff("MONTH", "start", "end")
    assert (
        date_pairs_df.filter(
            functions.complete_months("start", "end") == expected
        ).count()
        == 430 * 430
    )


def test_parse_charge_accepts_only_well_formed_unsigned_amounts(spark):
    valid_amounts = {
        "123": "123",
        "0.5": "0.50",
        " $1,234.00 ": "1234",
        "9" * 12: "9" * 12,
    }
    invalid_amounts = [
        "-12.00",
        "(12.00)",
        "N/A",
        "",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "5\n",
        "9" * 13,
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid_amounts.items()}
    assert_maps(
        spark, functions.parse_charge, expected | dict.fromkeys(invalid_amounts)
    )


def test_clean_code_keeps_only_ascii_alphanumerics(spark):
    expected = {" c78.7": "C787", " C73\n": "C73", "ß193": "193", "C73": "C73", "": ""}
    assert_maps(spark, functions.clean_code, expected | {None: None})
    assert_maps(
        spark,
        functions.all_clean,
        {raw: raw == cleaned for raw, cleaned in expected.items()},
    )


def test_drug_code_has_up_to_three_zero_padded_forms(spark):
    expected = {
        "1234567891": ("1234567891", "01234567891", "12345067891", "12345678901"),
        "0000067891": ("0000067891", "00000067891", "00000678901"),
        "123": ("123",),
    }
    assert_maps(spark, functions.drug_code_forms, expected)


def test_pattern_without_wildcard_requires_exact_match(spark):
    expected = {
        "C770": True,
        "C77": True,
        "c770": False,
        "C7B": True,
        "C7B00": False,
        None: None,
    }
    assert_maps(
        spark, lambda code: functions.matches_any(code, ["C77%", "C7B"]), expected
    )


def test_is_listed_rejects_empty_list_and_bare_string(spark):
    with pytest.raises(ValueError, match="empty"):
        functions.is_listed("code", [])
    with pytest.raises(TypeError, match="single string"):
        functions.is_listed("code", "C73")
