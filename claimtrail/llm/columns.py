"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    from_json,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

# Words are separated by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def text_hash(text: Column) -> Column:
    """Hash text to a 16-byte join key. An 8-byte hash would collide in a large corpus."""
    return unhex(substring(sha2(text, 256), 1, 32))


def as_hex(bits: Column | str) -> Column:
    """Format a 64-bit value as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(bits), 16, "0"))


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return call_function("div", dividend, lit(divisor))


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal of any length, passing all values to Spark in a single call."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), body)[0]


def with_working_columns(
    df: DataFrame, replaced_cols: Collection[str] = (), /, **working_cols: Column
) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add the working columns alongside it.

    This prevents name collisions between input and working columns. Selecting ``row.*`` restores
    the input columns, except for ``replaced_cols``, which the operator's output replaces.
    """
    retained_cols = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in replaced_cols
    ]
    return df.select(
        struct(*(col(f"`{name}`") for name in retained_cols)).alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )
