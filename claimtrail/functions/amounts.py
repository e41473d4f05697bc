"""Parsing of monetary amounts that vendors send as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, when

_PLAIN_AMOUNT = r"\A[0-9]{1,12}(\.[0-9]{1,2})?\z"


def parse_charge(text: Column | str) -> Column:
    """Parse an unsigned charge as a decimal, ignoring spaces, commas and dollar signs.

    Returns null for anything else, including reversals ('-12.00', '(12.00)'), 'N/A' and ''.
    """
    cleaned = regexp_replace(text, "[ ,$]", "")
    return when(cleaned.rlike(_PLAIN_AMOUNT), cleaned.try_cast("decimal(14,2)"))


def parse_signed_charge(text: Column | str) -> Column:
    """Like ``parse_charge``, but parse a leading minus or enclosing parentheses as negative."""
    cleaned = regexp_replace(text, "[ ,$]", "")
    magnitude = regexp_replace(cleaned, r"\A(?:-(.*)|\((.*)\))\z", "$1$2")
    return coalesce(parse_charge(text), -parse_charge(magnitude))
