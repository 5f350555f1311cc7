"""Numeric parsing and rounding. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from registry_mart.functions.text import matches_fully

# Roughly the square root of the nine-digit range, which balances bucket count against bucket width.
AMOUNT_BUCKET_WIDTH = 32_768


def _parse_number(column: str, pattern: str, data_type: str) -> Column:
    return F.when(matches_fully(column, pattern), F.col(column).try_cast(data_type))


def whole_number(column: str) -> Column:
    """Parse a 64-bit integer. A sign and surrounding spaces are allowed; ``12.7`` and ``20,123`` are not."""
    return _parse_number(column, " *[+-]?[0-9]+ *", "bigint")


def known_amount(column: str) -> Column:
    """Parse a range or price of up to nine digits. Registries use 0 for "unknown", so it maps to null."""
    return _parse_number(column, "(?=0*[1-9])[0-9]{1,9}", "int")


def four_digit_year(column: str) -> Column:
    """Parse a year of exactly four digits."""
    return _parse_number(column, "[0-9]{4}", "int")


def round_exact(value: Column, scale: int) -> Column:
    """Round half to even on the exact binary value, matching Python: 0.15 rounds to 0.1.

    Spark's ``round`` and ``bround`` use the shortest decimal representation of the double and return 0.2.
    """
    return F.replace(F.format_number(value, scale), F.lit(",")).try_cast("double")
