"""Parsers for counts and monetary amounts. Malformed or out-of-range values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import contains, lit, regexp_replace, translate, when

from hirelake.functions.text import trim_if_matches

MONEY = "decimal(12,2)"

# Formatting to strip from manually entered amounts: spaces, thousands commas, currency symbols and currency codes.
_AMOUNT_STRIP_PATTERN = "(?i)[ ,€£$]|EUR|GBP|USD|PLN"


def whole_number(text: Column | str) -> Column:
    """Trim and parse an optionally signed 32-bit integer. Decimal strings such as ``4.0`` become null."""
    return trim_if_matches(text, "[+-]?[0-9]+").try_cast("int")


def parse_decimal(text: Column | str, decimal_type: str) -> Column:
    """Trim and parse a number with an optional sign and fraction as ``decimal_type``, rounding half away from zero."""
    return trim_if_matches(text, r"[+-]?[0-9]+(\.[0-9]+)?").try_cast(decimal_type)


def money(text: Column | str) -> Column:
    """Parse a plain decimal number, rounded to two decimal places."""
    return parse_decimal(text, MONEY)


def spreadsheet_count(text: Column | str) -> Column:
    """Parse a count exported as a decimal: round to tenths, then truncate, so ``50.7`` is 50 and ``50.96`` is 51."""
    return parse_decimal(text, "decimal(10,1)").cast("int")


def typed_amount(text: Column | str) -> Column:
    """Parse a manually entered amount. ``EUR47,300``, ``47.300`` and ``47.3K`` all parse to 47300."""
    stripped = regexp_replace(text, _AMOUNT_STRIP_PATTERN, "")
    has_thousands_dot = ~contains(text, lit(",")) & stripped.rlike(
        r"^[0-9]*\.[0-9]{3}\z"
    )
    # Rewrite a trailing "k" as an exponent so that the cast scales and rounds in one exact step.
    normalized = when(has_thousands_dot, translate(stripped, ".", "")).when(
        stripped.rlike(r"^[0-9]+(\.[0-9]+)?[kK]?\z"),
        regexp_replace(stripped, "[kK]", "e3"),
    )
    return normalized.try_cast(MONEY)
