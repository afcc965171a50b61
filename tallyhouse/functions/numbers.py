"""Validate and parse numeric strings. Invalid input parses to null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eighteen digits always fit in a bigint.
COUNT_PATTERN = r"[0-9]{1,18}"
INTEGER_PATTERN = f"-?{COUNT_PATTERN}"
_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_FLOAT_PATTERN = r"(?i)\s*[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)\s*"


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. Unlike a ``$`` anchor, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_integer(text: Column) -> Column:
    """Check whether ``text`` is 1 to 18 digits with an optional minus sign."""
    return matches(text, INTEGER_PATTERN)


def is_decimal(text: Column) -> Column:
    """Check whether ``text`` is digits with an optional minus sign and an optional fractional part."""
    return matches(text, _DECIMAL_PATTERN)


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a floating-point literal, such as `` 1.2E+09 ``, ``.5`` or ``nan``."""
    return matches(text, _FLOAT_PATTERN)


def parse_count(text: Column) -> Column:
    """Parse an unsigned count of 1 to 18 digits, ignoring surrounding spaces."""
    return F.when(matches(text, f" *{COUNT_PATTERN} *"), text.try_cast("bigint"))


def parse_grouped_count(text: Column) -> Column:
    """Parse a count with optional thousands separators: ``1,021`` becomes 1021."""
    return parse_count(F.replace(text, F.lit(",")))
