"""Helpers for column name quoting and spreadsheet-style null handling."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """``name`` as a SQL identifier, even if it looks like ``artist(s)_name`` or ``No. 1``."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, treating special characters literally."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return a quoted column reference for each name."""
    return [quoted_col(name) for name in names]


def any_not_null(names: Iterable[str]) -> Column:
    """Check whether at least one of the columns is non-null."""
    return reduce(operator.or_, (c.isNotNull() for c in columns(names)), F.lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    """Check whether all of the columns are non-null."""
    return reduce(operator.and_, (c.isNotNull() for c in columns(names)), F.lit(True))


def is_distinct_from(value: Column, other: object) -> Column:
    """Check for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~value.eqNullSafe(other)


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def fingerprint(names: Iterable[str]) -> Column:
    """Compute a null-safe SHA-256 row hash over the given columns.

    Shuffling a 32-byte hash instead of a wide row makes full-row comparisons cheap.
    """
    strings = [c.cast("string") for c in columns(names)]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(s).cast("string"), F.lit(":"), s), F.lit("-")
        )
        for s in strings
    ]
    return F.unhex(F.sha2(F.concat(*encoded), 256))
