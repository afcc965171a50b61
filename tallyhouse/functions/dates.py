"""Calendar arithmetic on dates and ``timestamp_ntz`` values, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import matches

# Russian month names, January to December, as used in the section headers of sales sheets.
MONTH_NAMES = (
    "Январь",
    "Февраль",
    "Март",
    "Апрель",
    "Май",
    "Июнь",
    "Июль",
    "Август",
    "Сентябрь",
    "Октябрь",
    "Ноябрь",
    "Декабрь",
)

_MONTH_LABEL_PATTERN = r"\A([^ ]+) ([0-9]{4})\z"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
)


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a date (at midnight) or a naive datetime."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this avoids conversion through the system time zone."""
    return to_calendar_date(timestamp_ntz_literal(day))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(to_calendar_date(timestamp), "month")


def is_on_or_before(timestamp: Column, end_date: date) -> Column:
    """Check whether ``timestamp`` falls on or before ``end_date``. Supports predicate pushdown."""
    return timestamp < timestamp_ntz_literal(end_date + timedelta(days=1))


def is_in_month_range(
    day: Column, month: date, end_month: date | None = None
) -> Column:
    """Check whether ``day`` is in ``month``, or ``month`` through ``end_month``. Supports predicate pushdown."""
    end_exclusive = ((end_month or month).replace(day=1) + timedelta(days=31)).replace(
        day=1
    )
    return (day >= date_literal(month.replace(day=1))) & (
        day < date_literal(end_exclusive)
    )


def is_same_month(first: Column, second: Column) -> Column:
    """Check whether both values have the same year and month; false if either is null."""
    return F.coalesce(
        truncate_to_month(first) == truncate_to_month(second), F.lit(False)
    )


def align_day_to_month(day: Column, month: Column) -> Column:
    """Return the date in ``month`` with the same day of month as ``day``, or null if it doesn't exist."""
    aligned = F.date_add(truncate_to_month(month), F.dayofmonth(day) - 1)
    return F.when(aligned <= F.last_day(month), aligned)


def seconds_since(timestamp: Column, start: date) -> Column:
    """Return the signed number of seconds from ``start`` to ``timestamp``, truncated toward zero."""
    return (timestamp - timestamp_ntz_literal(start)).cast("bigint")


def days_since(timestamp: Column, start: date) -> Column:
    """Return the signed number of calendar days from ``start`` to ``timestamp``, ignoring the time of day."""
    return F.datediff(to_calendar_date(timestamp), date_literal(start))


def months_since(end: Column, start: Column) -> Column:
    """Return the signed number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def parse_month_name(name: Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Parse a case-insensitive month name into its 1-based number, or null if unrecognized."""
    # Avoid `lower`: every JVM would spend over a second loading its case tables for just these few letters.
    letters = "".join(
        sorted(
            {letter for letter in "".join(names).lower() if len(letter.upper()) == 1}
        )
    )
    position = F.array_position(
        F.lit([month.lower() for month in names]),
        F.translate(name, letters.upper(), letters),
    )
    return F.nullif(position, F.lit(0)).cast("int")


def parse_month_label(label: Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Parse a label such as ``Июль 2021`` into the first day of that month, or null if invalid."""
    month = parse_month_name(F.regexp_extract(label, _MONTH_LABEL_PATTERN, 1), names)
    year = F.regexp_extract(label, _MONTH_LABEL_PATTERN, 2).try_cast("int")
    return F.make_date(year, month, F.lit(1))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``. Return null if invalid."""
    return F.when(matches(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
