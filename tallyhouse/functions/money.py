"""Monetary expressions that use exact decimals, so totals don't depend on summation order."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import zero_if_null
from tallyhouse.functions.numbers import matches

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
# Two extra decimal places represent an integer percentage of an amount without rounding.
COMMISSION_TYPE = "decimal(28,4)"

AMOUNT_PATTERN = r"-?[0-9]{1,15}(?:\.[0-9]+)?"


def total(amount: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Sum ``amount``, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(amount)).cast(data_type)


def parse_money(text: Column) -> Column:
    """A written amount rounded half up to cents: ``0.28999999999999998`` gives 0.29, junk gives null."""
    return F.when(matches(text, AMOUNT_PATTERN), text.try_cast(MONEY_TYPE))


def has_sub_cent_digits(text: Column) -> Column:
    """Check for nonzero digits beyond two decimal places, which indicate a floating-point export."""
    return text.rlike(r"\.[0-9]{2}0*[1-9]")


def to_cents(amount: Column) -> Column:
    """Convert ``amount`` to integer cents."""
    return (amount.cast(TOTAL_TYPE) * 100).cast("bigint")


def from_cents(amount: Column) -> Column:
    """Convert an amount in cents to currency units, rounding half up."""
    return (amount * Decimal("0.01")).cast(MONEY_TYPE)


def tiered_commission(
    amount: Column, base_rate: Decimal, tiers: Sequence[tuple[Decimal, Decimal]]
) -> Column:
    """Multiply the entire ``amount`` by the rate of the highest ``(threshold, rate)`` tier it exceeds."""
    rate = F.lit(base_rate)
    for threshold, tier_rate in sorted(tiers):
        rate = F.when(amount > threshold, tier_rate).otherwise(rate)
    return (amount * rate).cast(COMMISSION_TYPE)
