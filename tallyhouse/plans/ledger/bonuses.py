"""Manager bonus calculations. A bonus accrues with the deal but is paid only once the contract is received.

*Carryover commission* uses a simplified rule: ongoing deals only, regardless of document state. The
*bonus* uses the full written rule, which also covers new deals and requires the signed original.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import COMMISSION_TYPE, tiered_commission, total
from tallyhouse.operators import series
from tallyhouse.plans.ledger.labels import NEW, ONGOING, ORIGINAL, PAID
from tallyhouse.plans.ledger.sales import is_not_overdue


@dataclass(frozen=True)
class BonusRates:
    """Commission rates for new and ongoing deals, with ``(threshold, rate)`` tiers for larger ongoing deals."""

    new: Decimal = Decimal("0.07")
    ongoing: Decimal = Decimal("0.03")
    ongoing_tiers: tuple[tuple[Decimal, Decimal], ...] = (
        (Decimal(10_000), Decimal("0.05")),
    )

    def on_new(self) -> Column:
        """Return the commission on ``deal_sum`` at the rate for new deals."""
        return tiered_commission(F.col("deal_sum"), self.new, ())

    def on_ongoing(self) -> Column:
        """Return the commission on ``deal_sum`` at the applicable tier rate for ongoing deals."""
        return tiered_commission(F.col("deal_sum"), self.ongoing, self.ongoing_tiers)


def _is_new_and_paid() -> Column:
    return (F.col("new_current") == NEW) & (F.col("status") == PAID)


def _is_ongoing_and_not_overdue() -> Column:
    return (F.col("new_current") == ONGOING) & is_not_overdue()


def _is_reported_before(cutoff: date) -> Column:
    return F.col("report_date") < dates.date_literal(cutoff)


def classify_receipt_timing(deals_df: DataFrame, cutoff: date) -> DataFrame:
    """Compare each deal's contract receipt date with its report month and the cutoff."""
    received_at = F.col("receiving_date")
    report_date = F.col("report_date")
    return deals_df.select(
        "row_id",
        report_date,
        dates.to_calendar_date(received_at).alias("received_on"),
        dates.align_day_to_month(received_at, report_date).alias("aligned_date"),
        dates.is_same_month(received_at, report_date).alias("same_month"),
        dates.seconds_since(received_at, cutoff).alias("seconds_from_cutoff"),
        dates.days_since(received_at, cutoff).alias("days_from_cutoff"),
    )


def new_deals_eligible(deals_df: DataFrame, cutoff: date) -> DataFrame:
    """Return new, paid deals reported before the cutoff whose contract was received in the report month."""
    is_on_time = dates.is_same_month(F.col("receiving_date"), F.col("report_date"))
    return deals_df.filter(
        _is_new_and_paid() & _is_reported_before(cutoff) & is_on_time
    )


def is_carried_over(cutoff: date, whole_days: bool = False) -> Column:
    """Return a predicate for ongoing, non-overdue deals reported before the cutoff and received after it.

    By default, any time after 00:00 on the cutoff date qualifies. With ``whole_days``, only later dates do.
    """
    received_at = F.col("receiving_date")
    is_after_cutoff = (
        ~dates.is_on_or_before(received_at, cutoff)
        if whole_days
        else received_at > dates.timestamp_ntz_literal(cutoff)
    )
    return _is_ongoing_and_not_overdue() & _is_reported_before(cutoff) & is_after_cutoff


def get_carryover_deals(
    deals_df: DataFrame, cutoff: date, rates: BonusRates = BonusRates()
) -> DataFrame:
    """Return the deals carried over at the cutoff, each with its unrounded ``commission``."""
    return deals_df.filter(is_carried_over(cutoff)).withColumn(
        "commission", rates.on_ongoing()
    )


def carryover_commission(
    deals_df: DataFrame, cutoff: date, rates: BonusRates = BonusRates()
) -> DataFrame:
    """Compute the carryover deal count and total ``commission`` per manager at the cutoff."""
    carryover_df = get_carryover_deals(deals_df, cutoff, rates).filter(
        F.col("sale").isNotNull()
    )
    return carryover_df.groupBy("sale").agg(
        F.count("*").alias("deals"),
        total("commission", COMMISSION_TYPE).alias("commission"),
    )


def compute_bonus(rates: BonusRates = BonusRates()) -> Column:
    """Compute a deal's bonus under the full rule, or null if it is ineligible.

    The rule requires a manager, the original contract, and both the report and receipt dates.
    """
    is_documented = (F.col("document_state") == ORIGINAL) & all_not_null(
        ["sale", "report_date", "receiving_date"]
    )
    return F.when(
        is_documented,
        F.when(_is_new_and_paid(), rates.on_new()).when(
            _is_ongoing_and_not_overdue(), rates.on_ongoing()
        ),
    )


def compute_earned_bonuses(
    deals_df: DataFrame, rates: BonusRates = BonusRates()
) -> DataFrame:
    """Add a ``bonus`` column and keep only the deals that earn one."""
    return deals_df.withColumn("bonus", compute_bonus(rates)).filter(
        F.col("bonus").isNotNull()
    )


def compute_bonus_balance(
    deals_df: DataFrame, cutoff: date, rates: BonusRates = BonusRates()
) -> DataFrame:
    """Sum each manager's bonuses accrued before the cutoff whose original contract was received on or after it."""
    is_outstanding = _is_reported_before(cutoff) & (
        F.col("receiving_date") >= dates.timestamp_ntz_literal(cutoff)
    )

    def sum_bonus_for_type(deal_type: str) -> Column:
        return total(
            F.when(F.col("new_current") == deal_type, F.col("bonus")), COMMISSION_TYPE
        )

    return (
        compute_earned_bonuses(deals_df, rates)
        .filter(is_outstanding)
        .groupBy("sale")
        .agg(
            F.count("*").alias("deals"),
            sum_bonus_for_type(NEW).alias("new_bonus"),
            sum_bonus_for_type(ONGOING).alias("ongoing_bonus"),
            total("bonus", COMMISSION_TYPE).alias("balance"),
        )
    )


def compute_bonus_rollforward(
    deals_df: DataFrame, rates: BonusRates = BonusRates()
) -> DataFrame:
    """Compute ``accrued`` and ``paid`` bonuses and the closing balance per manager and month.

    A bonus accrues in the report month and is paid in the month the original contract is received, if later.
    """
    entries_df = compute_earned_bonuses(deals_df, rates).withColumn(
        "is_payment", F.explode(F.lit([False, True]))
    )
    is_payment = F.col("is_payment")
    amount = F.col("bonus")
    payment_month = F.greatest("report_date", dates.truncate_to_month("receiving_date"))
    month = F.when(is_payment, payment_month).otherwise(F.col("report_date"))
    monthly_df = entries_df.groupBy("sale", month.alias("bonus_month")).agg(
        total(F.when(~is_payment, amount), COMMISSION_TYPE).alias("accrued"),
        total(F.when(is_payment, amount), COMMISSION_TYPE).alias("paid"),
    )
    balance = F.sum(F.col("accrued") - F.col("paid")).over(
        series.so_far("bonus_month", by=["sale"])
    )
    return monthly_df.withColumn("closing_balance", balance.cast(COMMISSION_TYPE))
