"""Audits of data entry errors in the sales sheets and their impact on revenue and bonuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import COMMISSION_TYPE, TOTAL_TYPE, total
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.quality import repeated_rows
from tallyhouse.plans.ledger import inbox, sheets
from tallyhouse.plans.ledger.bonuses import BonusRates, compute_bonus
from tallyhouse.plans.ledger.labels import KNOWN_LABELS
from tallyhouse.plans.ledger.sales import is_not_overdue


def find_duplicate_deals(deals_df: DataFrame) -> DataFrame:
    """Return double-counted deals: exact duplicates of an earlier deal in the same sheet and month."""
    return repeated_rows(
        deals_df, "row_id", carried=["sheet_id", "report_date", "sale", "deal_sum"]
    )


def compare_bonus_after_repair(
    deals_df: DataFrame, rates: BonusRates = BonusRates()
) -> DataFrame:
    """Count each manager's deals with misspelled labels and compare their bonus before and after repair.

    The rules match labels exactly, so ``оплачено`` forfeits a bonus and ``Просрочено`` earns one.
    """
    labels = F.struct(*KNOWN_LABELS)
    original_df = deals_df.filter(F.col("sale").isNotNull()).withColumns(
        {"manager": F.col("sale"), "entered": labels, "earned": compute_bonus(rates)}
    )
    return (
        sheets.repair_labels(original_df)
        .filter(labels != F.col("entered"))
        .groupBy(F.col("manager").alias("sale"))
        .agg(
            F.count("*").alias("deals"),
            total("earned", COMMISSION_TYPE).alias("bonus_before"),
            total(compute_bonus(rates), COMMISSION_TYPE).alias("bonus_after"),
        )
    )


def find_restatements(scanned_df: DataFrame) -> DataFrame:
    """Return months whose deal count or revenue differs between a branch's first and latest readable workbooks."""
    version = F.struct(*inbox.VERSION_COLUMNS)
    version_bounds_df = (
        inbox.get_readable_workbooks(scanned_df)
        .groupBy("branch_code")
        .agg(F.array(F.min(version), F.max(version)).alias("ends"))
    )
    resubmitted_df = version_bounds_df.filter(
        F.col("ends")[0] != F.col("ends")[1]
    ).select(F.posexplode("ends.path").alias("end", "path"))
    rows_df = Lookup(resubmitted_df, "path").join(
        inbox.get_sheet_rows(scanned_df), "inner"
    )
    sheet_key = F.struct("branch_code", "end").alias("sheet_id")
    deals_df = sheets.normalize(
        rows_df.select(
            F.col("row_no").alias("row_id"), sheet_key, *sheets.DEAL_SCHEMA.names
        )
    )

    is_first_version = F.col("sheet_id.end") == 0
    revenue = F.when(is_not_overdue(), F.col("deal_sum"))
    return (
        deals_df.filter(F.col("report_date").isNotNull())
        .groupBy("sheet_id.branch_code", "report_date")
        .agg(
            F.count_if(is_first_version).alias("first_deals"),
            F.count_if(~is_first_version).alias("latest_deals"),
            total(F.when(is_first_version, revenue)).alias("first_revenue"),
            total(F.when(~is_first_version, revenue)).alias("latest_revenue"),
        )
        .withColumn(
            "revenue_change",
            (F.col("latest_revenue") - F.col("first_revenue")).cast(TOTAL_TYPE),
        )
        .filter(
            (F.col("first_deals") != F.col("latest_deals"))
            | (F.col("revenue_change") != 0)
        )
    )
