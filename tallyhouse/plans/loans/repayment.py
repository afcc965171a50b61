"""Loan repayment analyses: paying loan counts, closing patterns, repayment profiles and cure times."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.functions.columns import all_not_null, zero_if_null
from tallyhouse.functions.dates import to_calendar_date, date_literal, is_on_or_before
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators import series
from tallyhouse.operators.groups import repartition_unskewed_keys
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.sketches import rolling_distinct
from tallyhouse.plans.loans.book import LoanBook, aggregate_plan_by_day, is_due_by


def estimate_paying_loans(payments: DataFrame, days: int = 30) -> DataFrame:
    """Count payments per day and estimate the distinct paying loans for that day and the trailing ``days`` days."""
    valid_payments = payments.filter(
        all_not_null(["order_id", "paid_at"]) & (F.col("paid_sum") > 0)
    )
    estimates = rolling_distinct(
        valid_payments.withColumn("paid_on", to_calendar_date("paid_at")),
        "paid_on",
        "order_id",
        days,
    )
    return estimates.toDF("paid_on", "payments", "loans_day", f"loans_{days}_days")


def summarize_closing_patterns(book: LoanBook) -> DataFrame:
    """Aggregate closed loan counts and amounts by ``timing`` relative to the last due date and ``payment_style``."""
    schedules = book.plan.groupBy("order_id").agg(
        to_calendar_date(F.max("plan_at")).alias("last_due"),
        F.max("plan_sum_total").alias("scheduled"),
    )
    payments = book.payments.groupBy("order_id").agg(
        F.count_if(F.col("paid_sum") > 0).alias("payments"),
        F.sum("paid_sum").alias("paid"),
    )
    closed_on = to_calendar_date("closed_at")
    last_due = F.col("last_due")
    timing = (
        F.when(closed_on < last_due, "early")
        .when(closed_on == last_due, "on_time")
        .when(closed_on > last_due, "late")
        .otherwise("no_plan")
    )
    style = (
        F.when(F.col("payments") > 1, "several")
        .when(F.col("payments") == 1, "single")
        .otherwise("none")
    )
    return (
        book.orders.filter(F.col("closed_at").isNotNull())
        .join(schedules, "order_id", "left")
        .join(payments, "order_id", "left")
        .groupBy(timing.alias("timing"), style.alias("payment_style"))
        .agg(
            F.count("*").alias("loans"),
            total("issued_sum").alias("issued"),
            total("scheduled").alias("scheduled"),
            total("paid").alias("paid"),
        )
    )


def compute_repayment_profile(
    book: LoanBook, as_of: date, num_stages: int = 10
) -> DataFrame:
    """Compute the mean cumulative share of the loan total scheduled and paid, by ``term_months`` and ``stage``.

    Only loans whose schedule ended by ``as_of`` are included. Each term is split into ``num_stages`` equal stages,
    plus one for activity after the term. ``lump_loans`` counts the loans with a single payment in that stage that
    covers the full total.
    """
    loan_window = Window.partitionBy("order_id")
    due_date = F.when(F.col("due").isNotNull(), F.col("day"))
    entries = (
        _partition_entries_by_loan(book, as_of)
        .join(
            book.orders.select("order_id", to_calendar_date("put_at").alias("put_on")),
            "order_id",
        )
        .withColumns(
            {
                "last_day": F.max(due_date).over(loan_window),
                "total": F.max("due").over(loan_window),
            }
        )
        .withColumn("term", F.datediff("last_day", "put_on"))
        .filter(
            (F.col("term") > 0)
            & (F.col("total") > 0)
            & (F.col("last_day") <= date_literal(as_of))
        )
    )
    loan_keys = ["order_id", "term", "total"]
    is_stage_reached = F.col("own_stage") <= F.col("stage")

    def ceil_div(dividend: Column, divisor: Column) -> Column:
        return F.call_function("div", dividend + divisor - 1, divisor).cast("int")

    def mean_share(amount_col: str) -> Column:
        return F.avg(
            zero_if_null(F.when(is_stage_reached, F.col(amount_col))).cast("double")
            / F.col("total").cast("double")
        )

    unclamped_stage = ceil_div(num_stages * F.datediff("day", "put_on"), F.col("term"))
    entry_stage = F.greatest(F.least(unclamped_stage, F.lit(num_stages + 1)), F.lit(1))
    # Forward-fill stages that have no entries. A loan's first populated stage also generates the rows before it.
    stage_window = Window.partitionBy(*loan_keys).orderBy("own_stage")
    covered_stages = F.sequence(
        F.when(F.row_number().over(stage_window) == 1, 1).otherwise(F.col("own_stage")),
        F.lead(F.col("own_stage") - 1, default=num_stages + 1).over(stage_window),
    )
    is_lump_sum = (F.col("own_stage") == F.col("stage")) & (
        F.col("largest") >= F.col("total")
    )
    return (
        entries.groupBy(*loan_keys, entry_stage.alias("own_stage"))
        .agg(
            F.max("due").alias("due"),
            F.sum("paid").alias("paid"),
            F.max("largest").alias("largest"),
        )
        .withColumns(
            {
                "due": F.max("due").over(stage_window),
                "paid": F.sum("paid").over(stage_window),
                "covered": covered_stages,
            }
        )
        .withColumn("stage", F.explode("covered"))
        .groupBy(ceil_div(F.col("term"), F.lit(30)).alias("term_months"), "stage")
        .agg(
            F.count("*").alias("loans"),
            mean_share("due").alias("scheduled_share"),
            mean_share("paid").alias("paid_share"),
            F.count_if(is_lump_sum).alias("lump_loans"),
        )
    )


def _partition_entries_by_loan(book: LoanBook, as_of: date) -> DataFrame:
    """Union the amounts ``due`` per ``day`` with the payments through ``as_of``, partitioned by loan.

    Skewed loans are pre-aggregated to daily rows to avoid overloading a task. On payment rows, ``paid`` is the total
    amount and ``largest`` is the largest single payment.
    """
    valid_payments = book.payments.filter(
        all_not_null(["order_id", "paid_sum"])
        & is_on_or_before(F.col("paid_at"), as_of)
    )
    payment_entries = valid_payments.select(
        "order_id",
        to_calendar_date("paid_at").alias("day"),
        F.col("paid_sum").alias("paid"),
    )
    payments, skewed_payments = repartition_unskewed_keys(payment_entries, "order_id")
    plan, skewed_plan = repartition_unskewed_keys(book.plan, "order_id")
    daily_payments = skewed_payments.groupBy("order_id", "day").agg(
        F.sum("paid").alias("paid"), F.max("paid").alias("largest")
    )
    num_partitions = settings.get_shuffle_partitions(payment_entries.sparkSession)
    preaggregated = union_all(
        [aggregate_plan_by_day(skewed_plan), daily_payments]
    ).repartition(num_partitions, "order_id")
    # The inputs are co-partitioned, so their union needs no further shuffle.
    return union_all(
        [
            aggregate_plan_by_day(plan),
            payments.withColumn("largest", F.col("paid")),
            preaggregated,
        ]
    )


def compute_cure_times(assessed: DataFrame, book: LoanBook, as_of: date) -> DataFrame:
    """Find ``cured_on``, the first day after its due date on which each overdue instalment was covered by payments.

    Loans with no payments are included. ``days_overdue`` is measured to ``cured_on``, or to ``as_of`` if uncured.
    A later reversal does not undo a cure. Each loan's running payment totals are collected into a single array,
    bounded at one entry per calendar day.
    """
    cumulative_paid = (
        F.sum("total").over(series.so_far("day", by=["order_id"])).cast(TOTAL_TYPE)
    )
    payment_histories = (
        book.through(as_of)
        .daily_payments()
        .withColumn("paid", cumulative_paid)
        .filter(F.col("total") > 0)
        .groupBy("order_id")
        .agg(F.collect_list(F.struct("day", "paid")).alias("history"))
    )

    def get_date_if_cured(balance: Column) -> Column:
        return F.when(
            (balance["day"] > F.col("due_date")) & (balance["paid"] >= F.col("enough")),
            balance["day"],
        )

    return (
        book.join_per_loan(
            assessed.filter(F.col("is_overdue") & is_due_by(as_of)), payment_histories
        )
        .withColumns(
            {
                "due_date": to_calendar_date("plan_at"),
                "enough": (F.col("due") - book.tolerance).cast(TOTAL_TYPE),
            }
        )
        .withColumn("cured_on", F.array_min(F.transform("history", get_date_if_cured)))
        .withColumn(
            "days_overdue",
            F.datediff(F.coalesce("cured_on", date_literal(as_of)), "due_date"),
        )
        .select("order_id", "plan_at", "shortfall", "cured_on", "days_overdue")
    )
