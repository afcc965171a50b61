"""Derive implied interest rates from repayment schedules, since the exports don't include rates."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.operators import series
from tallyhouse.plans.loans.book import aggregate_plan_by_day
from tallyhouse.session import register_for_pickling

register_for_pickling(__name__)

# Each Newton iteration reduces error * slope by at least a factor of 4, so this is enough for double precision.
_MAX_STEPS = 50
_PRECISION = 1e-12


def compute_implied_rates(orders: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute the ``daily_factor`` that discounts each disbursed loan's scheduled cash flows to its principal.

    The daily interest rate is the factor minus 1. The factor is null if a cash flow is negative or due on or before
    the disbursement date, or if the schedule totals less than the principal. A loan has at most one cash flow per
    calendar day, which bounds the size of the collected array.
    """
    daily_plan = aggregate_plan_by_day(plan).withColumn(
        "step",
        F.coalesce(series.diff_from_previous("due", "day", by=["order_id"]), "due"),
    )
    disbursed_loans = orders.where(
        F.col("put_at").isNotNull() & (F.col("issued_sum") > 0)
    )
    days = F.datediff("day", to_calendar_date("put_at"))
    principal_share = F.col("step").cast("double") / F.col("issued_sum").cast("double")
    is_solvable = (
        (F.min(days) >= 1)
        & (F.min(principal_share) >= 0)
        & (F.max("due") >= F.max("issued_sum"))
    )
    cash_flows = F.sort_array(
        F.collect_list(F.struct(days.alias("days"), principal_share.alias("share")))
    )
    schedules = (
        daily_plan.join(disbursed_loans, "order_id")
        .groupBy("order_id")
        .agg(
            F.count("*").cast("int").alias("due_days"),
            F.when(is_solvable, cash_flows).alias("flows"),
        )
    )
    daily_factor_udf = F.arrow_udf(_solve_daily_factors, "double")
    return schedules.select(
        "order_id", "due_days", daily_factor_udf("flows").alias("daily_factor")
    )


def _solve_daily_factors(schedules: pa.Array) -> pa.Array:
    """Solve ``sum(share * exp(-x * days)) = 1`` for each list of cash flows and return ``exp(x)``.

    The logarithm of the sum is convex and decreasing in ``x``, so Newton's method converges monotonically from 0.
    Iterations are vectorized across all loans in the batch.
    """
    solvable_indices, loan_indices = np.unique(
        pc.list_parent_indices(schedules).to_numpy(), return_inverse=True
    )
    days, principal_share = (
        schedules.flatten().field(name).to_numpy() for name in ("days", "share")
    )
    x = np.zeros(len(solvable_indices))
    for _ in range(_MAX_STEPS):
        discounted = principal_share * np.exp(-x[loan_indices] * days)
        present_value = np.bincount(loan_indices, discounted)
        step = np.maximum(
            np.log(present_value)
            * present_value
            / np.bincount(loan_indices, discounted * days),
            0,
        )
        x += step
        if (step < _PRECISION).all():
            break
    else:
        raise ArithmeticError(
            f"an interest factor did not converge in {_MAX_STEPS} steps"
        )
    factors = np.full(len(schedules), np.nan)
    factors[solvable_indices] = np.exp(x)
    return pa.array(factors, from_pandas=True)
