"""Counts, shortfall distributions and consecutive runs of overdue instalments, all derived from the overdue table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.distributions import (
    compute_discrete_histogram,
    compute_fixed_histogram,
)
from tallyhouse.operators.quantiles import approximate_quantiles, exact_quantiles
from tallyhouse.operators.ranking import max_row_by
from tallyhouse.operators.sequences import with_row_number
from tallyhouse.sources.tables import create_literal_df

PERCENTILES = (5, 25, 50, 75, 95)
BIN_EDGES = range(250, 10_000, 250)


def count_overdue(overdue: DataFrame) -> DataFrame:
    """Count overdue ``instalments`` and their distinct ``loans``, grouped by ``is_closed``."""
    per_loan = overdue.groupBy("order_id", "is_closed").count()
    return per_loan.groupBy("is_closed").agg(
        F.count("*").alias("loans"), F.sum("count").alias("instalments")
    )


def compute_shortfall_histogram(
    overdue: DataFrame, edges: range = BIN_EDGES
) -> DataFrame:
    """Count overdue ``instalments`` per shortfall bin, grouped by ``is_closed``."""
    loan_states = create_literal_df(
        overdue.sparkSession, [(False,), (True,)], "is_closed boolean"
    )
    return compute_fixed_histogram(
        overdue, "shortfall", edges, loan_states
    ).withColumnRenamed("rows", "instalments")


def shortfall_stats(
    overdue: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute the exact shortfall mean and percentiles (``p05``, ``p25``, etc.), grouped by ``is_closed``."""
    quantiles = {f"p{percentile:02d}": percentile / 100 for percentile in percentiles}
    stats = exact_quantiles(overdue, "shortfall", quantiles, by=["is_closed"])
    return stats.withColumnsRenamed({"rows": "instalments", "mean": "mean_shortfall"})


def estimate_shortfall_percentiles(
    overdue: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate shortfall percentiles without a sort, grouped by ``is_closed``."""
    estimates = approximate_quantiles(
        overdue, "shortfall", percentiles, by=["is_closed"]
    )
    return estimates.select(
        "is_closed", "pct", F.col("rows").alias("instalments"), "estimate"
    )


def count_by_first_overdue(overdue: DataFrame) -> DataFrame:
    """Count ``loans`` and all their overdue ``instalments``, grouped by first overdue instalment number."""
    per_loan = overdue.groupBy("order_id").agg(
        F.min("n_payment").alias("first_overdue"), F.count("*").alias("missed")
    )
    return compute_discrete_histogram(
        per_loan, "first_overdue", {"loans": F.lit(1), "instalments": F.col("missed")}
    )


def find_overdue_runs(overdue: DataFrame, split: bool = True) -> DataFrame:
    """Return one row per run of a loan's consecutive overdue instalments, with its ``length`` and due time range.

    Uses gaps-and-islands: the instalment number minus its row number among overdue instalments is constant
    within a run and serves as the group key, ``run_no``. Pass the book's ``has_long_schedule`` as ``split``.
    """
    instalments = overdue.select("order_id", "plan_at", "n_payment")
    numbered = with_row_number(
        instalments, ["plan_at"], "missed", by=["order_id"], split=split
    )
    return numbered.groupBy(
        "order_id", (F.col("n_payment") - F.col("missed")).alias("run_no")
    ).agg(
        F.count("*").alias("length"),
        F.min("plan_at").alias("run_start"),
        F.max("plan_at").alias("run_end"),
    )


def count_consecutive_overdue(runs: DataFrame) -> DataFrame:
    """Count ``loans`` by ``in_a_row``, the number of adjacent overdue instalment pairs plus one.

    This metric combines separate runs, so instalments 1, 2, 4, 5 give 3; see :func:`find_longest_runs` for the
    longest single run. Loans with no adjacent pair are excluded.
    """
    per_loan = runs.groupBy("order_id").agg(
        (F.sum(F.col("length") - 1) + 1).cast("int").alias("in_a_row")
    )
    return compute_discrete_histogram(
        per_loan.filter(F.col("in_a_row") > 1), "in_a_row", {"loans": F.lit(1)}
    )


def find_longest_runs(runs: DataFrame) -> DataFrame:
    """Return each loan's ``longest`` run (earliest on ties) and its counts of overdue ``instalments`` and ``runs``."""
    per_loan = runs.groupBy("order_id").agg(
        F.sum("length").alias("instalments"),
        F.count("*").alias("runs"),
        max_row_by("length", "run_no", ["run_start", "run_end"]).alias("best"),
    )
    max_length = F.col("best.length").alias("longest")
    return per_loan.select(
        "order_id", "instalments", "runs", max_length, "best.run_start", "best.run_end"
    )
