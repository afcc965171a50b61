"""Predict which upcoming instalments will be overdue from each loan's payment history.

Time is split into periods the length of the forecast horizon, with the forecast as period 0. Each instalment's
features use only data available at the start of its period. This keeps training consistent with scoring and
prevents data from the forecast period from leaking into the risk scores.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import zero_if_null
from tallyhouse.functions.dates import days_since
from tallyhouse.operators import series
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.loans.book import LoanBook, assess_instalments
from tallyhouse.sources.folders import publish_folder
from tallyhouse.sources.tables import create_literal_df
from tallyhouse.workspace import materialize

# Each feature is encoded as one binary indicator per threshold (1 if exceeded). Nulls encode as all zeros.
FEATURE_THRESHOLDS = {
    "instalments_seen": (0, 1, 2, 4),
    "share_missed": (0, 0.34, 0.67, 0.99),
    "instalments_behind": (-0.5, 0, 0.05, 0.5, 1.5, 2.5),
    "share_still_to_pay": (0, 0.25, 0.5, 0.99),
    "days_since_payment": (0, 7, 14, 31),
    "days_ahead": (6, 13, 27),
    "times_sum_lent": (1, 5),
}


def build_forecast_dataset(
    book: LoanBook, start_date: date, end_date: date
) -> DataFrame:
    """Build a dataset of the instalments through ``end_date`` whose loan was disbursed before their ``period`` began.

    Each row has the label ``is_overdue`` and the binary feature array ``indicators``.
    """
    book = book.through(end_date)
    period_days = (end_date - start_date).days + 1

    def assign_period(df: DataFrame, time_col: str) -> DataFrame:
        offset = days_since(F.col(time_col), start_date)
        return df.withColumns(
            {"offset": offset, "period": F.floor(offset / period_days)}
        )

    instalments = materialize(
        assign_period(assess_instalments(book), "plan_at").select(
            "order_id",
            "plan_at",
            "offset",
            "period",
            "due",
            "is_overdue",
            "put_at",
            "issued_sum",
        )
    )
    history = _aggregate_loan_history(
        instalments, assign_period(book.payments, "paid_at")
    )

    period_start = F.col("period") * period_days
    paid = zero_if_null("paid") + float(book.tolerance)
    due_before = F.col("due_before")
    features = {
        "instalments_seen": F.col("seen"),
        "share_missed": F.try_divide("missed", "seen"),
        "instalments_behind": F.try_divide(
            (due_before - paid) * F.col("seen"), due_before
        ),
        "share_still_to_pay": F.try_divide(F.col("due") - paid, "due"),
        "days_since_payment": period_start - F.col("last_paid"),
        "days_ahead": F.col("offset") - period_start,
        "times_sum_lent": F.try_divide(F.col("due").cast("double"), "issued_sum"),
    }
    indicator_exprs = [
        f"if({name} > {threshold}, 1Y, 0Y)"
        for name, thresholds in FEATURE_THRESHOLDS.items()
        for threshold in thresholds
    ]
    return (
        book.join_per_loan(
            instalments.filter(days_since(F.col("put_at"), start_date) < period_start),
            history,
        )
        .filter(F.col("period") == F.col("before_period"))
        .withColumns(features)
        .withColumn("indicators", F.expr(f"array({', '.join(indicator_exprs)})"))
        .select("order_id", "plan_at", "period", "is_overdue", "indicators")
    )


def _aggregate_loan_history(instalments: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate each loan's amounts due, missed instalments and payments over all periods before ``before_period``."""
    paid_on = F.when(F.col("paid_sum") > 0, F.col("offset"))
    events = union_all(
        [
            instalments,
            payments.select("order_id", "period", "paid_sum", paid_on.alias("paid_on")),
        ]
    )
    period_stats = events.groupBy("order_id", "period").agg(
        F.count("due").alias("seen"),
        F.count_if("is_overdue").alias("missed"),
        F.max("due").alias("due"),
        F.sum("paid_sum").alias("paid"),
        F.max("paid_on").alias("paid_on"),
    )
    history_window = series.ordered_window("period", by=["order_id"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return period_stats.select(
        "order_id",
        F.col("period").alias("before_period"),
        F.sum("seen").over(history_window).alias("seen"),
        F.sum("missed").over(history_window).alias("missed"),
        F.max("due").over(history_window).cast("double").alias("due_before"),
        F.sum("paid").over(history_window).cast("double").alias("paid"),
        F.max("paid_on").over(history_window).alias("last_paid"),
    )


def train(dataset: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on all past periods and save it to ``model_path``, which must not exist yet.

    Samples with the same indicators and label are first aggregated into a bounded number of weighted rows. This
    preserves the likelihood and makes each training iteration cheap. Sorting the rows makes the fit reproducible.
    """
    labeled = dataset.filter(F.col("period") < 0).withColumn(
        "label", F.col("is_overdue").cast("double")
    )
    weighted = labeled.groupBy("indicators", "label").agg(
        F.count("*").cast("double").alias("weight")
    )
    # A pseudocount of 0.5 per class keeps the fit defined when the training data has only one class or is empty.
    prior = create_literal_df(
        dataset.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
    )
    zero_indicators = F.array_repeat(
        F.lit(0).cast("tinyint"), sum(map(len, FEATURE_THRESHOLDS.values()))
    )
    training_df = weighted.unionByName(prior.withColumn("indicators", zero_indicators))
    sorted_df = materialize(
        training_df.repartition(1).sortWithinPartitions(*training_df.columns)
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4)
    estimator.fit(_with_features(sorted_df)).save(str(model_path))


def score(dataset: DataFrame, model_path: str) -> DataFrame:
    """Score the forecast period with the saved model, returning each instalment's overdue probability as ``risk``."""
    model = LogisticRegressionModel.load(str(model_path))
    scored = model.transform(_with_features(dataset.filter(F.col("period") == 0)))
    return scored.select(
        "order_id",
        "plan_at",
        "is_overdue",
        vector_to_array(F.col("probability"))[1].alias("risk"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.col("indicators").cast("array<double>"))
    )


def forecast_overdue(
    book: LoanBook, start_date: date, end_date: date, model_path: str
) -> DataFrame:
    """Train on the instalments due before ``start_date``, save the model, and score the rest through ``end_date``.

    If a previous run saved a complete model at ``model_path``, it is reused without retraining.
    """
    dataset = materialize(build_forecast_dataset(book, start_date, end_date))
    publish_folder(
        dataset.sparkSession, str(model_path), lambda folder: train(dataset, folder)
    )
    return score(dataset, model_path)
