"""Incremental daily totals from the payment stream, with redelivered payments deduplicated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, zero_if_null
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.money import total
from tallyhouse.session import run_concurrently
from tallyhouse.sources import folders
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.streaming.runner import drain
from tallyhouse.workspace import materialize

TOTALS_SCHEMA = "paid_on date, payments bigint, amount decimal(28,2), redelivered bigint, late_rows bigint"
# Deduplication key: rows that match on these columns are the same payment.
PAYMENT_KEY = ("order_id", "paid_at", "paid_sum")


def get_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the daily totals table, keyed by payment date."""
    return KeyedTable(spark, f"{output}/daily_totals", TOTALS_SCHEMA, ["paid_on"])


def update_daily_totals(
    stream: DataFrame, output: str, allowed_lateness: timedelta = timedelta(hours=72)
) -> KeyedTable:
    """Merge new payments into the table from :func:`get_totals_table` under ``output``, and return it.

    Rows with a null key column are ``invalid``; rows loaded more than ``allowed_lateness`` after payment are ``late``.
    Both go to ``output/quarantine`` with their row count in ``copies``. Every other payment is counted once.

    Processed payments are stored in ``output/payments``, partitioned by week, and a batch reads only its own dates.
    This state never expires and is not held in memory, so results are independent of file order and batch size.
    """
    spark = stream.sparkSession
    processed_path = f"{output}/payments"
    table = get_totals_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries = materialize(_aggregate_deliveries(batch_df, allowed_lateness))
        on_time = deliveries.filter(F.col("reason").isNull()).select(
            *PAYMENT_KEY, "paid_on"
        )
        new_payments = materialize(
            on_time.join(
                _read_processed_payments(on_time, processed_path, batch_id),
                list(PAYMENT_KEY),
                "left_anti",
            )
        )
        quarantined = deliveries.filter(F.col("reason").isNotNull()).drop("paid_on")
        run_concurrently(
            spark,
            [
                lambda: folders.publish_partitions(
                    new_payments.withColumn("week", _truncate_to_week()),
                    processed_path,
                    "week",
                    batch_id,
                ),
                lambda: folders.publish_batch(
                    quarantined, f"{output}/quarantine", batch_id
                ),
                lambda: table.merge(
                    f"batch-{batch_id}",
                    _compute_updated_totals(deliveries, new_payments, table),
                ),
            ],
        )

    drain(stream, output, process_batch)
    return table


def _aggregate_deliveries(
    batch_df: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    """Collapse duplicate rows into a ``copies`` count, adding the payment date and any quarantine ``reason``.

    The count is partially aggregated before the shuffle, so a heavily duplicated payment doesn't cause skew.
    """
    is_late = F.col("loaded_at") - F.col("paid_at") > F.lit(allowed_lateness)
    reason = F.when(~all_not_null(PAYMENT_KEY), "invalid").when(is_late, "late")
    loaded_at = F.when(reason.isNotNull(), F.col("loaded_at"))
    grouped = batch_df.groupBy(
        *PAYMENT_KEY, loaded_at.alias("loaded_at"), reason.alias("reason")
    )
    return grouped.agg(F.count("*").alias("copies")).withColumn(
        "paid_on", to_calendar_date("paid_at")
    )


def _truncate_to_week() -> Column:
    return F.trunc("paid_on", "week")


def _read_processed_payments(
    payments: DataFrame, processed_path: str, batch_id: int
) -> DataFrame:
    """Read the rows that earlier batches wrote to ``processed_path`` for the dates in ``payments``."""
    days, weeks = payments.agg(
        F.collect_set(F.unix_date("paid_on")),
        F.collect_set(_truncate_to_week().cast("string")),
    ).first()
    processed = folders.read_partitions(
        payments.sparkSession, processed_path, payments.schema, "week", weeks, batch_id
    )
    return processed.filter(
        F.col("paid_on").isin([F.date_from_unix_date(F.lit(day)) for day in days])
    )


def _compute_updated_totals(
    deliveries: DataFrame, new_payments: DataFrame, table: KeyedTable
) -> DataFrame:
    """Add ``new_payments`` and the duplicate and late ``deliveries`` to the stored totals for the batch's dates."""

    def count_deliveries(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("copies"))))

    is_new = F.col("copies").isNull()
    batch_totals = (
        deliveries.filter(all_not_null(PAYMENT_KEY))
        .unionByName(new_payments, allowMissingColumns=True)
        .groupBy("paid_on")
        .agg(
            F.count_if(is_new).alias("payments"),
            total(F.when(is_new, F.col("paid_sum"))).alias("amount"),
            (count_deliveries(F.col("reason").isNull()) - F.count_if(is_new)).alias(
                "redelivered"
            ),
            count_deliveries(F.col("reason").isNotNull()).alias("late_rows"),
        )
    )
    measures = batch_totals.drop("paid_on").columns
    stored_totals = table.read().select("paid_on", F.struct(*measures).alias("stored"))
    updated_measures = {
        name: F.col(name) + zero_if_null(f"stored.{name}") for name in measures
    }
    return batch_totals.join(stored_totals, "paid_on", "left").withColumns(
        updated_measures
    )
