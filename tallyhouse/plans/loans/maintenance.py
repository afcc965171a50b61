"""Incremental updates to the stored orders and overdue tables, with cost proportional to the changes."""

from dataclasses import replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import (
    to_calendar_date,
    timestamp_ntz_literal,
    is_on_or_before,
)
from tallyhouse.operators.joins import Lookup
from tallyhouse.plans.loans.book import LoanBook, get_overdue_instalments
from tallyhouse.sources import folders
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.workspace import materialize

ORDERS_SCHEMA = (
    "order_id bigint, created_at timestamp_ntz, put_at timestamp_ntz, closed_at timestamp_ntz, "
    "issued_sum decimal(18,2), exported_at timestamp_ntz, update_id bigint"
)
OVERDUE_SCHEMA = (
    "order_id bigint, plan_at timestamp_ntz, n_payment int, shortfall decimal(28,2), "
    "closed_at timestamp_ntz, is_closed boolean"
)
CHANGES_SCHEMA = (
    "order_id bigint, plan_at timestamp_ntz, change_kind string, "
    "old_shortfall decimal(28,2), new_shortfall decimal(28,2)"
)
LOAN_STATE_COLUMNS = ("created_at", "put_at", "closed_at", "issued_sum")
# Sort key for a loan's updates; the highest value is the latest.
UPDATE_ORDER_COLUMNS = ("exported_at", "update_id")
INSTALMENT_KEY = ("order_id", "plan_at")


def get_orders_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the orders table. Each loan has the ``exported_at`` and ``update_id`` of its latest update, if any."""
    return KeyedTable(spark, path, ORDERS_SCHEMA, ["order_id"])


def seed_orders(table: KeyedTable, orders: DataFrame) -> None:
    """Seed ``table`` from ``orders``, unless it is already initialized."""
    if not table.labels():
        table.merge(
            "seed", orders.withColumns(dict.fromkeys(UPDATE_ORDER_COLUMNS, F.lit(None)))
        )


def merge_updates(table: KeyedTable, updates: DataFrame, label: str) -> None:
    """Upsert each loan's latest record from ``updates``, including nulls, if it is newer than the stored record."""
    latest_updates = updates.groupBy("order_id").agg(
        F.max(F.struct(*UPDATE_ORDER_COLUMNS, *LOAN_STATE_COLUMNS)).alias("update")
    )
    candidates = latest_updates.select("order_id", "update.*")
    previously_updated = table.read().filter(F.col("update_id").isNotNull())
    stored_versions = previously_updated.select(
        "order_id", F.struct(*UPDATE_ORDER_COLUMNS).alias("stored")
    )
    is_newer = F.col("stored").isNull() | (
        F.struct(*UPDATE_ORDER_COLUMNS) > F.col("stored")
    )
    table.merge(
        label,
        candidates.join(stored_versions, "order_id", "left")
        .filter(is_newer)
        .drop("stored"),
    )


def merge_exports(table: KeyedTable, updates: DataFrame, n_batches: int = 2) -> None:
    """Merge a backlog of nightly exports in ``n_batches`` date ranges, or by update ID range if there are fewer dates.

    Each batch is labelled with its range and a checksum. Rerunning after an interruption therefore skips batches
    that were already merged and applies the rest, while an export date with new rows is merged again.
    """
    export_date = to_calendar_date("exported_at").cast("string").alias("night")
    checksum = F.sum(F.xxhash64("update_id").cast("decimal(28,0)")).alias("checksum")
    id_bounds = [
        F.min("update_id").alias("first_id"),
        F.max("update_id").alias("last_id"),
    ]
    daily_stats = sorted(
        updates.groupBy(export_date).agg(checksum, *id_bounds).collect()
    )
    for start, end in _split_range(0, len(daily_stats), n_batches):
        batch = daily_stats[start:end]
        first_date = date.fromisoformat(batch[0].night)
        last_date = date.fromisoformat(batch[-1].night)
        label = f"{first_date}_{last_date}_{sum(int(row.checksum) for row in batch) % 2**64:016x}"
        batch_updates = updates.filter(
            (F.col("exported_at") >= timestamp_ntz_literal(first_date))
            & is_on_or_before(F.col("exported_at"), last_date)
        )
        if len(daily_stats) >= n_batches:
            merge_updates(table, batch_updates, label)
            continue
        for low, high in _split_range(
            batch[0].first_id, batch[0].last_id + 1, -(-n_batches // len(daily_stats))
        ):
            merge_updates(
                table,
                batch_updates.filter(F.col("update_id").between(low, high - 1)),
                f"{label}_{low}_{high}",
            )


def _split_range(start: int, end: int, n_parts: int) -> list[tuple[int, int]]:
    """Split a half-open range into ``n_parts`` subranges of nearly equal length, or fewer if it is too short."""
    return list(
        pairwise(
            sorted(
                {end - (end - start) * part // n_parts for part in range(n_parts + 1)}
            )
        )
    )


def get_overdue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the overdue instalments table."""
    return KeyedTable(spark, path, OVERDUE_SCHEMA, INSTALMENT_KEY)


def seed_overdue(table: KeyedTable, book: LoanBook, loaded_before: date) -> None:
    """Seed ``table`` using payments loaded before the given date or timestamp, unless it is already initialized."""
    if not table.labels():
        loaded_payments = book.payments.filter(
            F.col("loaded_at") < timestamp_ntz_literal(loaded_before)
        )
        table.merge(
            "seed", get_overdue_instalments(replace(book, payments=loaded_payments))
        )


def refresh_overdue(table: KeyedTable, book: LoanBook, loaded_since: date) -> DataFrame:
    """Incrementally refresh ``table`` for loans with a payment loaded at or after ``loaded_since``.

    Only those loans are recomputed, each in full, because a late-arriving payment can affect much older instalments.
    Returns the instalments that were ``added``, ``removed`` or ``changed``, with their old and new shortfalls,
    and appends them to the change log (see :func:`read_change_log`). The refresh is idempotent: a rerun finds no
    differences and writes nothing. A change to only a loan's schedule or closure is not detected.
    """
    new_payments = book.payments.filter(
        (F.col("loaded_at") >= timestamp_ntz_literal(loaded_since))
        & F.col("order_id").isNotNull()
    )
    affected_ids = Lookup(new_payments.select("order_id").distinct(), "order_id")
    affected_book = replace(
        book,
        orders=affected_ids.join(book.orders, "left_semi"),
        plan=affected_ids.join(book.plan, "left_semi"),
        payments=affected_ids.join(book.payments, "left_semi"),
    )

    def pack_values(instalments: DataFrame, struct_name: str) -> DataFrame:
        return instalments.select(
            *INSTALMENT_KEY,
            F.struct(*instalments.drop(*INSTALMENT_KEY).columns).alias(struct_name),
        )

    old, new = F.col("old"), F.col("new")
    stored = pack_values(affected_ids.join(table.read(), "left_semi"), "old")
    recomputed = pack_values(get_overdue_instalments(affected_book), "new")
    differences = materialize(
        stored.join(recomputed, list(INSTALMENT_KEY), "full").filter(
            ~old.eqNullSafe(new)
        )
    )
    # Instalments that were only renumbered are upserted but excluded from the change log.
    changes = differences.filter(~old["shortfall"].eqNullSafe(new["shortfall"])).select(
        *INSTALMENT_KEY,
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_kind"),
        old["shortfall"].alias("old_shortfall"),
        new["shortfall"].alias("new_shortfall"),
    )
    if not differences.isEmpty():
        batch_id = len(table.labels())
        upserts = differences.filter(new.isNotNull()).select(*INSTALMENT_KEY, "new.*")
        folders.publish_batch(changes, f"{table.path}/_log/changes", batch_id)
        table.merge(
            f"refresh-{batch_id}", upserts, deleted=differences.filter(new.isNull())
        )
    return changes


def read_change_log(table: KeyedTable) -> DataFrame:
    """Read all changes that :func:`refresh_overdue` has logged for ``table``."""
    return folders.read_batches(
        table.spark, f"{table.path}/_log/changes", StructType.fromDDL(CHANGES_SCHEMA)
    )
