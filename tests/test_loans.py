"""Tests for the arrears rules and stored table maintenance, using hand-computed loan examples."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.loans import (
    ageing,
    arrears,
    interest,
    maintenance,
    repayment,
    trends,
)
from tallyhouse.plans.loans.book import (
    LoanBook,
    assess_instalments,
    get_overdue_instalments,
    compute_shortfalls,
)
from tallyhouse.plans.loans.queries import read_book
from tallyhouse.plans.loans.sql import ORDERS_UPSERT_SQL, OVERDUE_SQL
from tallyhouse.sources.tables import read_table
from tests.samples import SCHEMAS
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    assert_tables_equal,
    override_conf,
    collect_row_metrics,
    run_duckdb_sql,
    interrupt_before_publish,
    table,
)


@pytest.fixture
def one_loan(spark):
    def build_book(plan, payments, closed_at=None):
        return LoanBook(
            orders=table(spark, SCHEMAS["loan_orders"], [(1, None, None, closed_at)]),
            plan=table(spark, SCHEMAS["loan_plan"], [(1, *row) for row in plan]),
            payments=table(
                spark, SCHEMAS["loan_payments"], [(1, *row) for row in payments]
            ),
        )

    return build_book


def test_payment_at_end_of_due_date_is_on_time(one_loan):
    book = one_loan(
        [("2022-07-01", 100)], [("2022-07-01 23:59:59", 60), ("2022-07-02", 40)]
    )
    assert_rows_equal(compute_shortfalls(book).select("shortfall"), [(40,)])


def test_shortfall_tolerance_is_one_cent(one_loan):
    book = one_loan(
        [("2022-07-01", "100.01"), ("2022-07-02", "100.02")], [("2022-06-01", 100)]
    )
    assert_rows_equal(
        get_overdue_instalments(book).select("n_payment", "shortfall"), [(2, "0.02")]
    )


def test_instalments_due_after_loan_closure_are_excluded(one_loan):
    plan = [("2022-07-01 10:00", 100), ("2022-07-01 10:01", 200)]
    book = one_loan(plan, [("2022-06-01", 1)], closed_at="2022-07-01 10:00")
    assert_rows_equal(
        get_overdue_instalments(book).select("shortfall", "is_closed"), [(99, True)]
    )


def test_instalments_before_first_payment_appear_only_in_full_assessment(one_loan):
    book = one_loan([("2022-07-01", 100), ("2022-07-15", 200)], [("2022-07-08", 50)])
    assert_rows_equal(
        get_overdue_instalments(book).select("n_payment", "shortfall"), [(1, 150)]
    )
    assert_rows_equal(
        assess_instalments(book).select("instalment_no", "shortfall", "is_overdue"),
        [(1, 100, True), (2, 150, True)],
    )


def test_consecutive_overdue_count_spans_runs_but_longest_run_does_not(one_loan):
    plan = [(f"2022-07-0{n}", 100 * n) for n in range(1, 6)]
    overdue_df = get_overdue_instalments(
        one_loan(plan, [("2022-06-30", 0), ("2022-07-03", 300)])
    )
    runs_df = arrears.find_overdue_runs(overdue_df)
    assert_rows_equal(arrears.count_by_first_overdue(overdue_df), [(1, 1, 4)])
    assert_rows_equal(arrears.count_consecutive_overdue(runs_df), [(3, 1)])
    assert_rows_equal(
        arrears.find_longest_runs(runs_df), [(1, 4, 2, 2, "2022-07-01", "2022-07-02")]
    )


def test_peak_date_tie_resolves_to_earliest_date(one_loan):
    overdue_df = get_overdue_instalments(
        one_loan(
            [("2022-07-02", 100), ("2022-07-01", 100), ("2022-07-03", 900)],
            [("2022-06-01", 1)],
        )
    )
    daily_df = trends.compute_daily_arrears(overdue_df, as_of=date(2022, 7, 2))
    assert_rows_equal(trends.find_peak_date(daily_df), [("2022-07-01", 99, 1, 99)])
    assert_rows_equal(
        trends.add_moving_averages(daily_df).filter("is_peak").select("due_date"),
        [("2022-07-01",)],
    )


def test_has_long_schedule_requires_many_distinct_intraday_due_times(spark, one_loan):
    with override_conf(spark, LARGE_DATA_CONF):
        assert not one_loan([("2022-07-01", 1)] * 9, []).has_long_schedule
        assert one_loan(
            [(f"2022-07-01 0{hour}:00", 1) for hour in range(9)], []
        ).has_long_schedule


def test_payments_settle_oldest_instalment_first(one_loan):
    book = one_loan(
        [("2022-07-01", 100), ("2022-08-15", 200)],
        [("2022-08-20", 100)],
        closed_at="2022-09-30 18:00",
    )
    month_ends = [
        date(2022, 6, 30),
        date(2022, 7, 31),
        date(2022, 8, 31),
        date(2022, 9, 30),
    ]
    assert_rows_equal(
        ageing.compute_ageing(book, month_ends),
        [(month_ends[1], "30-59", 1, 100), (month_ends[2], "0-29", 1, 100)],
    )
    assert_rows_equal(
        ageing.compute_roll_rates(book, month_ends),
        [
            (month_ends[1], "30-59", "0-29", 1, 1.0),
            (month_ends[2], "0-29", "closed", 1, 1.0),
        ],
    )


def test_ageing_buckets_sum_to_outstanding_arrears(spark, messy_folder):
    book = read_book(spark, messy_folder)
    as_of = date(2022, 11, 7)
    ageing_totals = (
        ageing.compute_ageing(book, [as_of])
        .filter("band != 'current'")
        .agg(F.sum("loans"), F.sum("amount"))
        .first()
    )
    assert_rows_equal(
        trends.compute_outstanding_arrears(book, as_of, as_of),
        [(as_of, *ageing_totals)],
    )


@pytest.fixture
def stored_orders(spark, messy_folder, tmp_path):
    orders_table = maintenance.get_orders_table(spark, tmp_path / "orders")
    maintenance.seed_orders(
        orders_table, read_table(spark, messy_folder, "loan_orders")
    )
    return orders_table


def test_merge_handles_duplicate_and_out_of_order_updates(
    spark, messy_folder, stored_orders
):
    updates_df = read_table(spark, messy_folder, "loan_order_updates")
    for batch_id, predicate in enumerate(
        ["day(exported_at) > 12", "update_id % 2 = 1", "true", "update_id < 15"]
    ):
        maintenance.merge_updates(
            stored_orders, updates_df.filter(predicate), f"batch-{batch_id}"
        )
    assert_tables_equal(
        stored_orders.read().drop("update_id"),
        run_duckdb_sql(messy_folder, ORDERS_UPSERT_SQL),
    )


def test_restart_merges_remaining_exports(spark, messy_folder, stored_orders):
    updates_df = read_table(spark, messy_folder, "loan_order_updates")
    with interrupt_before_publish("00000002."):
        maintenance.merge_exports(stored_orders, updates_df)
    assert stored_orders.read().agg(F.max(F.dayofmonth("exported_at"))).first()[0] == 12

    maintenance.merge_exports(stored_orders, updates_df)
    maintenance.merge_exports(stored_orders, updates_df)
    assert len(stored_orders.labels()) == 3
    assert_tables_equal(
        stored_orders.read().drop("update_id"),
        run_duckdb_sql(messy_folder, ORDERS_UPSERT_SQL),
    )


def test_single_nightly_export_is_merged_in_two_batches(
    spark, messy_folder, stored_orders
):
    updates_df = read_table(spark, messy_folder, "loan_order_updates").filter(
        "day(exported_at) = 12"
    )
    for _ in range(2):
        maintenance.merge_exports(stored_orders, updates_df)
    assert len(stored_orders.labels()) == 3
    latest_updates_df = updates_df.groupBy("order_id").agg(
        F.max("update_id").alias("update_id")
    )
    assert_tables_equal(
        stored_orders.read().select("order_id", "update_id").dropna(), latest_updates_df
    )


def test_interest_solver_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(interest, "_MAX_STEPS", 2)
    with pytest.raises(ArithmeticError):
        interest._solve_daily_factors(
            pa.array([[{"days": 1, "share": 0.5}, {"days": 400, "share": 9.0}]])
        )


def test_repayment_profile_for_lump_sum_at_end_of_term(spark):
    book = LoanBook(
        orders=table(spark, SCHEMAS["loan_orders"], [(1, None, "2022-06-01 15:00")]),
        plan=table(
            spark, SCHEMAS["loan_plan"], [(1, "2022-06-10", 50), (1, "2022-08-30", 100)]
        ),
        payments=table(
            spark,
            SCHEMAS["loan_payments"],
            [(1, "2022-08-22", 100), (1, "2022-08-31", -10)],
        ),
    )
    unpaid_stages = [(3, stage, 1, 0.5, 0.0, 0) for stage in range(1, 10)]
    expected = [*unpaid_stages, (3, 10, 1, 1.0, 1.0, 1), (3, 11, 1, 1.0, 0.9, 0)]
    assert_rows_equal(
        repayment.compute_repayment_profile(book, date(2022, 12, 8)), expected
    )


def profile_of(spark, **rows_by_table):
    book = LoanBook(
        **{
            name: table(spark, SCHEMAS[f"loan_{name}"], rows_by_table[name])
            for name in rows_by_table
        }
    )
    return repayment.compute_repayment_profile(book, date(2022, 12, 8))


def test_repayment_profile_shuffles_each_row_once(spark):
    orders = [(order_id, None, "2022-06-01") for order_id in range(500)]
    entries = [
        (order_id, f"2022-07-0{day}", 100)
        for day in range(1, 5)
        for order_id in range(500)
    ]
    with override_conf(spark, LARGE_DATA_CONF), collect_row_metrics(spark) as metrics:
        profile_of(spark, orders=orders, plan=entries, payments=entries).collect()
    assert 4500 <= metrics["shuffled"] < 5000


@pytest.mark.parametrize("sweeps", [0, 200])
def test_repayment_profile_skips_nulls_counts_duplicates_and_fills_empty_stages(
    spark, any_scale, sweeps
):
    orders = [(order_id, None, "2022-06-01") for order_id in (1, 2, 3, 4, None)] + [
        (5, None, None)
    ]
    plan = [
        (1, "2022-06-04", 200),
        (1, "2022-06-04", 200),
        (1, "2022-06-11", 100),
        (1, "2022-07-01"),
        (1, None, 900),
    ]
    plan += [
        (2, "2022-06-11", 100),
        (3, "2022-12-09", 100),
        *[(order_id, "2022-06-11", 100) for order_id in (5, 6, None)],
    ]
    payments = [
        (1, "2022-06-06", 100),
        (1, "2022-06-06", 100),
        (1, "2022-06-09", 200),
        (1, "2022-06-12", -100),
    ]
    payments += [
        (1, None, 50),
        (1, "2022-06-02"),
        (1, "2022-12-09", 50),
        (None, "2022-06-02", 5),
        (4, "2022-06-02", 5),
    ]
    payments += [(2, "2022-06-03", 1), (2, "2022-06-03", -1)] * sweeps
    scheduled_shares = [0.0] * 2 + [0.5] * 7 + [1.0] * 2
    paid_shares = [0.0] * 4 + [0.5] * 3 + [1.0] * 3 + [0.75]
    expected = [
        (
            1,
            stage,
            2,
            scheduled_shares[stage - 1],
            paid_shares[stage - 1],
            int(stage == 8),
        )
        for stage in range(1, 12)
    ]
    assert_rows_equal(
        profile_of(spark, orders=orders, plan=plan, payments=payments), expected
    )


def test_duplicate_order_is_profiled_once_with_doubled_payments(spark):
    entries = [(1, "2022-06-11", 100)]
    profile_df = profile_of(
        spark, orders=[(1, None, "2022-06-01")] * 2, plan=entries, payments=entries
    )
    assert_rows_equal(profile_df.filter("stage = 10"), [(1, 10, 1, 1.0, 2.0, 1)])


def test_refresh_overdue_matches_full_recompute_and_is_idempotent(
    spark, messy_folder, tmp_path
):
    book = read_book(spark, messy_folder)
    since = date(2022, 12, 1)
    overdue_table = maintenance.get_overdue_table(spark, tmp_path / "overdue")
    maintenance.seed_overdue(overdue_table, book, since)
    assert not maintenance.refresh_overdue(overdue_table, book, since).isEmpty()
    assert_tables_equal(overdue_table.read(), run_duckdb_sql(messy_folder, OVERDUE_SQL))

    assert maintenance.refresh_overdue(overdue_table, book, since).isEmpty()
    assert len(overdue_table.labels()) == 2


def test_renumbered_instalment_is_updated_but_not_reported_as_changed(
    spark, one_loan, tmp_path
):
    payments = [("2022-07-08", 50, "2022-07-08"), ("2022-06-30", 0, "2022-12-01")]
    book = one_loan([("2022-07-01", 100), ("2022-07-15", 200)], payments)
    since = date(2022, 12, 1)
    overdue_table = maintenance.get_overdue_table(spark, tmp_path)
    maintenance.seed_overdue(overdue_table, book, since)
    assert_rows_equal(
        maintenance.refresh_overdue(overdue_table, book, since),
        [(1, "2022-07-01", "added", None, 100)],
    )
    assert_rows_equal(
        overdue_table.read().select("n_payment", "shortfall"), [(1, 100), (2, 150)]
    )
