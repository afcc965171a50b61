"""Tests for the ledger business rules against hand-computed results. Managers and deals are synthetic."""

from datetime import date

import pytest

from tallyhouse.plans.ledger import audits, bonuses, sales, sheets
from tallyhouse.plans.ledger.labels import (
    INTERNAL,
    NEW,
    ONGOING,
    ORIGINAL,
    OVERDUE,
    PAID,
    SCAN,
)
from tallyhouse.plans.ledger.reports import summarize_by_manager
from tests.samples import SCHEMAS
from tests.support import assert_rows_equal, table

JUNE, JULY = date(2021, 6, 1), date(2021, 7, 1)


def make_deal_row(amount, status=PAID, kind=ONGOING, document=ORIGINAL, received=None):
    return 1, amount, status, "Яров", kind, None, document, received


@pytest.fixture
def deals_of(spark):
    def build_deals(*rows):
        sheet_rows = [
            (None, None, row) if isinstance(row, str) else row for row in rows
        ]
        return sheets.normalize(
            table(
                spark,
                SCHEMAS["ledger_rows"],
                [(n, 1, *row) for n, row in enumerate(sheet_rows)],
            )
        )

    return build_deals


def test_report_date_is_null_without_valid_month_header(deals_of):
    deals_df = deals_of(
        make_deal_row(1),
        "Июнь 2021",
        (),
        make_deal_row(2),
        "Прочее",
        make_deal_row(3),
        "Май 2021",
        "ИЮЛЬ 2021",
        make_deal_row(4),
    )
    assert_rows_equal(
        deals_df.select("deal_sum", "report_date"),
        [(1, None), (2, JUNE), (3, None), (4, JULY)],
    )


def test_internal_deals_count_towards_revenue_but_not_manager_sales(deals_of):
    deals_df = deals_of(
        "Июль 2021",
        make_deal_row(1, status=None),
        make_deal_row(10, INTERNAL),
        make_deal_row(100, OVERDUE),
        make_deal_row(None),
    )
    assert_rows_equal(sales.compute_revenue(deals_df, JULY), [(3, 11)])
    assert_rows_equal(sales.sum_sales_by_manager(deals_df, JULY), [("Яров", 101)])


def test_running_revenue_continues_after_null_amount(deals_of):
    deals_df = deals_of(
        "Июнь 2021",
        make_deal_row(5),
        make_deal_row(None),
        "Июль 2021",
        make_deal_row(-2),
        "Август 2021",
        make_deal_row(70),
    )
    running_revenue_df = sales.revenue_curve(deals_df, JUNE, through=JULY)
    assert_rows_equal(
        running_revenue_df.select("deal_no", "running_revenue"),
        [(1, 5), (2, None), (3, 3)],
    )


def test_cutoff_boundary_differs_between_balance_carryover_and_summary(deals_of):
    received_by_amount = {
        100: "2021-07-01",
        1000: "2021-07-01 09:00",
        10_000: "2021-07-02",
    }
    deals_df = deals_of(
        "Июнь 2021",
        *[
            make_deal_row(amount, received=timestamp)
            for amount, timestamp in received_by_amount.items()
        ],
    )
    assert_rows_equal(
        bonuses.compute_bonus_balance(deals_df, JULY).select("balance"), [(333,)]
    )
    assert_rows_equal(
        bonuses.carryover_commission(deals_df, JULY).select("commission"), [(330,)]
    )
    assert_rows_equal(summarize_by_manager(deals_df).select("commission"), [(300,)])


def test_bonus_is_paid_on_receipt_of_original_but_not_before_deal_month(deals_of):
    deals_df = deals_of(
        "Июнь 2021",
        make_deal_row(100, kind=NEW, received="2021-08-15"),
        make_deal_row(1000, received="2021-05-15"),
        make_deal_row(5000, document=SCAN, received="2021-06-15"),
    )
    assert_rows_equal(
        bonuses.compute_bonus_rollforward(deals_df),
        [("Яров", JUNE, 37, 30, 7), ("Яров", "2021-08-01", 0, 7, 0)],
    )


def test_label_repair_can_add_and_remove_bonuses(deals_of):
    deal_kwargs = {"received": "2021-06-15"}
    deals_df = deals_of(
        "Июнь 2021",
        make_deal_row(100, "оплачено", NEW, **deal_kwargs),
        make_deal_row(1000, "Просрочено", **deal_kwargs),
        make_deal_row(9, **deal_kwargs),
    )
    assert_rows_equal(audits.compare_bonus_after_repair(deals_df), [("Яров", 2, 30, 7)])
