"""Tests for the payment reversals job: rows read and output for edge-case journals. All payments are synthetic."""

import pytest

from tallyhouse.plans.loans import sql
from tallyhouse.plans.loans.queries import loan_payment_reversals
from tests.samples import write_data_folder
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    collect_row_metrics,
    run_duckdb_sql,
    interrupt_before_publish,
)

EXPECTED_SQL_BY_TABLE = {
    "booked_payments": "SELECT DISTINCT * FROM loan_payment_journal",
    "reversals": sql.PAYMENT_REVERSALS_SQL,
    "cleared_payments": sql.CLEARED_PAYMENTS_SQL,
    "cleared_overdue": sql.OVERDUE_WHEN_CLEARED_SQL,
}
PAYMENT_REVERSAL_PAIR = [(1, 7, "2022-07-01", 50), (2, 7, "2022-07-03", -50, 1)]
JOURNAL_CASES = {
    "empty": [],
    "no_reversal": PAYMENT_REVERSAL_PAIR[:1],
    "only_a_pair_and_its_copies": PAYMENT_REVERSAL_PAIR * 3,
    "nulls": [
        *PAYMENT_REVERSAL_PAIR,
        (3,),
        (4,),
        (5, None, None, -50, 4),
        (6, 7, "2022-07-01", -50),
        (7, 7, None, None, 1),
    ],
    "reversals_of_reversals": [
        *PAYMENT_REVERSAL_PAIR,
        (3, 7, "2022-07-04", -50, 2),
        (4, 7, "2022-07-04", -1, 4),
        (5, 7, None, -1, 9),
    ],
}


def assert_tables_match_sql(spark, folder, output):
    for name, query in EXPECTED_SQL_BY_TABLE.items():
        assert_tables_equal(
            spark.read.parquet(f"{output}/{name}"), run_duckdb_sql(folder, query)
        )


def test_payments_are_fully_scanned_only_to_deduplicate_filter_and_aggregate(
    spark, tmp_path
):
    journal = [
        *PAYMENT_REVERSAL_PAIR,
        *[(payment_id, 7, "2022-07-01", 10) for payment_id in range(3, 2000)],
    ]
    folder = write_data_folder(tmp_path, loan_payment_journal=journal)
    with collect_row_metrics(spark) as metrics:
        loan_payment_reversals(spark, folder)
    assert len(journal) < metrics["read"] < 3.1 * len(journal)


@pytest.mark.parametrize("journal", JOURNAL_CASES)
def test_output_tables_match_sql_for_edge_case_journals(spark, tmp_path, journal):
    folder = write_data_folder(
        tmp_path,
        loan_payment_journal=JOURNAL_CASES[journal],
        loan_plan=[(7, "2022-07-02", 50)],
    )
    loan_payment_reversals(spark, folder, f"{tmp_path}/out")
    assert_tables_match_sql(spark, folder, tmp_path / "out")


def test_payments_with_null_id_are_classified_and_retained(spark, tmp_path):
    null_id_payments = [(None, 7, "2022-07-01", 5), (None, 7, "2022-07-02", -5, 1)]
    folder = write_data_folder(
        tmp_path, loan_payment_journal=[*PAYMENT_REVERSAL_PAIR, *null_id_payments]
    )
    reversals_df = loan_payment_reversals(spark, folder, f"{tmp_path}/out")
    assert_rows_equal(
        reversals_df.select("payment_id", "verdict"),
        [(2, "paired"), (None, "mismatch")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/cleared_payments"), null_id_payments
    )


def test_distinct_payments_sharing_an_id_are_all_compared_and_removed_together(
    spark, tmp_path
):
    unrelated_payments = [(3, 7), (3, 8)]
    journal = [
        *PAYMENT_REVERSAL_PAIR,
        (1, 8, "2022-07-01", 10),
        (2, 8, "2022-07-01", 10),
        *unrelated_payments,
    ]
    reversals_df = loan_payment_reversals(
        spark,
        write_data_folder(tmp_path, loan_payment_journal=journal),
        f"{tmp_path}/out",
    )
    assert_rows_equal(
        reversals_df.select("payment_id", "verdict"), [(2, "paired"), (2, "mismatch")]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/cleared_payments"), unrelated_payments
    )


def test_interrupted_two_part_write_does_not_publish_partial_table(
    spark, messy_folder, tmp_path
):
    with interrupt_before_publish(f"{tmp_path}/reversals"):
        loan_payment_reversals(spark, messy_folder, str(tmp_path))
    assert not (tmp_path / "cleared_payments").exists()

    loan_payment_reversals(spark, messy_folder, str(tmp_path))
    assert_tables_match_sql(spark, messy_folder, tmp_path)
    assert not list((tmp_path / "_staging").iterdir())
