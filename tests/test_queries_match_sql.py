"""Tests that every query expressible in plain SQL matches its reference SQL in columns, types and rows."""

import pytest

from tallyhouse.cli import get_query_registry
from tallyhouse.plans import overview
from tallyhouse.plans.catalog import sql as catalog_sql
from tallyhouse.plans.ledger import sql as ledger_sql
from tallyhouse.plans.loans import sql as loan_sql
from tallyhouse.streaming import sql as stream_sql
from tests.samples import generate_messy_tables, write_data_folder
from tests.support import (
    LARGE_DATA_CONF,
    assert_tables_equal,
    override_conf,
    get_sample_data_folder,
    run_duckdb_sql,
)

QUERIES = get_query_registry()
SQL_MODULES = {
    "ledger": ledger_sql,
    "loan": loan_sql,
    "catalog": catalog_sql,
    "stream": stream_sql,
}
SQL_OVERRIDES = {
    "table_overview": overview.TABLE_OVERVIEW_SQL,
    "csv_file_preview": overview.FILE_PREVIEW_SQL,
    "ledger_normalize": ledger_sql.DEALS_SQL,
    "catalog_clean": catalog_sql.CLEAN_TRACKS_SQL,
    "stream_payment_daily_totals": stream_sql.DAILY_TOTALS_SQL,
}
# These queries read workbooks, compute estimates or train models. They have their own round-trip,
# brute-force or accuracy tests.
WITHOUT_SQL = [
    "ledger_workbook_scan",
    "ledger_extra_columns",
    "ledger_workbook_report",
    "ledger_workbook_restatements",
    "stream_ledger_workbooks",
    "loan_implied_rate",
    "loan_overdue_risk_model",
    "loan_paying_loans_approx",
    "loan_shortfall_quantiles_approx",
    "catalog_credit_mean_intervals",
    "catalog_popularity_model",
    "catalog_profile_approx",
    "catalog_sound_clusters",
]
WITH_SQL = [name for name in QUERIES if name not in WITHOUT_SQL]
# Together, these queries cover every size-dependent execution plan.
SIZE_DEPENDENT_QUERIES = [
    "ledger_normalize",
    "ledger_section_ranges",
    "ledger_sheet_preview",
    "ledger_revenue_curve",
    "ledger_manager_ranking",
    "ledger_client_concentration",
    "loan_folder_load",
    "loan_payment_reversals",
    "loan_key_audit",
    "loan_repayment_profile",
    "loan_plan_rescale",
    "loan_reported_lookup",
    "loan_paid_as_of",
    "loan_overdue_refresh",
    "loan_longest_overdue_run",
    "loan_shortfall_stats",
    "loan_peak_drilldown",
    "loan_cure_times",
    "loan_trend_after_repair",
    "catalog_duplicate_rows",
    "catalog_collaboration_groups",
    "catalog_word_cloud_terms",
]


def assert_query_matches_sql(spark, name, folder):
    domain, _, query_suffix = name.partition("_")
    sql = SQL_OVERRIDES.get(name) or getattr(
        SQL_MODULES[domain], f"{query_suffix.upper()}_SQL"
    )
    assert_tables_equal(QUERIES[name](spark, folder), run_duckdb_sql(folder, sql))


@pytest.fixture(scope="module")
def other_messy_folder(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=2)
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_data(spark, name):
    assert_query_matches_sql(spark, name, get_sample_data_folder("sf0.01"))


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_messy_data(spark, name, messy_folder):
    assert_query_matches_sql(spark, name, messy_folder)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_data_plans(spark, name, other_messy_folder):
    with override_conf(spark, LARGE_DATA_CONF):
        assert_query_matches_sql(spark, name, other_messy_folder)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_empty_tables(spark, name, empty_folder):
    assert_query_matches_sql(spark, name, empty_folder)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_queries_without_sql_accept_empty_tables(spark, name, empty_folder):
    expected_row_counts = {
        "ledger_workbook_report": 2,
        "catalog_popularity_model": 12,
        "catalog_profile_approx": 24,
    }
    assert len(QUERIES[name](spark, empty_folder).collect()) == expected_row_counts.get(
        name, 0
    )
