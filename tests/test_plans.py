"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tallyhouse.cli import get_query_registry
from tallyhouse.plans.loans import exports
from tests.support import override_conf, get_sample_data_folder, write_files

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""

    def explain_query(name):
        with override_conf(spark, NO_BROADCAST_OR_COALESCE_CONF):
            get_query_registry()[name](
                spark, get_sample_data_folder("sf0.001")
            ).explain()
        return capsys.readouterr().out

    return explain_query


def get_shuffle_keys(plan):
    keys = re.findall(r"(?<!Reused)Exchange hashpartitioning\((.*?), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def test_arrears_aggregate_payments_by_day_before_shuffling_by_loan(plan_of):
    assert get_shuffle_keys(plan_of("loan_longest_overdue_run")) == [
        "order_id",
        "order_id",
        "order_id, day",
        "order_id, plan_at",
    ]


def test_as_of_date_filter_is_pushed_down(plan_of):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: \[.*?\]", plan_of("loan_daily_amount"))
    )
    assert (
        "LessThan(plan_at,2022-12-09" in pushed_filters
        and "LessThan(paid_at,2022-12-09" in pushed_filters
    )


def test_month_filter_applies_to_heading_ranges_without_sorting_deals(plan_of):
    plan = re.sub(r"#\d+L?", "", plan_of("ledger_revenue"))
    assert re.findall(r"Sort \[(.*?)\]", plan) == [
        "sheet_id ASC NULLS FIRST, _block ASC NULLS FIRST"
    ]
    assert re.search(
        r"ShuffledHashJoin(?s:.*)Filter .*2021-07-01.*\n.*Generate inline", plan
    )
    assert plan.count("FileScan") == 1


def test_accepted_csv_lines_are_never_shuffled(spark, plan_of, capsys, tmp_path):
    assert "Exchange" not in plan_of("catalog_csv_scan")
    write_files(
        tmp_path, {"north/plan.csv": "order_id,plan_at,plan_sum_total\n1,,\n1,bad,\n"}
    )
    with override_conf(spark, NO_BROADCAST_OR_COALESCE_CONF):
        exports.build_typed_tables(
            exports.scan_exports(spark.read, tmp_path), tmp_path
        )["plan"].explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and re.search(
        r"PartitionFilters: \[[^]]*accepted[^]]*= plan", plan
    )


def test_top_k_query_prunes_columns_and_avoids_full_sort(plan_of):
    plan = plan_of("catalog_largest_collaborations")
    assert (
        "struct<row_id:bigint,track_name:string,artists_name:string,artist_count:bigint>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "ledger_revenue_curve",
        "ledger_sheet_preview",
        "loan_cure_times",
        "loan_ageing",
        "catalog_oldest_tracks",
    ],
)
def test_only_slice_totals_are_shuffled_to_single_partition(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)
    for child_node in re.findall(r"Exchange SinglePartition.*\n\W*(.*)", plan):
        assert re.match(r"HashAggregate\(keys=\[_slice#\d+\]", child_node)
