"""Tests for CSV ingestion. All input lines, including the malformed ones, are synthetic."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.plans.catalog import tracks
from tallyhouse.plans.loans.exports import load_exports
from tallyhouse.sources import delimited
from tests.support import (
    assert_rows_equal,
    override_conf,
    collect_sorted_rows,
    interrupt_before_publish,
    table,
    write_files,
)

PLAN_HEADER = "order_id,plan_at,plan_sum_total\n"


def split(spark, lines):
    df = table(spark, "line_no int, line string", enumerate(lines))
    return [
        row[1]
        for row in collect_sorted_rows(
            df.select("line_no", delimited.split_quoted_fields(F.col("line")))
        )
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text(' ",a\\é😀'), min_size=1, max_size=5), min_size=20, max_size=40
    )
)
def test_split_quoted_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert split(spark, buffer.getvalue().splitlines()) == records


def test_malformed_quoting_returns_null(spark):
    lines = ['"open,a', 'a,12" mix', '"closed"then,a', 'say "hi",a']
    assert split(spark, lines) == [None, None, None, ['say "hi"', "a"]]


def test_long_quoted_field_is_parsed_in_full(spark):
    assert split(spark, ['"' + 'a,"" ' * 100_000 + '",1']) == [['a," ' * 100_000, "1"]]


def test_read_csv_folder_returns_table_per_file_with_inferred_schema(spark, tmp_path):
    tracks_csv = 'artist(s)_name,energy_%\n"A, ""B""",83\n'
    write_files(
        tmp_path, {"tracks.csv": tracks_csv, "plan.csv": "x\n1.5\n", "notes.txt": ""}
    )
    tables = delimited.read_csv_folder(spark, tmp_path)
    assert {name: df.dtypes for name, df in tables.items()} == {
        "tracks": [("artist(s)_name", "string"), ("energy_%", "int")],
        "plan": [("x", "double")],
    }
    assert_rows_equal(tables["tracks"], [('A, "B"', 83)])


def test_rejected_lines_include_path_line_number_and_reason(spark, tmp_path):
    lines = [
        "1,2022-07-01,1.005",
        "",
        ",2022-07-01,1",
        "-1,,",
        "1,2022-02-30,1",
        "1,,1e3",
        "1,2",
        "2,,",
    ]
    write_files(
        tmp_path, {"in/my office/plan.csv": "\ufeff" + PLAN_HEADER + "\r\n".join(lines)}
    )
    tables = load_exports(spark, tmp_path / "in", tmp_path / "out")
    assert_rows_equal(
        tables["plan"], [("my office", 1, "2022-07-01", "1.01"), ("my office", 2)]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected").filter(
        "path like '%/plan.csv'"
    )
    assert_rows_equal(
        rejected_df.select("line_no", "reason", "line"),
        [
            (4, "no order_id", lines[2]),
            (5, "unreadable order_id", lines[3]),
            (6, "unreadable plan_at", lines[4]),
            (7, "unreadable plan_sum_total", lines[5]),
            (8, "2 fields instead of 3", lines[6]),
        ],
    )


def test_non_utf8_lines_are_rejected(spark, tmp_path):
    lines = [
        b"header",
        "Зима".encode("cp1251") + b"," * 23,
        b"\xf0",
        "Зима".encode() + b"," * 23,
        b"",
    ]
    write_files(tmp_path, {"tracks.csv": b"\r\n".join(lines)})
    scanned_df = tracks.scan_track_files(spark, tmp_path)
    assert_rows_equal(
        tracks.get_accepted_tracks(scanned_df).select("row_id", "track_name"),
        [(4, "Зима")],
    )
    rejected_df = tracks.get_rejected_lines(scanned_df).select("line_no", "reason")
    assert_rows_equal(rejected_df, [(2, "not UTF-8"), (3, "1 fields instead of 24")])


def test_multi_split_file_skips_only_its_first_line(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "in/a/plan.csv": "".join(
                f"{n},,{'x' if n % 50 == 0 else 1}\n" for n in range(1, 301)
            )
        },
    )
    with override_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        tables = load_exports(spark, tmp_path / "in", tmp_path / "out")
    assert_rows_equal(
        tables["plan"].select("order_id"), [(n,) for n in range(2, 301) if n % 50]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/rejected").select("line_no"),
        [(n,) for n in range(50, 301, 50)],
    )


def test_files_are_loaded_exactly_once_across_interruptions_and_reruns(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "in/a/plan.csv": PLAN_HEADER + "1,,\n1,,\n",
            "in/a/payments.csv": "header\n1,,\n",
        },
    )
    with interrupt_before_publish("payments/batch=0"):
        load_exports(spark, tmp_path / "in", tmp_path / "out")
    write_files(tmp_path, {"in/b/plan.csv": PLAN_HEADER + "2,,\n"})
    for _ in range(2):
        tables = load_exports(spark, tmp_path / "in", tmp_path / "out")
        assert_rows_equal(tables["plan"], [("a", 1), ("a", 1), ("b", 2)])
        assert_rows_equal(tables["payments"], [("a", 1)])
