"""Tests for workbook parsing and downstream jobs. All sheets and corrupt files are synthetic."""

import io
import itertools
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans.ledger import queries, sheets
from tallyhouse.plans.ledger import sql as ledger_sql
from tallyhouse.plans.ledger.inbox import HEADERS, get_latest_versions, scan_inbox
from tallyhouse.sources.workbooks import scan_workbooks
from tallyhouse.streaming.queries import stream_ledger_workbooks
from tests.samples import SCHEMAS, generate_messy_tables, write_data_folder
from tests.spreadsheets import HEADER, build_workbook_from_xml, build_workbook
from tests.support import (
    build_arrow_table,
    assert_rows_equal,
    get_sample_data_folder,
    collect_sorted_rows,
    run_duckdb_sql,
    table,
    write_files,
)


def scan_workbook_contents(spark, *contents):
    return scan_workbooks(
        table(spark, "file int, content binary", enumerate(contents)),
        sheets.DEAL_SCHEMA,
        HEADERS,
    )


def read_cells(spark, content, *columns):
    return (
        scan_workbook_contents(spark, content)
        .filter("row_no is not null")
        .select("row_no", *columns)
    )


def test_maps_columns_by_header_and_preserves_row_numbers(spark):
    header = ["remark", *[None] * 24, *reversed(HEADER)]
    rows = {1: header, 3: ["only a remark"], 7: ["x", *[None] * 28, " a ", 2, 1]}
    assert_rows_equal(
        read_cells(spark, build_workbook(rows), "client_id", "deal_sum", "status"),
        [(7, 1, 2, " a ")],
    )


def test_cells_incompatible_with_column_type_are_null(spark):
    def make_row(client_id, amount, receiving_date):
        return [client_id, amount, None, None, None, None, receiving_date]

    rows = [
        make_row(Decimal("1.2E2"), Decimal("2.675"), Decimal("44378.999999999")),
        make_row(7.0, Decimal("5992.5100000000002"), "2021-07-01 09:30:00"),
        make_row(7.5, "12", "2021-07-01T09:30:00"),
        make_row("7", 1e30, 1e30),
        make_row(1e30, "-", -5_000_000),
        make_row(*[Decimal("1E-999999999")] * 3),
    ]
    assert_rows_equal(
        read_cells(
            spark,
            build_workbook([HEADER, *rows]),
            "client_id",
            "deal_sum",
            "receiving_date",
        ),
        [
            (2, 120, "2.68", "2021-07-02"),
            (3, 7, "5992.51", "2021-07-01 09:30"),
            (4,),
            (5,),
            (6,),
            (7,),
        ],
    )


def test_parses_rich_text_formulas_and_cells_without_references(spark):
    header_xml = "".join(f'<c t="str"><v>{name}</v></c>' for name in HEADER)
    row_xml = '<c t="b"><v>1</v></c><c><f>1+2</f><v>3</v></c><c t="s"><v>0</v></c><c/><c t="s"><v>1</v></c>'
    shared_strings_xml = "<si><r><t>ОПЛА</t></r><r><t>ЧЕНО</t></r><rPh><t>a reading aid</t></rPh></si><si><t/></si>"
    content = build_workbook_from_xml(
        f"<row>{header_xml}</row><row>{row_xml}</row>", shared_strings_xml
    )
    assert_rows_equal(
        read_cells(spark, content, "client_id", "deal_sum", "status", "new_current"),
        [(2, None, 3, "ОПЛАЧЕНО")],
    )


def test_unreadable_file_reports_error_and_yields_no_data_rows(spark):
    valid_workbook = build_workbook([HEADER, [1, 2]])
    incomplete_zip = io.BytesIO()
    with zipfile.ZipFile(incomplete_zip, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr("_rels/.rels", "<Relationships/>")
    header_xml = "".join(f'<c t="str"><v>{name}</v></c>' for name in HEADER)
    invalid_workbooks = [
        valid_workbook[:-30],
        b"",
        incomplete_zip.getvalue(),
        incomplete_zip.getvalue()[:45] + b"\xff" * 5 + incomplete_zip.getvalue()[50:],
        build_workbook([HEADER[:-1], [1, 2]]),
        build_workbook({2: HEADER}),
        build_workbook_from_xml(
            f"<row>{header_xml}</row><row><c><v>1</v></c></row><row>"
        ),
        build_workbook_from_xml(
            f'<row>{header_xml}</row><row><c t="s"><v>9</v></c></row>'
        ),
    ]
    result_df = scan_workbook_contents(
        spark, valid_workbook, *invalid_workbooks
    ).selectExpr("file", "row_no", "problem is not null")
    assert_rows_equal(
        result_df,
        [
            (0, None, False),
            (0, 2, False),
            *[(n, None, True) for n in range(1, len(invalid_workbooks) + 1)],
        ],
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the same messy sheets as ``ledger_rows`` and as workbooks, adding superseded and corrupt versions."""
    messy_rows = collect_sorted_rows(
        build_arrow_table(
            SCHEMAS["ledger_rows"], generate_messy_tables(seed=3)["ledger_rows"]
        )
    )
    sent_at = datetime(2022, 3, 13, 2, 30, 0, 500)
    stale_workbook = build_workbook([HEADER, [None, None, "Июль 2021"], [1, 999]])
    rows, files = [], []
    for index, (sheet_id, branch) in enumerate(
        {7: "head", 2: "_север/2 +*", 3: "", 9: "a__b"}.items()
    ):
        sheet_rows = [
            [None if cell == "" else cell for cell in row[2:10]]
            for row in messy_rows
            if row[1] == sheet_id
        ]
        sheet_rows = [
            [*row[:7], row[7] and row[7].replace(microsecond=0)] for row in sheet_rows
        ]
        rows += [
            (sheet_id * 1000 + row_no, 10 * index + 5, *row)
            for row_no, row in enumerate(sheet_rows, 2)
        ]
        serial_dates = [
            row[7] and (row[7] - datetime(1899, 12, 30)) / timedelta(days=1)
            for row in sheet_rows
        ]
        content = build_workbook(
            [
                HEADER,
                *[
                    [*row[:5], row[6], serial_date]
                    for row, serial_date in zip(sheet_rows, serial_dates)
                ],
            ],
            index % 2,
        )
        files += [
            (10 * index + 5, branch, sent_at, content),
            (10 * index - 95, branch, sent_at, stale_workbook),
            (
                10 * index + 106,
                branch,
                sent_at - timedelta(microseconds=1),
                stale_workbook,
            ),
            (10 * index + 7, branch, sent_at + timedelta(days=1), stale_workbook[:100]),
        ]
    return write_data_folder(
        tmp_path_factory.mktemp("workbooks"), ledger_rows=rows, ledger_workbooks=files
    )


def test_sheets_round_trip_through_workbooks(spark, folder):
    expected_sql = f"""
        SELECT sheet_id, row_id % 1000, {", ".join(sheets.DEAL_SCHEMA.names)} FROM ledger_rows
        WHERE {" IS NOT NULL OR ".join(sheets.DEAL_SCHEMA.names)} IS NOT NULL
    """
    current_df = queries.ledger_workbook_scan(spark, folder).filter(
        "file_id between 0 and 100"
    )
    assert_rows_equal(
        current_df, collect_sorted_rows(run_duckdb_sql(folder, expected_sql))
    )


def test_report_uses_only_latest_readable_workbooks(spark, folder):
    sql_fragments = {
        "revenue": f"'total', revenue FROM ({ledger_sql.REVENUE_SQL})",
        "manager_ranking": f"sale, takings FROM ({ledger_sql.MANAGER_RANKING_SQL})",
        "deal_mix": f"new_current, deals FROM ({ledger_sql.DEAL_MIX_SQL})",
        "document_counts": f"document_state, deals FROM ({ledger_sql.DOCUMENT_COUNTS_SQL})",
        "new_deals_eligible": f"'total', count(*) FROM ({ledger_sql.NEW_DEALS_ELIGIBLE_SQL})",
        "carryover_commission": f"sale, commission FROM ({ledger_sql.CARRYOVER_COMMISSION_SQL})",
    }
    expected_sql = " UNION ALL ".join(
        f"SELECT 'ledger_{query_name}', {fragment}"
        for query_name, fragment in sql_fragments.items()
    )
    assert_rows_equal(
        queries.ledger_workbook_report(spark, folder),
        collect_sorted_rows(run_duckdb_sql(folder, expected_sql)),
    )


def test_final_stream_output_reflects_latest_readable_workbooks(spark, folder):
    expected_sql = f"""
        SELECT branch_code, report_date, file_id, count(*),
               coalesce(sum(deal_sum) FILTER (status IS DISTINCT FROM 'ПРОСРОЧЕНО'), 0)
        FROM ({ledger_sql.DEALS_SQL}) JOIN ledger_workbooks ON sheet_id = file_id
        WHERE report_date IS NOT NULL GROUP BY ALL
    """
    assert_rows_equal(
        stream_ledger_workbooks(spark, folder),
        collect_sorted_rows(run_duckdb_sql(folder, expected_sql)),
    )


def test_latest_version_breaks_timestamp_ties_by_highest_file_id(spark, tmp_path):
    write_files(
        tmp_path,
        {
            f"north__2022-08-01T09-00-00__{file_id}.xlsx": build_workbook([HEADER])
            for file_id in (9, 10)
        },
    )
    latest_df = get_latest_versions(scan_inbox(spark.read, tmp_path))
    assert_rows_equal(latest_df.drop("path"), [("north", "2022-08-01 09:00", 10)])


def test_restatements_compare_first_and_latest_workbook_per_branch(spark, tmp_path):
    def build_monthly_workbook(**amounts_by_month):
        sections = [
            ([None, None, f"{month} 2021"], [1, amount])
            for month, amount in amounts_by_month.items()
        ]
        return build_workbook([HEADER, *itertools.chain(*sections)])

    versions = [
        build_monthly_workbook(Май=10, Июнь=20, Июль=30),
        build_monthly_workbook(Май=99),
        build_monthly_workbook(Май=10, Июнь=25, Август=5),
        b"cut off",
    ]
    files = [
        (n, "north", f"2022-08-0{n}", content) for n, content in enumerate(versions, 1)
    ]
    folder = write_data_folder(
        tmp_path, ledger_workbooks=[*files, (9, "south", "2022-08-01", versions[0])]
    )
    assert_rows_equal(
        queries.ledger_workbook_restatements(spark, folder),
        [
            ("north", "2021-06-01", 1, 1, 20, 25, 5),
            ("north", "2021-07-01", 1, 0, 30, 0, -30),
            ("north", "2021-08-01", 0, 1, 0, 5, 5),
        ],
    )


def test_deals_preserve_only_non_empty_extra_columns(spark, tmp_path):
    def make_row(note=None, client_id=None, status=None, sale=None, *extra_cells):
        return [note, client_id, None, status, sale, None, None, None, *extra_cells]

    header = ["note", *HEADER, None, "empty", "sum", "note"]
    rows = [
        make_row(None, "no number", "Июль 2021"),
        make_row("call", 1, "ВНУТРЕННИЙ", "-", Decimal("1.50"), None, 7),
        make_row(None, None, "Август 2021", None, None, None, None, " see above "),
        make_row(None, 2),
    ]
    files = [
        (1, "a", "2022-08-01", build_workbook([header, *rows])),
        (2, "a", "2022-08-02", build_workbook([header, rows[3]])),
    ]
    deals_df = queries.ledger_extra_columns(
        spark, write_data_folder(tmp_path, ledger_workbooks=files)
    )
    extra_names = ["note", "Unnamed: 8", "sum", "note"]
    assert_rows_equal(
        deals_df.select(
            "file_id", "row_no", "sale", "report_date", "extra_names", "extra_cells"
        ),
        [
            (1, 3, None, "2021-07-01", extra_names, ["call", "1.50", "7", None]),
            (1, 4, None, "2021-07-01", extra_names, [None, None, None, " see above "]),
            (1, 5, None, "2021-07-01", extra_names, [None] * 4),
            (2, 2, None, None, [], []),
        ],
    )


def test_scan_reads_all_valid_sample_workbooks(spark):
    folder = get_sample_data_folder("sf0.01")
    files = collect_sorted_rows(
        run_duckdb_sql(folder, "SELECT file_id, file_bytes FROM ledger_workbooks")
    )
    valid_file_ids = [
        (file_id,)
        for file_id, content in files
        if zipfile.is_zipfile(io.BytesIO(content))
    ]
    assert_rows_equal(
        queries.ledger_workbook_scan(spark, folder).select("file_id").distinct(),
        valid_file_ids,
    )
