"""Test cross-site boilerplate removal against exact site counts."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries, sql
from tallyhouse.llm.boilerplate import (
    find_boilerplate_lines,
    remove_boilerplate,
    strip_boilerplate,
)
from tests.llm.brute_force import expected_stripped_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    query_sample_rows,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    get_sample_data_folder,
    run_duckdb_sql,
)

PAGES = [
    (10, "Menu\nown text\n\nMenu\nOur shop", "a"),
    (10, "  Menu\r\nother text\n\nOur shop", "b"),
    (None, "Menu\n\nmenu", None),
    (12, "Menu\n", None),
    *[(20 + n, "Our shop\nOur shop", "a") for n in range(30)],
]


def test_strips_only_lines_meeting_distinct_site_threshold(spark, any_scale):
    rows = [*PAGES, *EDGE_CASE_ROWS, (99, "Menu\nstays\n" * 20_000, "a")]
    assert_rows_equal(
        strip_boilerplate(make_documents_df(spark, rows), min_sites=3),
        expected_stripped_rows(rows, 3),
    )


@pytest.mark.parametrize("precision", [8, 12])
def test_low_precision_sketches_find_exact_boilerplate_lines(spark, precision):
    site_counts = [1, 100, *range(590, 610), 3000]
    rows = [
        (site, "\n".join(f"on {n}" for n in site_counts if site < n), f"site {site}")
        for site in range(3000)
    ]
    result = find_boilerplate_lines(
        make_documents_df(spark, rows), min_sites=600, precision=precision
    ).collect()
    assert sorted(row.sites for row in result if row.exact) == list(range(600, 610))
    assert [row.sites for row in result if not row.exact] == [
        pytest.approx(3000, rel=0.2)
    ]


def test_preserves_columns_and_drops_boilerplate_only_documents(spark):
    docs = make_documents_df(spark, [*PAGES[:4], (1, None), (2, " ")]).withColumn(
        "n_chars", F.lit(-1)
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert cleaned.dtypes == docs.dtypes
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_chars", "n_removed"),
        [
            (10, "own text\n\nOur shop", 18, "my n_removed"),
            (10, "other text\n\nOur shop", 20, "my n_removed"),
            (None, "\nmenu", 5, "my n_removed"),
            (1, None, -1, "my n_removed"),
            (2, " ", -1, "my n_removed"),
        ],
    )


def test_preserves_syndicated_articles(spark):
    article = f"{generate_text(1, 25)}\n{generate_text(2, 25)}"
    notice = generate_text(3, 49)
    rows = [
        (n, text, site)
        for n, text in enumerate([article, notice, f"own words\n{notice}"])
        for site in "abc"
    ]
    docs = make_documents_df(spark, rows[:7]).withColumns(
        {"n_chars": F.lit(-1), "original": F.lit("mine")}
    )
    assert_rows_equal(
        remove_boilerplate(docs, min_sites=3).select(
            "doc_id", "text", "n_chars", "original"
        ),
        [*[(0, article, -1, "mine")] * 3, (2, "own words", 9, "mine")],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_boilerplate(make_documents_df(spark, [])), [])


def test_sample_documents_match_exact_counts(spark):
    expected = expected_stripped_rows(
        query_sample_rows("SELECT doc_id, text, source FROM documents", "sf0.01"), 10
    )
    assert any(n_removed for *_, n_removed in expected)
    stripped = queries.texts_without_boilerplate(
        spark, get_sample_data_folder("sf0.01")
    )
    assert_rows_equal(stripped, expected)
    assert_tables_equal(
        stripped,
        run_duckdb_sql(
            get_sample_data_folder("sf0.01"), sql.TEXTS_WITHOUT_BOILERPLATE_SQL
        ),
    )
