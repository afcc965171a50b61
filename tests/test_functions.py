"""Tests for column expressions against hand-computed values. The malformed strings are synthetic."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions import columns, dates, money, numbers, text
from tests.support import assert_rows_equal, table


def assert_function_results(spark, function, arg_types, cases):
    """Assert that ``function`` returns the expected result for each case.

    Each case lists the arguments, whose SQL types are ``arg_types``, followed by the expected result.
    """
    arg_names = [f"argument_{i}" for i in range(len(arg_types))]
    schema = ", ".join(
        [
            "case_no int",
            *[f"{name} {arg_type}" for name, arg_type in zip(arg_names, arg_types)],
        ]
    )
    input_df = table(
        spark, schema, [(case_no, *case[:-1]) for case_no, case in enumerate(cases)]
    )
    result_df = input_df.select(
        "case_no", function(*map(F.col, arg_names)).alias("result")
    )
    assert_rows_equal(
        result_df, [(case_no, case[-1]) for case_no, case in enumerate(cases)]
    )


def test_is_distinct_from_is_null_safe(spark):
    assert_function_results(
        spark,
        lambda value: columns.is_distinct_from(value, "a"),
        ["string"],
        [("a", False), ("A", True), (None, True)],
    )


def test_fingerprint_distinguishes_column_boundaries_and_nulls(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "abc"),
        ("abc", None),
        ("", "abc"),
        ("-", "abc"),
        (None, None),
    ]
    fingerprints_df = table(spark, "a string, b string", rows * 2).select(
        columns.fingerprint(["a", "b"])
    )
    assert fingerprints_df.distinct().count() == len(rows)


def test_parse_count_accepts_only_ascii_digits(spark):
    invalid = ["", "-1", "48211.5", "7,340", "1e3", "5\n", "\t5", "٣", "1" * 19, None]
    cases = [
        (" 007 ", 7),
        ("9" * 18, 10**18 - 1),
        *[(value, None) for value in invalid],
    ]
    assert_function_results(spark, numbers.parse_count, ["string"], cases)


def test_parse_grouped_count_strips_commas(spark):
    assert_function_results(
        spark,
        numbers.parse_grouped_count,
        ["string"],
        [("1,021", 1021), (" 1,2,3 ", 123), (",", None)],
    )


def test_is_number_accepts_only_floating_point_literals(spark):
    valid = ["-1", "48211.5", "1.2E+09", "\t.5\n", "5.", "NaN", "-inf", "+Infinity"]
    invalid = ["", "-", ".", "1,021", "2 048", "1d", "1_000", "0x10", "1e"]
    assert_function_results(
        spark,
        numbers.is_number,
        ["string"],
        [(value, value in valid) for value in valid + invalid],
    )


def test_amounts_round_to_cents_half_away_from_zero(spark):
    cases = [
        ("0.29", 29),
        ("0.28999999999999998", 29),
        ("2.675", 268),
        ("-0.005", -1),
        ("1.", None),
        ("1" * 16, None),
    ]
    assert_function_results(
        spark,
        lambda raw_amount: money.to_cents(money.parse_money(raw_amount)),
        ["string"],
        cases,
    )


def test_has_sub_cent_digits_ignores_trailing_zeros(spark):
    assert_function_results(
        spark,
        money.has_sub_cent_digits,
        ["string"],
        [("1.2300", False), ("1.2301", True), ("100", False)],
    )


def test_tiered_commission_applies_rate_to_full_amount(spark):
    tiers = [(Decimal(50_000), Decimal("0.06")), (Decimal(10_000), Decimal("0.05"))]
    cases = [
        (10_000, 300),
        ("10000.01", "500.0005"),
        (60_000, 3600),
        (-100, -3),
        (None, None),
    ]
    assert_function_results(
        spark,
        lambda amount: money.tiered_commission(amount, Decimal("0.03"), tiers),
        ["decimal(18,2)"],
        cases,
    )


def test_parse_month_label_requires_month_name_and_four_digit_year(spark):
    invalid = [
        "Июль",
        "Июль 21",
        "Июль  2021",
        " Июль 2021",
        "Июля 2021",
        "Июль 2021\n",
        "",
        None,
    ]
    cases = [
        ("Июль 2021", "2021-07-01"),
        ("ЯНВАРЬ 2022", "2022-01-01"),
        *[(label, None) for label in invalid],
    ]
    assert_function_results(spark, dates.parse_month_label, ["string"], cases)


def test_parse_month_label_accepts_custom_month_names(spark):
    assert_function_results(
        spark,
        lambda label: dates.parse_month_label(label, ["Jan", "Feb"]),
        ["string"],
        [("FEB 2020", "2020-02-01")],
    )


def test_parse_timestamp_rejects_invalid_or_incomplete_values(spark):
    invalid = [
        "2022-02-30",
        "2022-1-5",
        "2022-01-05 10:00",
        "2022-01-05 24:00:00",
        "2022-01-05 10:00:00Z",
    ]
    valid = ["2024-02-29", "2022-03-13 02:30:00", "2022-01-05T10:00:59"]
    assert_function_results(
        spark,
        dates.parse_timestamp,
        ["string"],
        [(t, t if t in valid else None) for t in valid + invalid],
    )


def test_is_same_month_requires_same_year(spark):
    cases = [
        ("2021-05-31 23:59", "2021-05-01", True),
        ("2022-05-10", "2021-05-01", False),
        (None, "2021-05-01", False),
    ]
    assert_function_results(
        spark, dates.is_same_month, ["timestamp_ntz", "date"], cases
    )


def test_align_day_to_month_returns_null_for_out_of_range_day(spark):
    cases = [
        ("2021-07-30", "2021-06-01", "2021-06-30"),
        ("2021-07-31", "2021-06-01", None),
    ]
    assert_function_results(
        spark, dates.align_day_to_month, ["timestamp_ntz", "date"], cases
    )


def test_month_range_is_inclusive(spark):
    cases = [
        ("2021-10-31", False),
        ("2021-11-01", True),
        ("2022-02-28", True),
        ("2022-03-01", False),
    ]
    assert_function_results(
        spark,
        lambda day: dates.is_in_month_range(day, date(2021, 11, 15), date(2022, 2, 1)),
        ["date"],
        cases,
    )


def test_seconds_since_truncates_and_ignores_dst(spark):
    cases = [
        ("2021-03-13 23:59:58.5", -1),
        ("2021-03-14 02:30", 9000),
        ("2021-03-15", 86_400),
    ]
    assert_function_results(
        spark,
        lambda timestamp: dates.seconds_since(timestamp, date(2021, 3, 14)),
        ["timestamp_ntz"],
        cases,
    )


def test_split_values_keeps_duplicates_and_drops_empty_values(spark):
    cases = [(" A ,B,, A,", "A|B|A"), ("A & B", "A & B"), (" , ", ""), (None, None)]
    assert_function_results(
        spark,
        lambda value: F.array_join(text.split_values(value), "|"),
        ["string"],
        cases,
    )


def test_tokenizer_removes_only_exact_stop_word_matches(spark):
    cases = [
        ("Don't Go - Remix BTS", "dont|go|bts"),
        ("Remix Zoë  Remixes go go Bts", "zo|remixes|go|go"),
    ]
    assert_function_results(
        spark,
        lambda title: F.array_join(
            text.tokenize_ascii_words(title, ["Remix", "Bts"]), "|"
        ),
        ["string"],
        cases,
    )


def test_normalize_label_leaves_unknown_labels_unchanged(spark):
    cases = [
        (" оплачено ", "ОПЛАЧЕНО"),
        ("OПЛAЧEHO", "ОПЛАЧЕНО"),
        ("оплачен ", "оплачен "),
        (None, None),
    ]
    assert_function_results(
        spark,
        lambda label: text.normalize_label(label, ["ОПЛАЧЕНО"]),
        ["string"],
        cases,
    )
