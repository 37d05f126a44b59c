import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import date_rule, parse_mixed_date
from tillroll.functions.masking import hash_email, mask_phone
from tillroll.functions.money import format_count, format_inr, format_percent, revenue
from tillroll.functions.text import (
    normalize_title,
    standardize_category,
    standardize_product,
    strip,
    title_case,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strip_removes_unicode_white_space(spark):
    assert one_col(spark, ["  a b　\t", None], strip) == ["a b", None]


def test_category_aliases_and_pass_through(spark):
    got = one_col(spark, [" ELEC ", "home", "Toys", "Clothing ", None], standardize_category)
    assert got == ["Electronics", "Home Appliances", "toys", "Clothing", None]


def test_product_keywords_in_list_order(spark):
    got = one_col(spark, ['laptop 15"', "headphones", "tv sofa", "lap top", "LED TV", None], standardize_product)
    assert got == ["Laptop", "Phone", "Sofa", "Lap Top", "TV", None]


def test_title_case_starts_words_after_any_non_letter(spark):
    assert one_col(spark, ["UPI", "net-banking", "LED TV", "o'neil"], title_case) == [
        "Upi",
        "Net-Banking",
        "Led Tv",
        "O'Neil",
    ]
    assert one_col(spark, ["  credit card "], normalize_title) == ["Credit Card"]


def test_title_case_leaves_cased_characters_that_are_no_letters(spark):
    assert one_col(spark, ["part ⅷ of tEN", "ⓐb éCLAIR", "éCLAIR"], title_case) == ["Part ⅷ Of Ten", "ⓐB Éclair", "Éclair"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("45997", dt.date(2025, 12, 6)),
        ("45997.0", dt.date(2025, 12, 6)),
        ("1", dt.date(1899, 12, 31)),
        ("2026", dt.date(1905, 7, 18)),
        ("02-19-2026", dt.date(2026, 2, 19)),
        ("2-9-2026", dt.date(2026, 2, 9)),
        ("2026-02-19", dt.date(2026, 2, 19)),
        (" 45997 ", dt.date(2025, 12, 6)),
        ("2958466", None),
        ("02-30-2026", None),
        ("45997.5", None),
        ("junk", None),
        ("2025/13/01", None),
        (None, None),
    ],
)
def test_parse_mixed_date(spark, text, expected):
    assert one_col(spark, [text], parse_mixed_date) == [expected]


def test_date_rule(spark):
    assert one_col(spark, ["45997", "2-9-2026", "TBD", None], date_rule) == ["serial", "string", "failed", "failed"]


def test_email_digest_ignores_case_and_padding(spark):
    a, b, n = one_col(spark, [" A@Example.com ", "a@example.com", None], hash_email)
    assert a == b
    assert n == "6a699266c344aa19cad935784dd7e4c904db86c3ecdcdeaad1779c542a2591ea"


def test_phone_mask(spark):
    got = one_col(spark, ["9876543210", "12-345", "1234", "98-7", None], mask_phone)
    assert got == ["XXXXXX3210", "XXXXXX2345", "XXXXXX", "XXXXXX", "XXXXXX"]


def test_revenue_rounds_half_even_and_reads_missing_as_zero(spark):
    rows = [(100.0, 2.0, 0.1), (100.0, 2.0, None), (None, 2.0, 0.0), (0.125, 1.0, 0.0), (10.0, float("nan"), 0.0)]
    df = spark.createDataFrame(rows, "p double, q double, d double")
    got = [r[0] for r in df.select(revenue("p", "q", "d")).collect()]
    assert got == [180.0, 200.0, 0.0, 0.12, 0.0]


def test_indian_grouping(spark):
    got = one_col(spark, [12345678.9, 999.0, -1000.0, 0.0, 100000.0], format_inr, "double")
    assert got == ["Rs.1,23,45,678.90", "Rs.999.00", "-Rs.1,000.00", "Rs.0.00", "Rs.1,00,000.00"]


def test_count_grouping(spark):
    assert one_col(spark, [1234567, 12], format_count, "bigint") == ["1,234,567", "12"]


def test_percent_has_two_decimals(spark):
    assert one_col(spark, [12.5, 0.0, -3.14159], format_percent, "double") == ["12.50%", "0.00%", "-3.14%"]
