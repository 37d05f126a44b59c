import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from tillroll.operators.numbering import number_rows
from tillroll.operators.tidy import clean_dimension, forward_fill, impute_median, normalize_text, parse_dayfirst_dates


def test_dayfirst_parse_then_forward_fill(spark):
    df = spark.createDataFrame([(1, None), (2, "03-04-2026"), (3, "junk"), (4, None)], "row int, visit_date string")
    parsed = parse_dayfirst_dates(df)
    filled = forward_fill(parsed, ["visit_date"], "row")
    got = [r["visit_date"] for r in filled.orderBy("row").collect()]
    assert got == [None, dt.date(2026, 4, 3), dt.date(2026, 4, 3), dt.date(2026, 4, 3)]


def test_forward_fill_across_ranges_matches_pandas(spark):
    rng = random.Random(11)
    values = [rng.choice([None, None, None, rng.randint(0, 99)]) for _ in range(4000)]
    values[:7] = [None] * 7
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "pos bigint, v bigint").repartition(5)
    filled = forward_fill(df, ["v"], "pos", rows_per_range=300)
    got = [r["v"] for r in filled.orderBy("pos").collect()]
    expected = pd.Series(values, dtype="Int64").ffill().tolist()
    assert got == [None if pd.isna(x) else int(x) for x in expected]


def test_forward_fill_and_numbering_over_thousands_of_ranges(spark):
    rows = spark.range(10_500).select(F.col("id").alias("pos"), F.when(F.col("id") % 2_500 == 7, F.col("id")).alias("v"))
    filled = forward_fill(rows.repartition(3), ["v"], "pos", rows_per_range=7)
    expected = F.when(F.col("pos") >= 7, F.floor((F.col("pos") - 7) / 2_500) * 2_500 + 7)
    assert filled.count() == 10_500 and filled.where(~F.col("v").eqNullSafe(expected)).count() == 0
    numbered = number_rows(rows.repartition(3), ["pos"], "number", rows_per_range=7)
    assert numbered.count() == 10_500 and numbered.where("number <> pos + 1").count() == 0


def test_normalize_text_title_cases_label_columns_only(spark):
    df = spark.createDataFrame([(" home appliances ", "  a-b  ")], "category string, code string")
    assert normalize_text(df).first() == ("Home Appliances", "a-b")


def test_clean_dimension_order_of_steps(spark):
    df = spark.createDataFrame(
        [
            (1, "a", -10.0, "01-02-2025", 1),
            (2, None, 20.0, None, 2),
            (3, "c", None, "junk", 3),
            (3, "c", None, "junk", 4),
        ],
        "item_id int, item_name string, price double, sale_date string, row_num int",
    )
    got = sorted(map(tuple, clean_dimension(df, keys=["item_id"], order="row_num").collect()))
    assert got == [
        (1, "A", 10.0, dt.date(2025, 2, 1), 1),
        (2, "Unknown", 20.0, dt.date(2025, 2, 1), 2),
        (3, "C", 5.0, dt.date(2025, 2, 1), 3),
    ]


def test_clean_dimension_keeps_rows_that_differ_in_their_key(spark):
    df = spark.createDataFrame([(1, "Desk", 5.0, 1), (2, "Desk", 5.0, 2), (2, "Desk", 5.0, 3)], "id int, item_name string, price double, pos int")
    got = sorted(map(tuple, clean_dimension(df, keys=["id"], order="pos").collect()))
    assert got == [(1, "Desk", 5.0, 1), (2, "Desk", 5.0, 2)]


def test_median_of_whole_numbers_is_not_cut_off(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "n int")
    assert sorted(r["n"] for r in impute_median(df, ["n"]).collect()) == [1.0, 1.5, 2.0]
