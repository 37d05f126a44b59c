import math

from pyspark.sql import functions as F

from tests.helpers import feed_rows, products
from tillroll.operators.cleaning import clean_transactions, drop_exact_duplicates, flag_transactions
from tillroll.operators.enrich import impute_transaction_price
from tillroll.operators.products import clean_product_table, first_product_per_id, product_lookup


def kept_ids(df):
    return sorted((r["transaction_id"], r["payment_status"]) for r in df.collect())


def test_raw_text_differences_are_not_duplicates(spark):
    rows = feed_rows(spark, [{"payment_status": "Successful"}, {"payment_status": "successful"}])
    assert drop_exact_duplicates(rows).count() == 2


def test_exact_repeats_keep_the_earliest_copy(spark):
    rows = feed_rows(
        spark,
        [
            {"drop_file": "b.xlsx"},
            {"drop_file": "a.xlsx", "row_num": 9},
            {"drop_file": "a.xlsx", "row_num": 3, "quantity": float("nan")},
            {"drop_file": "a.xlsx", "row_num": 4, "quantity": float("nan")},
        ],
    )
    out = {
        (r["first_drop_file"], r["first_row_num"], r["copies"])
        for r in drop_exact_duplicates(rows).collect()
    }
    assert out == {("a.xlsx", 9, 2), ("a.xlsx", 3, 2)}


def test_failed_twin_is_removed_only_with_a_success_in_the_same_feed(spark):
    rows = feed_rows(
        spark,
        [
            {"transaction_id": "1", "payment_status": "successful"},
            {"transaction_id": "1", "payment_status": " FAILED"},
            {"transaction_id": "2", "payment_status": "failed"},
            {"transaction_id": "3", "payment_status": "successful", "quantity": 2.0},
            {"transaction_id": "3", "payment_status": "successful", "quantity": 3.0},
            {"transaction_id": "4", "payment_status": "pending"},
            {"transaction_id": "4", "payment_status": "successful"},
            {"transaction_id": "5", "payment_status": None},
            {"transaction_id": None, "payment_status": "failed"},
            {"transaction_id": "6", "payment_status": "successful"},
            {"transaction_id": "6", "payment_status": "failed", "data_source": "retail_data2"},
        ],
    )
    got = sorted((r["data_source"], r["transaction_id"] or "", r["payment_status"] or "") for r in clean_transactions(rows).collect())
    assert got == sorted(
        [
            ("retail_data1", "1", "successful"),
            ("retail_data1", "2", "failed"),
            ("retail_data1", "3", "successful"),
            ("retail_data1", "3", "successful"),
            ("retail_data1", "4", "pending"),
            ("retail_data1", "4", "successful"),
            ("retail_data1", "5", ""),
            ("retail_data1", "", "failed"),
            ("retail_data1", "6", "successful"),
            ("retail_data2", "6", "failed"),
        ]
    )


def test_zero_quantity_success_still_removes_its_failed_twin(spark):
    rows = feed_rows(
        spark,
        [
            {"transaction_id": "1", "payment_status": "successful", "quantity": 0.0},
            {"transaction_id": "1", "payment_status": "failed", "quantity": 2.0},
        ],
    )
    assert clean_transactions(rows).count() == 0
    flags = {(r["conflict_removed"], r["quantity_removed"]) for r in flag_transactions(rows).collect()}
    assert flags == {(True, False), (False, True)}


def test_quantity_rule(spark):
    quantities = [1.0, 0.5, 0.0, -1.0, None, float("nan")]
    rows = feed_rows(spark, [{"transaction_id": str(i), "quantity": q} for i, q in enumerate(quantities)])
    kept = sorted(r["quantity"] for r in clean_transactions(rows).collect())
    assert kept == [0.5, 1.0]


def test_first_product_row_wins(spark):
    p = products(spark, [(1, "A", "x", 20.0, "f1", 5), (1, "A", "x", 10.0, "f1", 2), (None, "B", "y", 3.0, "f1", 1)])
    got = [(r["product_id"], r["price"]) for r in first_product_per_id(p).collect()]
    assert got == [(1, 10.0)]


def test_clean_product_table_median_fill_then_abs(spark):
    p = products(
        spark,
        [
            (1, " home appliances ", "LED TV", -10.0, "f", 1),
            (2, None, None, 20.0, "f", 2),
            (3, "sofa", "furn", None, "f", 3),
            (3, "sofa", "furn", None, "f", 4),
        ],
    )
    got = sorted((r["product_id"], r["product_name"], r["category"], r["price"]) for r in clean_product_table(p).collect())
    assert got == [(1, "Home Appliances", "Led Tv", 10.0), (2, "Unknown", "Unknown", 20.0), (3, "Sofa", "Furn", 5.0)]


def test_price_repair(spark):
    lookup = product_lookup(clean_product_table(products(spark, [(100, "a", "b", 100.0, "f", 1)])))
    rows = feed_rows(
        spark,
        [
            {"product_id": "100", "price": None},
            {"product_id": "100", "price": 0.0},
            {"product_id": "100", "price": -5.0},
            {"product_id": "999", "price": 0.0},
            {"product_id": " 100 ", "price": float("nan")},
            {"product_id": None, "price": 7.0},
        ],
    )
    got = [r["imputed_price"] for r in impute_transaction_price(rows, lookup).orderBy("row_num").collect()]
    assert got == [100.0, 100.0, -5.0, None, 100.0, 7.0]


def test_lookup_never_multiplies_rows(spark):
    p = products(spark, [(100, "a", "b", 1.0, "f", 1), (100, "a", "c", 2.0, "f", 2)])
    rows = feed_rows(spark, [{"transaction_id": str(i)} for i in range(5)])
    assert impute_transaction_price(rows, product_lookup(clean_product_table(p))).count() == 5
    assert not any(math.isnan(r[0] or 0) for r in rows.select(F.col("price")).collect())


def test_lookup_in_one_aggregation_equals_lookup_of_cleaned_sheet(spark, sf001):
    from tillroll.operators.products import product_lookup_from_sheet
    from tillroll.sources.tables import read_products

    import os

    folders = [sf001] + [f for f in [os.path.join(os.path.dirname(sf001), "odd")] if os.path.isdir(f)]
    for folder in folders:
        sheet = read_products(spark, folder)
        direct = sorted(map(tuple, product_lookup_from_sheet(sheet).collect()), key=repr)
        staged = sorted(map(tuple, product_lookup(clean_product_table(sheet)).collect()), key=repr)
        assert direct == staged


def test_only_failed_rows_are_joined_to_the_ids_with_a_success(spark):
    rows = feed_rows(spark, [{"transaction_id": "1", "payment_status": s} for s in ("failed", "successful")])
    others, failed = (flag_transactions(rows)._jdf.queryExecution().optimizedPlan().children().apply(i).toString() for i in (0, 1))
    assert "Join" not in others and "Join" in failed
    assert clean_transactions(rows).count() == 1
