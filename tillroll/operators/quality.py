"""Data-quality reports comparing raw feeds with the final fact, and cleaning audits.

All counts are conditional aggregates (``count_if``) evaluated in one pass per
input; row-level flags come from :func:`tillroll.operators.cleaning.flag_transactions`,
so the audit counts are the ones the fact was actually built with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_rule, looks_numeric, parse_mixed_date
from tillroll.functions.money import round2
from tillroll.functions.text import standardize_category
from tillroll.operators.cleaning import CLEANING_STAGES, positive_quantity
from tillroll.operators.tables import key_value_rows
from tillroll.sources.tables import FEED_TABLES

FINAL = "final"


def missing(c: str, dtype: str | None = None) -> Column:
    """Null, or NaN for floating columns."""
    col = F.col(c)
    return col.isNull() | F.isnan(col) if dtype in ("double", "float") else col.isNull()


def _missing_price() -> Column:
    p = F.col("price")
    return p.isNull() | F.isnan(p) | (p == 0)


# Metric names of the raw-versus-clean report, in report order.
RAW_VS_CLEAN_METRICS = [
    "Total Rows",
    "Exact Duplicate Rows Removed",
    "Failed Payment Rows Removed",
    "Invalid Quantity Rows Removed",
    "Missing Prices Imputed",
    "Rows with Null Dates",
    "Unique Transaction IDs",
    "Unique Customers",
    "Unique Products",
]


def dq_raw_vs_clean(feed_rows: DataFrame, deduped: DataFrame, fact: DataFrame) -> DataFrame:
    """Nine metrics for each raw feed and for the final fact.

    ``deduped`` is :func:`drop_exact_duplicates` of ``feed_rows``; its groups give
    the distinct row count per feed.
    """
    raw = feed_rows.groupBy("data_source").agg(
        F.count(F.lit(1)).alias("m0"),
        F.count_if(F.lower("payment_status") == "failed").alias("m2"),
        F.count_if(~positive_quantity("quantity")).alias("m3"),
        F.count_if(_missing_price()).alias("m4"),
        F.count_if(F.col("transaction_date").isNull()).alias("m5"),
        F.count_distinct("transaction_id").alias("m6"),
        F.count_distinct("customer_id").alias("m7"),
        F.count_distinct("product_id").alias("m8"),
    )
    groups = deduped.groupBy("data_source").agg(F.count(F.lit(1)).alias("groups"))
    raw = raw.join(groups, "data_source", "left").withColumn("m1", F.col("m0") - F.coalesce("groups", F.lit(0)))
    final = fact.agg(
        F.count(F.lit(1)).alias("m0"),
        F.count_if(F.col("transaction_date_parsed").isNull()).alias("m5"),
        F.count_distinct("transaction_id").alias("m6"),
        F.count_distinct("customer_id").alias("m7"),
        F.count_distinct("product_id").alias("m8"),
    ).select(
        F.lit(FINAL).alias("data_source"),
        "m0",
        *[F.lit(None).cast("bigint").alias(f"m{i}") for i in (1, 2, 3, 4)],
        "m5", "m6", "m7", "m8",
    )
    metrics = [f"m{i}" for i in range(9)]
    both = raw.select("data_source", *metrics).unionByName(final)
    long = both.select(
        "data_source",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("pos"), F.col(m).cast("bigint").alias("v")) for i, m in enumerate(metrics)])
        ).alias("mv"),
    ).select("data_source", "mv.pos", "mv.v")
    names = F.element_at(F.array(*[F.lit(m) for m in RAW_VS_CLEAN_METRICS]), F.col("pos") + 1)
    wide = long.groupBy("pos").agg(
        F.max(F.when(F.col("data_source") == FEED_TABLES[0], F.col("v"))).alias("Retail_Data1_Raw"),
        F.max(F.when(F.col("data_source") == FEED_TABLES[1], F.col("v"))).alias("Retail_Data2_Raw"),
        F.max(F.when(F.col("data_source") == FINAL, F.col("v"))).alias("Final_Combined"),
    )
    return wide.select(names.alias("Metric"), "Retail_Data1_Raw", "Retail_Data2_Raw", "Final_Combined", "pos").orderBy(
        "pos"
    ).drop("pos")


def dq_category_standardization(feed_rows: DataFrame) -> DataFrame:
    """Each distinct non-null raw category beside its standardized value."""
    raw = feed_rows.where(F.col("category").isNotNull()).select(F.col("category").alias("Raw_Category")).distinct()
    return raw.withColumn("Standardized_Category", standardize_category("Raw_Category")).orderBy("Raw_Category")


def dq_date_parse_summary(feed_rows: DataFrame, fact: DataFrame) -> DataFrame:
    """Serial and text raw date counts, failed parses in the fact and the fact's date range."""
    raw = feed_rows.where(F.col("transaction_date").isNotNull()).agg(
        F.count_if(looks_numeric("transaction_date")).alias("serial"),
        F.count_if(~looks_numeric("transaction_date")).alias("text"),
    )
    d = F.col("transaction_date_parsed")
    final = fact.agg(F.count_if(d.isNull()).alias("failed"), F.min(d).alias("lo"), F.max(d).alias("hi"))
    lo = F.coalesce(F.col("lo").cast("string"), F.lit("N/A"))
    hi = F.coalesce(F.col("hi").cast("string"), F.lit("N/A"))
    items = [
        ("Dates parsed from Excel serial format", F.col("serial").cast("string")),
        ("Dates parsed from MM-DD-YYYY string format", F.col("text").cast("string")),
        ("Failed date parses (NaT)", F.col("failed").cast("string")),
        ("Date range (min to max)", F.concat(lo, F.lit(" to "), hi)),
    ]
    return key_value_rows(raw.crossJoin(final), items, "Metric", "Value")


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``nulls`` (NaN counts as null), and ``rows``."""
    types = dict(df.dtypes)
    one = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(c, types[c])).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    items = [(c, F.col(f"_n{i}")) for i, c in enumerate(df.columns)]
    rows = key_value_rows(one, items, "column_name", "nulls", "_pos", keep=["_rows"])
    return rows.select("column_name", "nulls", F.col("_rows").alias("rows"), "_pos")


def dq_null_analysis(fact: DataFrame) -> DataFrame:
    """Null count and share of rows per fact column."""
    counts = null_counts(fact)
    share = F.when(F.col("rows") > 0, round2(F.col("nulls") / F.col("rows") * 100))
    return counts.select(
        F.col("column_name").alias("Column_Name"),
        F.col("nulls").alias("Null_Count"),
        share.alias("Null_Percentage"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


def dq_cleaning_audit(flagged: DataFrame) -> DataFrame:
    """Rows entering and removed by each cleaning step, per feed, and the total."""
    per_feed = flagged.groupBy("data_source").agg(
        F.sum("copies").alias("raw"),
        F.count(F.lit(1)).alias("groups"),
        F.count_if("conflict_removed").alias("conflicts"),
        F.count_if("quantity_removed").alias("quantity"),
    )
    raw, groups = F.col("raw"), F.col("groups")
    after_conflicts = groups - F.col("conflicts")
    survivors = after_conflicts - F.col("quantity")
    stages = [
        (CLEANING_STAGES[0], raw, raw - groups),
        (CLEANING_STAGES[1], groups, F.col("conflicts")),
        (CLEANING_STAGES[2], after_conflicts, F.col("quantity")),
        ("total", raw, raw - survivors),
    ]
    rows = per_feed.select(
        "data_source",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("pos"), F.lit(s).alias("stage"), b.alias("before"), r.alias("removed"))
                    for i, (s, b, r) in enumerate(stages)
                ]
            )
        ).alias("s"),
    )
    return rows.select(
        F.col("data_source").alias("source"),
        F.col("s.stage").alias("stage"),
        F.col("s.before").cast("bigint").alias("rows_before"),
        F.col("s.removed").cast("bigint").alias("removed"),
        (F.col("s.before") - F.col("s.removed")).cast("bigint").alias("rows_after"),
        F.col("s.pos").alias("_pos"),
    ).orderBy("source", "_pos").drop("_pos")


def dq_date_provenance(clean_rows: DataFrame) -> DataFrame:
    """Per feed: rows parsed by the serial rule, by a text rule, or not at all, and the parsed range."""
    rule = date_rule("transaction_date")
    d = parse_mixed_date("transaction_date")
    return clean_rows.groupBy(F.col("data_source").alias("source")).agg(
        F.count_if(rule == "serial").alias("serial"),
        F.count_if(rule == "string").alias("string"),
        F.count_if(rule == "failed").alias("failed"),
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"),
    )


# Metrics of the repair audit per scope, in report order.
FEED_REPAIR_METRICS = ["prices_to_impute", "prices_imputed", "prices_still_null", "rows_without_product"]
PRODUCT_REPAIR_METRICS = ["prices_filled", "prices_made_positive", "names_filled", "categories_filled"]


def dq_repair_audit(imputed_rows: DataFrame, product_rows: DataFrame, feeds: tuple[str, ...] = FEED_TABLES) -> DataFrame:
    """Counts of price repairs per feed and of filled or corrected product values.

    ``imputed_rows`` are cleaned feed rows after the lookup join, with ``_matched``,
    ``price`` (original) and ``imputed_price``; ``product_rows`` are product rows
    after exact repeats are collapsed.
    """
    needs = _missing_price()
    feed_counts = imputed_rows.groupBy("data_source").agg(
        F.count_if(needs).alias("prices_to_impute"),
        F.count_if(needs & F.col("imputed_price").isNotNull()).alias("prices_imputed"),
        F.count_if(F.col("imputed_price").isNull()).alias("prices_still_null"),
        F.count_if(~F.col("_matched")).alias("rows_without_product"),
    )
    scopes = imputed_rows.sparkSession.createDataFrame([(f,) for f in feeds], "data_source string")
    feed_counts = scopes.join(feed_counts, "data_source", "left")
    feed_long = feed_counts.select(
        F.col("data_source").alias("scope"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("pos"), F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).alias("count"))
                    for i, m in enumerate(FEED_REPAIR_METRICS)
                ]
            )
        ).alias("m"),
    )
    product_counts = product_rows.agg(
        F.count_if(F.col("price").isNull()).alias("prices_filled"),
        F.count_if(F.col("price") < 0).alias("prices_made_positive"),
        F.count_if(F.col("product_name").isNull()).alias("names_filled"),
        F.count_if(F.col("category").isNull()).alias("categories_filled"),
    )
    product_long = product_counts.select(
        F.lit("product_details").alias("scope"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("pos"), F.lit(m).alias("metric"), F.col(m).alias("count"))
                    for i, m in enumerate(PRODUCT_REPAIR_METRICS)
                ]
            )
        ).alias("m"),
    )
    both = feed_long.unionByName(product_long)
    return both.select(
        "scope", F.col("m.metric").alias("metric"), F.col("m.count").cast("bigint").alias("count"), F.col("m.pos").alias("_pos")
    ).orderBy("scope", "_pos").drop("_pos")
