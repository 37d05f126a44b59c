"""What failed payments cost, and how each load changes the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import exact_total
from tillroll.functions.text import key_or_spread, normalize_lower
from tillroll.operators.cleaning import FAILED, SUCCESSFUL, positive_quantity
from tillroll.operators.enrich import build_final_fact
from tillroll.sources.tables import BUSINESS_COLUMNS


def failed_payment_analysis(flagged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per payment method: attempts, failures, those made good by a later success, and what the others stand for.

    ``flagged`` comes from :func:`tillroll.operators.cleaning.flag_transactions`.
    """
    rows = build_final_fact(flagged, lookup, extra=["conflict_removed", "kept"])
    failed = F.coalesce(F.col("payment_status") == FAILED, F.lit(False))
    grouped = rows.groupBy(F.col("payment_method").alias("Payment_Method")).agg(
        F.count(F.lit(1)).alias("Attempts"),
        F.count_if(failed).alias("Failed"),
        F.count_if("conflict_removed").alias("Recovered"),
        exact_total(F.when(failed & F.col("kept"), F.col("revenue"))).alias("Unrecovered_Revenue"),
    )
    return grouped.select(
        "Payment_Method",
        "Attempts",
        "Failed",
        "Recovered",
        (F.col("Failed") - F.col("Recovered")).alias("Unrecovered"),
        (100 * F.col("Failed") / F.col("Attempts")).alias("Failed_Pct"),
        "Unrecovered_Revenue",
    )


def fact_changes_by_load_day(feed_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows and revenue that each day's load adds to and withdraws from the fact, per transaction month.

    A row enters on the day its first copy is loaded. A failed payment leaves on the day
    a success with its id is loaded, or never enters if that came first. So two dates a row
    tell its whole history and no day's fact is built. Rows without a load time don't count.
    """
    day, status = F.to_date("loaded_at"), normalize_lower("payment_status")
    rows = feed_rows.where(positive_quantity("quantity")).groupBy("data_source", *BUSINESS_COLUMNS).agg(F.min(day).alias("_added"))
    success = (
        feed_rows.where(status.isin(SUCCESSFUL, FAILED) & F.col("transaction_id").isNotNull())
        .groupBy(F.col("data_source").alias("_feed"), F.col("transaction_id").alias("_id"))
        .agg(F.min(F.when(status == SUCCESSFUL, day)).alias("_removed"), F.max(status == FAILED).alias("_failed"))
        .where("_removed is not null and _failed")
    )
    failed_id = F.when(status == FAILED, F.col("transaction_id"))
    rows = rows.withColumn("_key", key_or_spread(failed_id, [F.col(c) for c in ("transaction_id", "customer_id", "product_id", "transaction_date")]))
    known = rows.join(success, (F.col("data_source") == F.col("_feed")) & (F.col("_key") == F.col("_id")), "left")
    present = known.where(F.col("_added").isNotNull() & (F.col("_removed").isNull() | (F.col("_removed") > F.col("_added"))))
    fact = build_final_fact(present, lookup, extra=["_added", "_removed"])
    events = F.array(F.struct(F.col("_added").alias("load_date"), F.lit(1).alias("sign")), F.struct(F.col("_removed").alias("load_date"), F.lit(-1).alias("sign")))
    changes = fact.select(
        F.col("transaction_year").alias("Year"), F.col("transaction_month").alias("Month"), F.col("revenue").alias("revenue"), F.inline(events)
    ).where(F.col("load_date").isNotNull())
    return changes.groupBy("load_date", "Year", "Month").agg(
        F.count_if(F.col("sign") > 0).alias("Rows_Added"),
        F.count_if(F.col("sign") < 0).alias("Rows_Removed"),
        exact_total(F.col("sign") * F.col("revenue")).alias("Revenue_Change"),
    )
