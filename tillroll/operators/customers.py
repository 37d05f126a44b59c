"""Who buys again, and how recent, frequent and valuable each customer's purchases are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index
from tillroll.functions.money import exact_sum
from tillroll.operators.quantiles import rank_cuts
from tillroll.session import shared_dir

SCORES = 5


def customer_rfm_scores(fact: DataFrame, scores: int = SCORES) -> DataFrame:
    """Every customer's last purchase, orders and revenue, each scored from 1 (lowest) to ``scores``.

    A score is 1 plus the whole part of ``scores * b / n`` for ``b`` of ``n`` customers with a
    smaller value, so equal values share a score. It only changes at ``scores - 1`` values,
    which are sought by counting; customers are never sorted in one task.
    """
    shared_dir(fact.sparkSession)
    customers = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date_parsed").alias("Last_Purchase"),
            F.count("transaction_id").alias("Orders"),
            exact_sum("revenue").alias("Revenue"),
        )
        .withColumn("_day", F.unix_date("Last_Purchase"))
        .checkpoint()
    )

    def score(column: str) -> Column:
        above = [(F.col(column) > cut).cast("int") for cut in rank_cuts(customers, column, scores)]
        return F.when(F.col(column).isNotNull(), sum(above, F.lit(1)))

    return customers.select(
        "customer_id",
        "Last_Purchase",
        "Orders",
        "Revenue",
        score("_day").alias("Recency_Score"),
        score("Orders").alias("Frequency_Score"),
        score("Revenue").alias("Monetary_Score"),
    )


def repeat_customer_rate_by_month(fact: DataFrame) -> DataFrame:
    """Customers of each month and how many of them also bought in an earlier month.

    One shuffle on the customer, who takes along at most one entry for each calendar month.
    """
    month = month_index(F.col("transaction_year"), F.col("transaction_month"))
    known = fact.where(F.col("customer_id").isNotNull() & F.col("transaction_date_parsed").isNotNull())
    active = known.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    visits = active.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = visits.groupBy("month").agg(
        F.count(F.lit(1)).alias("Customers"), F.count_if(F.col("month") > F.col("first")).alias("Repeat_Customers")
    )
    return counts.select(
        F.floor(F.col("month") / 12).cast("int").alias("Year"),
        (F.col("month") % 12 + 1).cast("int").alias("Month"),
        "Customers",
        "Repeat_Customers",
        (F.col("Repeat_Customers") / F.col("Customers")).alias("Repeat_Rate"),
    )
