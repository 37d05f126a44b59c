"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (a, b) is linked to over any number of steps.

    Each pass hands every id the smallest label around it and then the label of that
    label, so the passes grow with the logarithm of the longest chain. Labels are never
    broadcast: the driver would hold those of several passes. Returns id and component; no
    links give no rows.
    """
    both = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = cut_lineage(labels)
    while True:
        near = both.join(labels.hint("merge"), F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near.hint("merge"), F.col("id") == F.col("a")).select("id", "component", F.least("component", "near").alias("next"))
        beyond = labels.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        passed = cut_lineage(lower.join(beyond.hint("merge"), "next").select("id", F.least("next", "beyond").alias("label"), (F.least("next", "beyond") < F.col("component")).alias("moved")))
        labels = passed.select("id", F.col("label").alias("component"))
        if passed.filter("moved").isEmpty():
            return labels
