"""Reading tables, cutting lineage and sizing blocks, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, values: Column | None = None, most_values: int = 500_000) -> DataFrame:
    """``df`` marked for broadcast if it was counted and is small; else Spark shuffles both sides of the join.

    For narrow tables whose lineage was cut, so that counting is cheap. Where rows hold
    lists, ``values`` says how many values a row counts for.
    """
    n = df.count() if values is None else df.agg(F.sum(values)).first()[0] or 0
    return F.broadcast(df) if n <= most_values else df
