"""Exact histogram of encoded lengths, and what every context limit would cost."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import cut_lineage
from tillroll.llm.tokens import shared_encoder, texts_of

#: Lengths that one task sums up together.
_BAND = 1024


def _count_tokens(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(tokenizer)
    for batch in batches:
        for _, texts in texts_of(batch, "text"):
            yield pa.record_batch({"length": pa.array([len(x) // 4 for x in encoder.encode(texts)], pa.int64())})


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Documents per encoded length, the end id included. A null or empty text has length 1."""
    lengths = docs.select("text").mapInArrow(lambda batches: _count_tokens(batches, tokenizer), "length long")
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("docs"))


def context_limits(histogram: DataFrame, limits: Iterable[int] = ()) -> DataFrame:
    """For each length that occurs and each of ``limits``, taken as a context limit, what the corpus amounts to.

    Sums over the lengths from the limit up give all else:

    - docs, docs_from: documents of this length, and of this length or more;
    - tokens_from: tokens of those; share_below: part of all documents that is shorter,
      so the quantile q is the greatest length whose share_below is at most q;
    - tokens_kept, tokens_cut: tokens of the corpus within and beyond the limit.

    A limit that no document has as its length has 0 docs. An empty histogram gives no
    rows but those of ``limits``, whose share_below is null.
    """
    asked = histogram.sparkSession.createDataFrame([(n, 0) for n in limits], "length long, docs long")
    every_length = histogram.select("length", "docs").union(asked).groupBy("length").agg(F.sum("docs").alias("docs"))
    rows = cut_lineage(every_length.select("length", "docs", (F.col("length") * F.col("docs")).alias("tokens"), F.floor(F.col("length") / _BAND).alias("band")))
    bands = rows.groupBy("band").agg(F.sum("docs").alias("band_docs"), F.sum("tokens").alias("band_tokens"))
    after = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    later = bands.select(
        "band",
        F.coalesce(F.sum("band_docs").over(after), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("band_tokens").over(after), F.lit(0)).alias("later_tokens"),
        F.sum("band_docs").over(every).alias("all_docs"),
        F.sum("band_tokens").over(every).alias("all_tokens"),
    )
    up = Window.partitionBy("band").orderBy(F.desc("length"))
    sums = rows.join(later, "band").select(
        "length",
        "docs",
        (F.col("later_docs") + F.sum("docs").over(up)).alias("docs_from"),
        (F.col("later_tokens") + F.sum("tokens").over(up)).alias("tokens_from"),
        "all_docs",
        "all_tokens",
    )
    cut = F.col("tokens_from") - F.col("length") * F.col("docs_from")
    return sums.select(
        "length",
        "docs",
        "docs_from",
        "tokens_from",
        (1 - F.try_divide("docs_from", F.col("all_docs"))).alias("share_below"),
        (F.col("all_tokens") - cut).alias("tokens_kept"),
        cut.alias("tokens_cut"),
    )


def length_quantiles(costs: DataFrame, shares: Iterable[float]) -> DataFrame:
    """The exact quantile of the encoded length at each of ``shares``, from :func:`context_limits`: share, length.

    The quantile is the greatest length that occurs with at most that share of documents
    shorter; null where there are no documents.
    """
    asked = [F.struct(F.lit(float(q)).alias("share"), F.max(F.when(F.col("share_below") <= q, F.col("length"))).alias("length")) for q in shares]
    return costs.filter("docs > 0").agg(F.array(*asked).alias("asked")).select(F.inline("asked"))
