"""Mixing sources to target weights by pivotal dependent rounding.

A source that is to give ``r`` words for each word it has takes every document
``floor(r)`` times, and once more with probability ``r - floor(r)``. Drawing each
document by itself would scatter the total. Instead two documents with open
probabilities meet, and one passes words of expected length to the other, in a
random direction weighted so that neither probability changes on average, until
one of them is settled at 0 or 1. A source's expected words stay exact at each
step, so only its last open document can move the total off the target.

Documents meet first within small blocks. Each block leaves at most one open
document per source; these meet again in fewer blocks, up to the top of the tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import cut_lineage, free_name

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3.0
BLOCK_ROWS = 10_000
#: Open probabilities closer than this to 0 or 1 count as settled.
_SETTLED = 1e-12


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS
) -> list[tuple[str | None, int, float]]:
    """(source, words, target words) of every source of ``sizes`` (source, size).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    all words by weight. A source gives at most ``most_repeats`` times its words;
    the excess is shared among the others by weight until none is above its limit.
    The number of sources bounds what the driver holds.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows = sorted(((r["source"], r["size"]) for r in totals), key=lambda r: (r[0] is None, r[0] or ""))
    weight = np.array([weights[i % len(weights)] for i in range(len(rows))])
    limit = np.array([most_repeats * size for _, size in rows], dtype=float)
    target, open_ = np.zeros(len(rows)), np.ones(len(rows), bool)
    left = float(sum(size for _, size in rows))
    while open_.any():
        share = left * weight / weight[open_].sum()
        over = open_ & (share > limit)
        if not over.any():
            target[open_] = share[open_]
            break
        target[over] = limit[over]
        left -= limit[over].sum()
        open_ &= ~over
    return [(source, size, float(t)) for (source, size), t in zip(rows, target, strict=True)]


def _draw(first: int, second: int) -> float:
    """A number from 0 up to 1 that two keys decide (splitmix64)."""
    mask = 2**64 - 1
    x = (first * 0x9E3779B97F4A7C15 + second + 0x9E3779B97F4A7C15) & mask
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & mask
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & mask
    return ((x ^ (x >> 31)) >> 11) / 2**53


def _meet(frames: Iterator[pd.DataFrame], last: bool) -> Iterator[pd.DataFrame]:
    """Settle documents that arrive sorted by block; ``chance`` of the open ones that remain is not 0 or 1."""
    block, waiting = None, {}

    def close() -> pd.DataFrame:
        out = pd.DataFrame(list(waiting.values()), columns=columns)
        waiting.clear()
        if last and len(out):
            out["chance"] = [float(_draw(int(k), 0) < p) for k, p in zip(out["key"], out["chance"], strict=True)]
        return out

    columns: list[str] = []
    for frame in frames:
        columns = list(frame.columns)
        done = []
        for row in frame.itertuples(index=False, name=None):
            now, source, size, chance, key = row[0], row[1], row[2], row[3], row[4]
            if now != block:
                if waiting:
                    yield close()
                block = now
            if size == 0 or chance <= _SETTLED or chance >= 1 - _SETTLED:
                done.append((*row[:3], float(chance > 0.5), *row[4:]))
                continue
            other = waiting.pop(source, None)
            if other is None:
                waiting[source] = row
                continue
            # Words that can pass either way before one of the two is settled.
            up = min((1 - chance) * size, other[3] * other[2])
            down = min(chance * size, (1 - other[3]) * other[2])
            moved = up if _draw(key, other[4]) * (up + down) < down else -down
            for member, p in ((row, chance + moved / size), (other, other[3] - moved / other[2])):
                if p <= _SETTLED or p >= 1 - _SETTLED:
                    done.append((*member[:3], float(p > 0.5), *member[4:]))
                else:
                    waiting[source] = (*member[:3], p, *member[4:])
        if done:
            yield pd.DataFrame(done, columns=columns)
    if waiting:
        yield close()


def round_copies(units: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Settle ``chance`` of every row of ``units`` (source, size, chance, key, and more) at 0 or 1.

    ``key`` is a long that names the row; it alone decides who meets whom and the
    draws, so reruns agree. The sum of ``chance * size`` over a source changes by
    less than one row's size. Rows of size 0 settle on the nearer side.
    """
    columns = ["source", "size", "chance", "key", *(c for c in units.columns if c not in ("source", "size", "chance", "key"))]
    rows = units.select(*columns)
    blocks = max(1, -(-rows.count() // block_rows))
    settled = None
    while True:
        last = blocks == 1
        dealt = rows.select(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("_block"), *columns)
        dealt = dealt.repartition("_block").sortWithinPartitions("_block", "key")
        met = cut_lineage(dealt.mapInPandas(lambda frames, last=last: _meet(frames, last), dealt.schema)).drop("_block")
        whole = F.col("chance").isin(0.0, 1.0)
        settled = met.filter(whole) if settled is None else settled.unionByName(met.filter(whole))
        if last:
            return settled
        rows = met.filter(~whole)
        blocks = -(-blocks // 100)


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target words.

    Returns doc_id, source, size (words), copies, source_size and target (of the
    source), rows. ``rows`` counts the rows of ``docs`` that are alike in doc_id, source
    and size: they are drawn together and each is taken ``copies`` times. Null texts
    have no words; no document is taken more than ``most_repeats`` times.
    """
    units = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    units = cut_lineage(units.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")))
    words = F.col("size") * F.col("rows")
    targets = source_targets(units.select("source", words.alias("size")), weights, most_repeats)
    spark = docs.sparkSession
    known = spark.createDataFrame(targets, "source string, source_size long, target double")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most_repeats))).otherwise(0.0)
    # Rates within rounding error of a whole number are that number.
    rate = F.when(F.abs(rate - F.round(rate)) < 1e-9, F.round(rate)).otherwise(rate)
    key = F.xxhash64("doc_id", "source", "size")
    planned = (
        units.withColumnRenamed("source", "own")
        .join(known, F.col("own").eqNullSafe(F.col("source")))
        .select("doc_id", "source", "size", "rows", "source_size", "target", rate.alias("rate"))
    )
    open_ = planned.select(
        "source",
        (F.col("size") * F.col("rows")).alias("size"),
        (F.col("rate") - F.floor("rate")).alias("chance"),
        key.alias("key"),
        "doc_id",
        F.col("size").alias("words"),
        "rows",
        F.floor("rate").alias("whole"),
        "source_size",
        "target",
    )
    return round_copies(open_, block_rows).select(
        "doc_id",
        "source",
        F.col("words").alias("size"),
        (F.col("whole") + F.col("chance")).cast("long").alias("copies"),
        "source_size",
        "target",
        "rows",
    )


def take_mix(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """The rows of ``docs``, each repeated as often as ``copies`` of :func:`mix_sources` takes it."""
    own_id, source, size, times, copy = (free_name(docs, n) for n in ("_id", "_source", "_size", "_copies", "_copy"))
    taken = copies.filter("copies > 0").select(
        F.col("doc_id").alias(own_id), F.col("source").alias(source), F.col("size").alias(size), F.col("copies").alias(times)
    )
    alike = F.col("doc_id").eqNullSafe(F.col(own_id)) & F.col("source").eqNullSafe(F.col(source)) & (word_count(F.col("text")) == F.col(size))
    return docs.join(taken, alike).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))).select(*docs.columns)
