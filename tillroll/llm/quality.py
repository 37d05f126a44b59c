"""Quality rules whose limits adapt to each language and source.

Fixed cutoffs on word length, symbols or repetition suit one kind of text and
harm another. Here every measure's usual range is read from mergeable quantile
sketches of the corpus itself, one per language and source, merged once more per
language. A document is rejected where it lies far outside both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import cut_lineage
from tillroll.llm.tokens import texts_of

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Per hundred words, the most that may stand in repeated three-word windows.
MOST_REPEATED = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
#: The measures, and the least distance from the median to a limit.
MEASURES = {"word_length": 1.5, "symbol_share": 0.02, "dup_lines_share": 0.35, "repeat_share": 0.35}
#: A limit lies this many times as far from the median as the quartile on its side.
REACH = 6.0
#: Sketch buckets start here and each is this much wider than the one before.
SMALLEST, GROWTH = 1e-4, 1.02


def _repeated_words(words: list[bytes]) -> int:
    """Words that stand in a three-word window found twice or more."""
    if len(words) < 4:
        return 0
    index: dict[bytes, int] = {}
    ids = np.array([index.setdefault(w, len(index)) for w in words], "i8")
    _, pairs = np.unique(ids[:-1] * len(index) + ids[1:], return_inverse=True)
    _, window, times = np.unique(pairs[:-1] * len(index) + ids[2:], return_inverse=True, return_counts=True)
    twice = times[window] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(twice)] |= twice
    return int(inside.sum())


def count_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The :data:`COUNTS` of a text; all 0 for null. Words are parted by ASCII white space, and lines without a word don't count."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    blank = sum(text.count(c) for c in " \t\n\r\x0b\x0c")
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(" \t\r\x0b\x0c"):
            seen.add(line)
    return len(words), len(text) - blank, sum(text.count(c) for c in SYMBOLS), repeated_lines, _repeated_words(words), repeated_lines + len(seen)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in texts_of(batch, "_text"):
            counts = np.array([count_text(t) for t in texts], "i8").reshape(-1, len(COUNTS))
            columns = [part.column(i) for i, name in enumerate(part.schema.names) if name != "_text"]
            names = [name for name in part.schema.names if name != "_text"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(counts[:, i]) for i in range(len(COUNTS))], names + [f"_{c}" for c in COUNTS])


def count_documents(rows: DataFrame) -> DataFrame:
    """``rows`` with their column ``_text`` replaced by its :data:`COUNTS`, each after an underscore."""
    kept = [f for f in rows.schema.fields if f.name != "_text"]
    schema = T.StructType([*kept, *(T.StructField(f"_{c}", T.LongType()) for c in COUNTS)])
    return rows.mapInArrow(_count_batches, schema)


def _base_failed() -> Column:
    return (F.col("_n_words") < LEAST_WORDS) | (100 * F.col("_n_repeat_words") > MOST_REPEATED * F.col("_n_words"))


def _measures() -> dict[str, Column]:
    words = F.col("_n_words")
    return {
        "word_length": F.try_divide("_word_chars", words),
        "symbol_share": F.try_divide("_n_symbols", F.col("_word_chars")),
        "dup_lines_share": F.try_divide("_n_dup_lines", F.col("_n_lines")),
        "repeat_share": F.try_divide("_n_repeat_words", words),
    }


def _bucket(value: Column) -> Column:
    """Number of the sketch bucket that holds ``value``; buckets widen by :data:`GROWTH`."""
    return F.when(value <= SMALLEST, 0).otherwise(F.ceil(F.log(value / SMALLEST) / F.log(F.lit(GROWTH)))).cast("int")


def _quantiles(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Lower quartile, median and upper quartile of each measure, per ``keys``, from bucket counts."""
    group = Window.partitionBy(*keys, "measure")
    counts = sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
    rank = F.sum("n").over(group.orderBy("bucket")) / F.sum("n").over(group)
    value = F.when(F.col("bucket") == 0, 0.0).otherwise(SMALLEST * F.pow(F.lit(GROWTH), F.col("bucket") - 0.5))
    at = counts.select(*keys, "measure", rank.alias("rank"), value.alias("value"))
    return at.groupBy(*keys, "measure").agg(*(F.min(F.when(F.col("rank") >= q, F.col("value"))).alias(c) for c, q in (("low", 0.25), ("mid", 0.5), ("high", 0.75))))


def fit_limits(counted: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure, per ``_lang`` and ``_source``.

    Documents that fail the base rules don't shape the limits. A sketch counts values
    in buckets of growing width, so quantiles are right to one per cent, sketches
    merge by adding, and reruns agree. Those of a language merged give its own range,
    and the wider limit holds, so that few documents of a source don't judge themselves.
    """
    values = F.array(*(F.struct(F.lit(m).alias("measure"), _bucket(v).alias("bucket")) for m, v in _measures().items()))
    sketches = (
        counted.filter(~_base_failed())
        .select("_lang", "_source", F.inline(values))
        .groupBy("_lang", "_source", "measure", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sketches = cut_lineage(sketches)
    own, lang = _quantiles(sketches, ["_lang", "_source"]), _quantiles(sketches, ["_lang"])

    def limits(table: DataFrame) -> DataFrame:
        least = F.create_map(*(F.lit(x) for pair in MEASURES.items() for x in pair))[F.col("measure")]
        low = F.col("mid") - F.greatest(REACH * (F.col("mid") - F.col("low")), least)
        high = F.col("mid") + F.greatest(REACH * (F.col("high") - F.col("mid")), least)
        return table.withColumns({"low": low, "high": high}).drop("mid")

    wide = limits(lang).select(F.col("_lang").alias("_of"), F.col("measure").alias("_what"), F.col("low").alias("all_low"), F.col("high").alias("all_high"))
    both = limits(own).join(wide, F.col("_lang").eqNullSafe(F.col("_of")) & (F.col("measure") == F.col("_what")))
    out = []
    for m in MEASURES:
        is_m = F.col("measure") == m
        out += [F.min(F.when(is_m, F.least("low", "all_low"))).alias(f"_low_{m}"), F.max(F.when(is_m, F.greatest("high", "all_high"))).alias(f"_high_{m}")]
    return both.groupBy(F.col("_lang").alias("_for_lang"), F.col("_source").alias("_for_source")).agg(*out)


def _judge(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """``counted`` with ``_base_failed`` and ``_kept``."""
    outside = F.lit(False)
    for m, value in _measures().items():
        outside = outside | F.coalesce((value < F.col(f"_low_{m}")) | (value > F.col(f"_high_{m}")), F.lit(False))
    same = F.col("_lang").eqNullSafe(F.col("_for_lang")) & F.col("_source").eqNullSafe(F.col("_for_source"))
    judged = counted.join(limits, same, "left").withColumn("_base_failed", _base_failed())
    return judged.withColumn("_kept", ~F.col("_base_failed") & ~outside)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (doc_id, text, lang, source).

    Null and empty texts have no words and fail the base rules. Null languages and
    sources form groups of their own. Equal rows get equal verdicts.

    Returns doc_id, the :data:`COUNTS` but for n_lines, base_failed, kept and n_lines.
    """
    rows = docs.select("doc_id", F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("text").alias("_text"))
    counted = cut_lineage(count_documents(rows))
    columns = [*COUNTS[:-1], "base_failed", "kept", "n_lines"]
    return _judge(counted, fit_limits(counted)).select("doc_id", *(F.col(f"_{c}").alias(c) for c in columns))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with their columns as they are.

    The texts are counted twice, once for the limits and once beside the rows,
    which spares a shuffle of all texts.
    """
    slim = docs.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("text").alias("_text"))
    limits = fit_limits(cut_lineage(count_documents(slim)))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    counted = count_documents(docs.select(row, F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("text").alias("_text")))
    return _judge(counted, limits).filter("_kept").select("_row.*")
