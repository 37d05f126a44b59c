"""Generic cleaning of a dimension table, driven by column names and types.

These are the steps :func:`tillroll.operators.products.clean_product_table`
applies to the product sheet, usable on any small or large table:

* :func:`normalize_text` strips every text column and title-cases those named
  like a category, region, status, type or name;
* :func:`parse_dayfirst_dates` parses text columns named like a date, time or
  day with day-first formats;
* :func:`impute_median` fills numeric nulls with the exact median;
* :func:`forward_fill` fills nulls from the previous non-null row in a given
  order, without moving the table into one task;
* :func:`fill_unknown` and :func:`abs_negatives` finish the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import null_if_nan
from tillroll.functions.text import strip, title_case
from tillroll.operators.quantiles import exact_median
from tillroll.operators.ranges import PLACE, in_ranges, range_of_place
from tillroll.session import checkpointed

# Name fragments of text columns that are title-cased, and of date columns.
TITLE_NAME_PARTS = ("category", "region", "status", "type", "name")
DATE_NAME_PARTS = ("date", "time", "day")

# Day-first layouts tried in order; the first that parses wins.
DAYFIRST_FORMATS = ("d-M-yyyy", "d/M/yyyy", "d.M.yyyy", "yyyy-M-d", "d-MMM-yyyy", "d MMM yyyy")

UNKNOWN = "Unknown"


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def normalize_text(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Strip every text column (except ``keep``); title-case the ones named like a label."""
    out = {}
    for c in _text_columns(df):
        if c in keep:
            continue
        stripped = strip(c)
        out[c] = title_case(stripped) if any(p in c.lower() for p in TITLE_NAME_PARTS) else stripped
    return df.withColumns(out) if out else df


def parse_dayfirst(c: Column) -> Column:
    """A date from text in a day-first layout; null when no layout fits."""
    t = strip(c)
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in DAYFIRST_FORMATS])


def parse_dayfirst_dates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Parse text columns named like a date, time or day (or ``columns``) day first."""
    names = columns or [c for c in _text_columns(df) if any(p in c.lower() for p in DATE_NAME_PARTS)]
    return df.withColumns({c: parse_dayfirst(F.col(c)) for c in names}) if names else df


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls and NaN of each column with its exact median (see :func:`exact_median`); the columns become doubles."""
    fills = {c: exact_median(df, c) for c in columns}
    return df.withColumns({c: F.coalesce(null_if_nan(c), F.lit(v).cast("double")) for c, v in fills.items()})


def forward_fill(df: DataFrame, columns: Sequence[str], order: str, rows_per_range: int = 1_000_000) -> DataFrame:
    """Fill nulls with the last non-null value of earlier rows in ``order``; leading nulls stay.

    Rows are dealt into ranges of consecutive ``order`` values and filled within each. What
    is still null at the start of a range takes the last value of the nearest earlier range
    that has one, from a summary with one row for each range.
    """
    ranged = in_ranges(df, [order], rows_per_range).withColumn("_range", range_of_place())
    within = Window.partitionBy("_range").orderBy(PLACE).rowsBetween(Window.unboundedPreceding, 0)
    filled = ranged.withColumns({c: F.last(c, ignorenulls=True).over(within) for c in columns})
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col(PLACE))).alias(f"_last_{c}") for c in columns]
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("_range").agg(*last).select(
        "_range", *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_carried_{c}") for c in columns]
    )
    joined = filled.join(F.broadcast(carried), "_range")
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_carried_{c}")) for c in columns}).select(*df.columns)


def fill_unknown(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill remaining nulls of text columns with ``Unknown``."""
    names = list(columns) if columns is not None else _text_columns(df)
    return df.fillna(UNKNOWN, subset=names) if names else df


def abs_negatives(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace negative numbers by their absolute value."""
    return df.withColumns({c: F.abs(F.col(c)) for c in columns}) if columns else df


def clean_dimension(
    df: DataFrame, keys: Sequence[str], order: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Whole-table cleaning: exact repeats, text, day-first dates, medians, forward fill, Unknown, abs.

    ``keys`` are identifier columns, never filled or changed, and rows repeat only if they agree there too; ``order`` is the
    row-order column used to keep the first repeat and to forward-fill dates, or a
    key that orders the rows, which repeats must share;
    ``keep`` are further columns left untouched. The median of a numeric
    column is taken after repeats are removed and before ``abs``.
    """
    fixed = [*keys, *keep, *([order] if order else [])]
    compared = [c for c in df.columns if c != order]
    if order and order not in keys:
        deduped = df.groupBy(*compared).agg(F.min(order).alias(order)).select(*df.columns)
    else:
        deduped = df.dropDuplicates()
    # The medians and the fill read the rows many times; repeats are removed once.
    texts = normalize_text(checkpointed(deduped), keep=fixed)
    date_columns = [c for c in _text_columns(texts) if c not in fixed and any(p in c.lower() for p in DATE_NAME_PARTS)]
    dated = parse_dayfirst_dates(texts, date_columns)
    numeric = _numeric_columns(dated, exclude=fixed)
    imputed = impute_median(dated, numeric)
    times = [f.name for f in imputed.schema.fields if isinstance(f.dataType, T.DatetimeType) and f.name not in fixed]
    if order and times:
        imputed = forward_fill(imputed, times, order)
    text_columns = [c for c in _text_columns(imputed) if c not in fixed]
    return abs_negatives(fill_unknown(imputed, text_columns), numeric)
