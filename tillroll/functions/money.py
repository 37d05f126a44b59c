"""Money arithmetic and display formats.

Amounts are doubles rounded half-to-even to cents. Totals are summed as
``DECIMAL`` cents, so they are exact and do not depend on how rows are
partitioned or in which order partial sums are merged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-row money amounts fit in 16 integer digits; sums widen to 26 (Spark adds 10).
_ROW_MONEY = "decimal(18,2)"
INR_PREFIX = "Rs."


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Round half-to-even to two decimals on the scaled double (``rint(x * 100) / 100``)."""
    return F.rint(_col(c) * 100) / 100


def zero_if_missing(c: Column | str) -> Column:
    """Read null and NaN as 0."""
    x = _col(c).cast("double")
    return F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))


def null_if_nan(c: Column | str) -> Column:
    """Turn NaN into null, leaving other values unchanged."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x), x)


def revenue(price: Column | str, quantity: Column | str, discount: Column | str | None) -> Column:
    """``price * quantity * (1 - discount)`` to cents; missing inputs count as 0."""
    gross = zero_if_missing(price) * zero_if_missing(quantity)
    if discount is not None:
        gross = gross * (F.lit(1.0) - zero_if_missing(discount))
    return round2(gross)


def exact_sum(c: Column | str) -> Column:
    """Exact sum of cent amounts, returned as a double; null over no rows."""
    return F.sum(_col(c).cast(_ROW_MONEY)).cast("double")


def exact_total(c: Column | str) -> Column:
    """As :func:`exact_sum` but 0 over no rows."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null, non-NaN values as a decimal, so rounding a tie is exact."""
    x = null_if_nan(c)
    return F.avg(x.cast("decimal(20,10)"))


def format_inr(c: Column | str) -> Column:
    """Indian digit grouping with the sign first: ``-Rs.1,23,45,678.90``."""
    x = _col(c).cast("decimal(38,10)")
    plain = F.bround(F.abs(x), 2).cast("decimal(30,2)").cast("string")
    grouped = F.regexp_replace(plain, r"(\d)(?=(\d\d)*\d{3}\.)", "$1,")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit(INR_PREFIX), grouped)


def format_count(c: Column | str) -> Column:
    """Whole number with commas every three digits: ``1,234,567``."""
    return F.format_number(_col(c).cast("bigint"), 0)


def format_plain(c: Column | str) -> Column:
    """Whole number as plain digits."""
    return _col(c).cast("bigint").cast("string")


def format_percent(c: Column | str) -> Column:
    """Two decimals and a percent sign: ``12.50%``."""
    return F.format_string("%.2f%%", round2(c))
