"""Date expressions for the mixed serial/text transaction dates and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import strip

# Day zero of spreadsheet serial dates and the largest serial that is still a
# valid date (9999-12-31).
SERIAL_EPOCH = "1899-12-30"
MAX_SERIAL = 2958465

_SERIAL_RE = r"^([0-9]+)(\.0+)?$"
_MDY_RE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
_ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

SERIAL = "serial"
STRING = "string"
FAILED = "failed"


def _serial_number(t: Column) -> Column:
    digits = F.regexp_extract(t, _SERIAL_RE, 1)
    return F.when(t.rlike(_SERIAL_RE), digits.try_cast("bigint"))


def _serial_date(t: Column) -> Column:
    n = _serial_number(t)
    in_range = (n >= 1) & (n <= MAX_SERIAL)
    return F.when(in_range, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), n.cast("int")))


def _text_date(t: Column) -> Column:
    return F.when(t.rlike(_MDY_RE), F.try_to_date(t, "M-d-yyyy")).when(
        t.rlike(_ISO_RE), F.try_to_date(t, "yyyy-MM-dd")
    )


def parse_mixed_date(c: Column | str) -> Column:
    """Parse a transaction date given as a spreadsheet serial or as text.

    In order: a whole number ``n`` (``45997`` or ``45997.0``) with
    ``1 <= n <= 2958465`` is ``n`` days after 1899-12-30; then month-day-year
    with dashes (``2-9-2026``); then ISO ``YYYY-MM-DD``. Impossible calendar
    dates and everything else give null.
    """
    t = strip(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(_serial_date(t), _text_date(t))


def date_rule(c: Column | str) -> Column:
    """Which rule of :func:`parse_mixed_date` produced the date: serial, string or failed."""
    t = strip(F.col(c) if isinstance(c, str) else c)
    return (
        F.when(_serial_date(t).isNotNull(), F.lit(SERIAL))
        .when(_text_date(t).isNotNull(), F.lit(STRING))
        .otherwise(F.lit(FAILED))
    )


def looks_numeric(c: Column | str) -> Column:
    """True for text that, stripped, is a decimal number with optional sign and fraction."""
    t = strip(F.col(c) if isinstance(c, str) else c)
    return t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def month_name(d: Column) -> Column:
    """English month name (``January``)."""
    return F.date_format(d, "MMMM")


def month_name_of(month: Column) -> Column:
    """English month name for a month number 1-12."""
    return F.when(month.between(1, 12), month_name(F.make_date(F.lit(2000), month, F.lit(1))))


def quarter_label(d: Column) -> Column:
    """``Q1`` .. ``Q4``; null for a null date."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def calendar_columns(date_col: str, prefix: str = "transaction_") -> dict[str, Column]:
    """Year, month, month name and quarter of a date column, all null when the date is."""
    d = F.col(date_col)
    return {
        f"{prefix}year": F.year(d).cast("int"),
        f"{prefix}month": F.month(d).cast("int"),
        f"{prefix}month_name": month_name(d),
        f"{prefix}quarter": quarter_label(d),
    }


def iso_day_of_week(d: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(d) + 1).cast("int")


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return year * 12 + (month - 1)
