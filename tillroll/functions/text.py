"""Text clean-up expressions: stripping, case rules and the canonical spellings.

Everything here returns a ``Column`` so it runs inside the JVM, next to the
scan, and is evaluated once per row without a Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.isspace`` accepts, so stripping matches what
# spreadsheet exports and pandas-era tooling consider white space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Category aliases (lower-cased, stripped) and the canonical category each one means.
CATEGORY_ALIASES: dict[str, str] = {
    "elec": "Electronics",
    "electronics": "Electronics",
    "cloth": "Clothing",
    "clothing": "Clothing",
    "furn": "Furniture",
    "furniture": "Furniture",
    "home": "Home Appliances",
    "home appliances": "Home Appliances",
}

# Product keywords in priority order: the first lower-case substring found in a
# product name decides its canonical name.
PRODUCT_KEYWORDS: list[tuple[str, str]] = [
    ("laptop", "Laptop"),
    ("phone", "Phone"),
    ("shirt", "Shirt"),
    ("shoes", "Shoes"),
    ("dining table", "Dining Table"),
    ("mixer grinder", "Mixer Grinder"),
    ("refrigerator", "Refrigerator"),
    ("microwave", "Microwave"),
    ("sofa", "Sofa"),
    ("tv", "TV"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def normalize_lower(c: Column | str) -> Column:
    """Strip and lower-case, as used for channel and payment status."""
    return F.lower(strip(c))


# Marker put after every non-letter so that ``initcap`` (which starts words
# only after a space) starts a word there too; removed afterwards.
_WORD_BREAK = "\u0001 "


def _title_case_by_pieces(c: Column) -> Column:
    pieces = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.array_join(cased, "")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``initcap`` only starts words after spaces; here any non-letter starts a new
    word, so ``net-banking`` becomes ``Net-Banking`` and ``LED TV`` ``Led Tv``.
    A break marker after each non-letter lets ``initcap`` do the work in
    generated code. Text that already holds the marker, or a non-letter beyond ASCII,
    some of which have a case that must stay (``ⅷ``), takes a slower exact path.
    """
    x = _col(c)
    marked = F.regexp_replace(x, r"([^\p{L} ])", "$1" + _WORD_BREAK)
    fast = F.regexp_replace(F.initcap(marked), _WORD_BREAK, "")
    return F.when(x.contains(_WORD_BREAK) | x.rlike(r"[^\p{L}\x00-\x7F]"), _title_case_by_pieces(x)).otherwise(fast)


def standardize_category(c: Column | str, aliases: Mapping[str, str] = CATEGORY_ALIASES) -> Column:
    """Map a category alias to its canonical name; unknown values stay stripped and lower-cased."""
    key = normalize_lower(c)
    lookup = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, key), key)


def is_known_category(c: Column | str, aliases: Mapping[str, str] = CATEGORY_ALIASES) -> Column:
    """True when the stripped, lower-cased value is one of the mapped aliases."""
    return normalize_lower(c).isin(list(aliases))


def standardize_product(c: Column | str, keywords: Sequence[tuple[str, str]] = PRODUCT_KEYWORDS) -> Column:
    """First matching keyword wins; otherwise the stripped value, title-cased."""
    stripped = strip(c)
    lowered = F.lower(stripped)
    expr = None
    for needle, name in keywords:
        cond = lowered.contains(needle)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    fallback = title_case(stripped)
    return fallback if expr is None else expr.otherwise(fallback)


def normalize_title(c: Column | str) -> Column:
    """Strip and title-case, as used for the payment method (``UPI`` becomes ``Upi``)."""
    return title_case(strip(c))


# Prefix of join keys that must match no real key (identifiers never start with it).
NO_MATCH_PREFIX = "\u0000"


def key_or_spread(key: Column, spread: list[Column]) -> Column:
    """``key``, or for a null key a hashed value that matches nothing.

    Used as an equi-join key so rows without a key are spread over partitions
    instead of all hashing to the one partition of null.
    """
    return F.coalesce(key, F.concat(F.lit(NO_MATCH_PREFIX), F.xxhash64(*spread).cast("string")))
