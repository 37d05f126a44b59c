"""Transaction cleaning: exact repeats, payment conflicts and invalid quantities.

The three steps run per feed, in this order, on a table produced by
:func:`tillroll.sources.tables.union_feeds` (``data_source`` keeps feeds apart):

1. rows equal in all sixteen raw business values collapse to their earliest
   copy by ``(drop_file, row_num)``;
2. a ``failed`` row is removed when the same feed has a ``successful`` row with
   the same non-null transaction id;
3. rows whose quantity is not a positive number are removed.

Rather than filtering, :func:`flag_transactions` keeps every collapsed row and
records why it would go, so the audit and reconciliation reports read the
same plan the fact is built from.

Scale notes. Step 1 combines map-side, so a group of copies holding a large
share of all rows collapses before the shuffle; it is a hash aggregate where the
earliest copy's file and row aren't read, and a sort aggregate where they are. Step 2
never windows rows by transaction id: the set of ids with a success is an
aggregate over a three-column scan of the raw rows (combined map-side). Only
``failed`` rows with an id can be removed, so only they are joined to it; all others,
null ids among them, are not shuffled again. The status is a grouping key of step 1, so
Spark parts the rows before they are collapsed, and each row is collapsed once. Adaptive
execution splits a hot id on the join if one appears and broadcasts the id set when its
runtime size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_lower
from tillroll.sources.tables import BUSINESS_COLUMNS

SUCCESSFUL = "successful"
FAILED = "failed"

DUPLICATE = "drop_exact_duplicates"
CONFLICT = "resolve_payment_conflicts"
QUANTITY = "drop_invalid_quantity"
CLEANING_STAGES = (DUPLICATE, CONFLICT, QUANTITY)

# Columns that delimit independent cleaning: rows of different feeds never interact.
DEFAULT_SCOPE = ["data_source"]


def positive_quantity(c: Column | str = "quantity") -> Column:
    """True for a positive number; null, NaN, zero and negatives are false.

    Spark orders NaN above every number, so ``NaN > 0`` alone would be true.
    """
    q = F.col(c) if isinstance(c, str) else c
    q = q.cast("double")
    return F.coalesce((q > 0) & ~F.isnan(q), F.lit(False))


def drop_exact_duplicates(
    feed_rows: DataFrame, columns: list[str] | None = None, scope: list[str] | None = None
) -> DataFrame:
    """One row per group of rows equal in every business column within a feed.

    Null equals null and NaN equals NaN. Returns the ``scope`` columns (by default
    ``data_source``), the business columns, ``first_drop_file`` and
    ``first_row_num`` of the earliest copy by ``(drop_file, row_num)``, and
    ``copies``, the group size. Rows in different scopes never merge.
    """
    cols = columns or BUSINESS_COLUMNS
    keys = scope or DEFAULT_SCOPE
    first = F.min(F.struct(F.col("drop_file"), F.col("row_num"))).alias("_first")
    grouped = feed_rows.groupBy(*keys, *cols).agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        *keys,
        F.col("_first.drop_file").alias("first_drop_file"),
        F.col("_first.row_num").alias("first_row_num"),
        *cols,
        "copies",
    )


def successful_ids(rows: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Distinct ``(scope..., transaction_id)`` keys with both a successful and a failed row.

    Other successful ids remove nothing, and leaving them out keeps the set small.

    Collapsing exact repeats never removes a status, so this can read the raw
    rows directly: a scan of three columns instead of the collapsed table.
    """
    status = normalize_lower("payment_status")
    return (
        rows.where(status.isin(SUCCESSFUL, FAILED) & F.col("transaction_id").isNotNull())
        .groupBy(*(scope or DEFAULT_SCOPE), "transaction_id")
        .agg(F.max(status == SUCCESSFUL).alias("_has_success"), F.max(status == FAILED).alias("_has_failure"))
        .where("_has_success and _has_failure")
        .drop("_has_failure")
    )


def flag_payment_conflicts(
    rows: DataFrame, scope: list[str] | None = None, successes: DataFrame | None = None
) -> DataFrame:
    """Add ``conflict_removed``: a failed row whose feed and id also have a successful row.

    ``payment_status`` is replaced by its stripped, lower-cased form. Rows that cannot
    be removed (not failed, or without an id) are not joined to the id set.
    """
    keys = scope or DEFAULT_SCOPE
    normalized = rows.withColumn("payment_status", normalize_lower("payment_status"))
    is_candidate = F.coalesce((F.col("payment_status") == FAILED) & F.col("transaction_id").isNotNull(), F.lit(False))
    ids = successes if successes is not None else successful_ids(rows, keys)
    probed = normalized.where(is_candidate).join(ids, [*keys, "transaction_id"], "left")
    probed = probed.withColumn("conflict_removed", F.coalesce("_has_success", F.lit(False))).drop("_has_success")
    others = normalized.where(~is_candidate).withColumn("conflict_removed", F.lit(False))
    return others.unionByName(probed)


def flag_transactions(feed_rows: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Collapse exact repeats and flag the rows the later steps remove.

    One row per group of equal rows (see :func:`drop_exact_duplicates`) with
    ``conflict_removed`` and ``quantity_removed`` (only for rows surviving step 2)
    and ``kept`` for the survivors of all three steps.
    """
    return flag_distinct_rows(drop_exact_duplicates(feed_rows, scope=scope), scope, successful_ids(feed_rows, scope))


def flag_distinct_rows(rows: DataFrame, scope: list[str] | None = None, successes: DataFrame | None = None) -> DataFrame:
    """The flags of :func:`flag_transactions` for rows whose exact repeats have been collapsed."""
    flagged = flag_payment_conflicts(rows, scope=scope, successes=successes)
    quantity_removed = ~F.col("conflict_removed") & ~positive_quantity("quantity")
    return flagged.withColumn("quantity_removed", quantity_removed).withColumn(
        "kept", ~F.col("conflict_removed") & ~F.col("quantity_removed")
    )


def clean_transactions(feed_rows: DataFrame, keep_lineage: bool = False, scope: list[str] | None = None) -> DataFrame:
    """Survivors of the three cleaning steps, business columns plus ``data_source``.

    ``payment_status`` holds the stripped, lower-cased status. With
    ``keep_lineage`` the earliest copy's ``first_drop_file`` and
    ``first_row_num`` are kept for reconciliation.
    """
    keys = scope or DEFAULT_SCOPE
    kept = flag_transactions(feed_rows, scope=keys).where("kept")
    lineage = ["first_drop_file", "first_row_num"] if keep_lineage else []
    extra = [k for k in keys if k != "data_source"]
    return kept.select(*BUSINESS_COLUMNS, "data_source", *extra, *lineage)


def resolve_payment_conflicts(feed_rows: DataFrame) -> DataFrame:
    """Rows kept after steps 1 and 2, identified by their earliest copy."""
    flagged = flag_payment_conflicts(drop_exact_duplicates(feed_rows), successes=successful_ids(feed_rows))
    return flagged.where(~F.col("conflict_removed")).select(
        "data_source",
        F.col("first_drop_file").alias("drop_file"),
        F.col("first_row_num").alias("row_num"),
        "transaction_id",
        "payment_status",
    )


def drop_invalid_quantity(feed_rows: DataFrame) -> DataFrame:
    """Raw rows with a positive quantity, each judged on its own."""
    return feed_rows.where(positive_quantity("quantity")).select("data_source", "drop_file", "row_num", "quantity")
