"""Byte-balanced shards by histogram sort.

Rows are ordered by a hash of their text, so copies stand together. Boundaries
between shards are sought by counting: the exact bytes below a grid of candidate
keys, then below a finer grid inside the one cell that holds each boundary, until
the nearest candidate is close enough to an even share. A text whose copies
outweigh a shard is divided further by a hash of the document id. Only then do
the rows move, once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import cut_lineage

SHARDS = 40
#: A boundary may miss an even share by this part of a shard's bytes.
TOLERANCE = 0.005
#: What a boundary may miss before it divides the copies of one text.
GROUP_TOLERANCE = 0.025
#: Rows that one task numbers within a shard.
RUN_ROWS = 20_000
ROW_OVERHEAD = 16
#: Bits of a key that each count settles; 4096 candidates lie inside each open cell.
_STEP = 12


@dataclass
class _Splitter:
    """The search for one boundary: the cell that holds it, and the best key so far."""

    wanted: float
    cell: tuple[int, int] | None = None
    below: int = 0
    found: tuple[int, int] | None = None
    miss: float = float("inf")


_LOWEST = -(2**63)


def _cells(level: int) -> tuple[int, int]:
    """Bits dropped from the first and the second hash at a level; -1 leaves the second out."""
    per_key = -(-64 // _STEP)
    if level < per_key:
        return max(0, 64 - _STEP * (level + 1)), -1
    return 0, max(0, 64 - _STEP * (level - per_key + 1))


def _cell(level: int) -> list[Column]:
    first, second = _cells(level)
    return [F.shiftright("k1", first).alias("c1"), (F.lit(0) if second < 0 else F.shiftright("k2", second)).cast("long").alias("c2")]


def find_splitters(keyed: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """Lowest keys (k1, k2) of shards 1 and up, from the exact sums of ``size`` below candidate keys.

    Each count brings back at most 4096 sums for each boundary still open.
    """
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first()["n"]
    splitters = [_Splitter(total * i / shards) for i in range(1, shards)]
    last = 2 * -(-64 // _STEP)
    for level in range(last):
        allowed = tolerance if _cells(level)[1] < 0 else max(tolerance, GROUP_TOLERANCE)
        open_ = [s for s in splitters if s.miss > allowed * total / shards]
        if not open_ or not total:
            break
        rows = keyed
        if level:
            cells = sorted({s.cell for s in open_})
            inside = F.struct(*_cell(level - 1))
            rows = keyed.filter(inside.isin([F.struct(F.lit(a).cast("long").alias("c1"), F.lit(b).cast("long").alias("c2")) for a, b in cells]))
            parents = [c.alias(f"p{i}") for i, c in enumerate(_cell(level - 1))]
        else:
            parents = [F.lit(0).cast("long").alias("p0"), F.lit(0).cast("long").alias("p1")]
        sums = rows.groupBy(*parents, *_cell(level)).agg(F.sum("size").alias("size")).collect()
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for r in sums:
            found.setdefault((r["p0"], r["p1"]), []).append((r["c1"], r["c2"], r["size"]))
        first, second = _cells(level)
        for s in open_:
            below = s.below
            for c1, c2, size in sorted(found.get(s.cell or (0, 0), [])):
                key = (c1 << first, _LOWEST if second < 0 else c2 << second)
                if abs(below - s.wanted) < s.miss:
                    s.found, s.miss = key, abs(below - s.wanted)
                s.cell, s.below = (c1, c2), below
                below += size
                if below > s.wanted:
                    break
    # A boundary without a better key keeps the one before it, which leaves an empty shard.
    keys, before = [], (_LOWEST, _LOWEST)
    for s in splitters:
        before = max(before, s.found or before)
        keys.append(before)
    return keys


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE, columns: tuple[str, ...] = (), run_rows: int = RUN_ROWS
) -> DataFrame:
    """Every row of ``docs`` with its shard and its slot there, shards of near equal bytes.

    A row's size is its text's UTF-8 bytes (null: none) plus a fixed overhead.
    Copies of a text share a shard or stand in neighbouring ones. Slots count from 0
    without gaps. A row larger than a shard has one to itself as far as order allows;
    with fewer rows than shards some stay empty.

    Returns doc_id, size, text_crc32, shard, slot and the named ``columns`` of ``docs``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64("text").alias("k1"),
        F.xxhash64("doc_id", "text").alias("k2"),
        *(F.col(c).alias(f"_{c}") for c in columns),
    )
    keyed = cut_lineage(rows.select("k1", "k2", "size"))
    splitters = find_splitters(keyed, shards, tolerance)
    runs = max(1, -(-keyed.count() // (shards * run_rows)))
    shard = sum((((F.col("k1") > a) | ((F.col("k1") == a) & (F.col("k2") >= b))).cast("int") for a, b in splitters), F.lit(0))
    placed = [shard.alias("shard"), F.pmod(F.xxhash64("k2", "k1"), F.lit(runs)).cast("int").alias("run")]
    starts = keyed.select(*placed).groupBy("shard", "run").count()
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "run").orderBy("k1", "k2")
    return (
        rows.select("*", *placed)
        .withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "run"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("start") + F.col("place")).cast("long").alias("slot"),
            *(F.col(f"_{c}").alias(c) for c in columns),
        )
    )
