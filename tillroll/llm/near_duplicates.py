"""Near-duplicate documents by Order MinHash and banded alignment.

A text is seen as its five-word shingles, each labelled with how often it has occurred
so far. For each of several random orders the sketch takes the few smallest shingles
and keeps them in text order. Texts that are a few edits apart often agree on all of
them and in order, while texts that merely share words, or hold the same passages
rearranged, seldom do. Whoever agrees on one entry is a candidate, and an alignment
within the band that the threshold allows decides. Large groups of candidates are first
joined through one member, and what that leaves apart is compared by its rarest shingles.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import broadcast_if_small, cut_lineage
from tillroll.llm.tokens import texts_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Entries of a sketch, and shingles in each. Texts at the threshold agree on an entry with
#: probability 0.8 ** 4, and on none of 20 once in 38,000 pairs.
ENTRIES, CHOSEN = 20, 4
#: Counters that tell rare shingles from common ones.
COUNTERS = 1 << 18
#: Texts of so many shingles or fewer are all compared by their rarest ones: with so few to choose from,
#: alike ones miss each other's entries too often.
SHORT = 40
#: Bits, in words of 64, of the map that bounds how alike two texts can be.
MAP_WORDS = 16
#: Shingles before its own that an index row remembers, so that most pairs meet at the first shingle they share alone.
REMEMBERED_BEFORE = 16
#: Shingles that a task keeps for further comparisons of their texts.
REMEMBERED = 4_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the occurrence-labelled shingles of a text in order; a shorter text is one shingle.

    Words are parted by white space and compared in lower case.
    """
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in (text or "").lower().split()], "u8")
    if not len(words):
        return words
    width = min(size, len(words))
    rolled = np.zeros(len(words) - width + 1, "u8")
    for i in range(width):
        rolled = (rolled ^ words[i : i + len(rolled)]) * _ODD
        rolled ^= rolled >> np.uint64(29)
    order = np.argsort(rolled, kind="stable")
    ranked = rolled[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if not new.all():
        place = np.arange(len(ranked))
        occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
        rolled[order] = ranked + occurrence.astype("u8") * np.uint64(0xBF58476D1CE4E5B9)
    return rolled


def sketch(labelled: np.ndarray, entries: int = ENTRIES, chosen: int = CHOSEN) -> np.ndarray:
    """For each random order, one hash of the ``chosen`` smallest shingles in text order."""
    seeds = np.random.default_rng(5).integers(0, 2**63, (entries, 2)).astype("u8")
    out = np.zeros(entries, "u8")
    few = min(chosen, len(labelled))
    rows = max(1, 2_000_000 // max(1, len(labelled)))
    for at in range(0, entries, rows):
        own = seeds[at : at + rows]
        ranks = (labelled[None, :] ^ own[:, :1]) * (own[:, 1:] | np.uint64(1))
        ranks ^= ranks >> np.uint64(32)
        ranks *= _ODD
        smallest = np.argpartition(ranks, few - 1, axis=1)[:, :few] if few < len(labelled) else np.tile(np.arange(few), (len(own), 1))
        smallest.sort(axis=1)
        for i in range(few):
            out[at : at + rows] = (out[at : at + rows] ^ labelled[smallest[:, i]]) * _ODD + np.uint64(i)
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that the best alignment matches in order, as a share of all; 0 if it can't reach ``least``.

    An alignment that reaches ``least`` leaves so few shingles unmatched that it never
    strays further from the diagonal, so only matches within that band are aligned.
    """
    total = len(a) + len(b)
    band = (1 - least) / (1 + least) * total + 1e-9
    if abs(len(a) - len(b)) > band:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= band
    path = in_b[near][np.argsort(in_a[near])]
    if 2 * len(path) < total - band:
        return 0.0
    matched = len(path)
    if (np.diff(path) < 0).any():
        ends: list[int] = []
        for place in path.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        matched = len(ends)
    return matched / (total - matched) if matched / (total - matched) >= least else 0.0


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in texts_of(batch, "text"):
            found = [shingles(t) for t in texts]
            entries = pa.array([sketch(x).view("i8") if len(x) else None for x in found], pa.list_(pa.int64()))
            short = pa.array([len(x) <= SHORT for x in found])
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("digest"), entries, short], ["id", "digest", "entries", "short"])


def _align_batches(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    known: dict[int, np.ndarray] = {}
    held = 0

    def of(doc: int, text: str) -> np.ndarray:
        nonlocal held
        if doc not in known:
            if held > REMEMBERED:
                known.clear()
                held = 0
            known[doc] = shingles(text)
            held += len(known[doc])
        return known[doc]

    for batch in batches:
        for part, hubs in texts_of(batch, "hub_text"):
            rows = zip(part.column("a").to_pylist(), hubs, part.column("b").to_pylist(), part.column("text").to_pylist(), strict=True)
            alike = [aligned_similarity(of(a, hub_text), of(b, text), least) >= least for a, hub_text, b, text in rows]
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(alike)], ["a", "b", "alike"])


def _verify(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``pairs`` (a, b) with ``alike``, from the texts (id, text) of both."""
    ids = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    needed = texts.join(broadcast_if_small(ids), "id", "left_semi")
    hubs = needed.select(F.col("id").alias("a"), F.col("text").alias("hub_text"))
    others = needed.select(F.col("id").alias("b"), "text")
    both = pairs.join(others, "b").join(hubs, "a").select("a", "b", "hub_text", "text")
    return both.mapInArrow(lambda batches: _align_batches(batches, least), "a long, b long, alike boolean")


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, "i8")
    for batch in batches:
        for _, texts in texts_of(batch, "text"):
            for text in texts:
                counts += np.bincount((shingles(text) % np.uint64(COUNTERS)).astype("i8"), minlength=COUNTERS)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])


def rarest(labelled: np.ndarray, counts: np.ndarray, least: float = SIMILARITY) -> np.ndarray:
    """The rarest shingles of a text, as many as it takes to share one with any text that is ``least`` alike.

    Such a text lacks at most ``1 - least`` of the shingles, so one more than that can't all be missing.
    """
    order = np.lexsort((labelled, counts[(labelled % np.uint64(len(counts))).astype("i8")]))
    return labelled[order[: int((1 - least) * len(labelled) + 1e-9) + 1]]


def _bit_map(labelled: np.ndarray) -> np.ndarray:
    """One bit for each shingle, at a place that its hash decides."""
    there = np.zeros(64 * MAP_WORDS, "u1")
    there[(labelled >> np.uint64(40)) % np.uint64(len(there))] = 1
    return np.packbits(there).view("i8")


_MAPS = [f"map{i}" for i in range(MAP_WORDS)]
_RARE = "id long, component long, shingle long, place long, size long, before array<long>, " + ", ".join(f"{m} long" for m in _MAPS)


def _rarest_batches(batches: Iterator[pa.RecordBatch], counts: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in texts_of(batch, "text"):
            if not texts:
                continue
            found = [shingles(t) for t in texts]
            rare = [rarest(x, counts, least) for x in found]
            row = np.repeat(np.arange(len(rare)), [len(x) for x in rare])
            place = np.concatenate([np.arange(len(x)) for x in rare])
            size = np.array([len(x) for x in found])[row]
            columns = [*(part.column(c).take(pa.array(row)) for c in ("id", "component")), pa.array(np.concatenate(rare).view("i8")), pa.array(place), pa.array(size)]
            maps = np.stack([_bit_map(x) for x in found])[row]
            before = pa.array([x[max(0, i - REMEMBERED_BEFORE) : i] for x in (r.view("i8") for r in rare) for i in range(len(x))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*columns, before, *map(pa.array, maps.T)], ["id", "component", "shingle", "place", "size", "before", *_MAPS])


def _pairs_by_rare_shingles(texts: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) of ``texts`` (id, component, text) in different components that may be ``least`` alike.

    In one order of all shingles, rarest first, two texts that are alike share the first one so
    early that enough are left behind it in both. Every bit in which their maps differ stands
    for a shingle that one of them lacks, so pairs with too many such bits are left out too.
    No pair that is alike is missed, however many texts share the common shingles.
    """
    counted = texts.mapInArrow(_count_shingles, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, "i8")
    counts[counted["slot"].astype("i8")] = counted["n"]
    rare = cut_lineage(texts.mapInArrow(lambda batches: _rarest_batches(batches, counts, least), _RARE))
    # Members of the component that a shingle is most common in need no comparison with each other.
    held = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    main = held.groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("components"))
    rare = cut_lineage(rare.join(main.filter("components > 1"), "shingle").drop("components"))
    x, y = rare.filter("component <> main").alias("x"), rare.alias("y")
    left = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    both = F.col("x.size") + F.col("y.size")
    enough = left >= least / (1 + least) * both - 1e-6
    differing = sum((F.bit_count(F.col(f"x.{m}").bitwiseXOR(F.col(f"y.{m}"))) for m in _MAPS), F.lit(0))
    enough = enough & (differing <= (1 - least) / (1 + least) * both + 1e-6)
    # A pair that shares an earlier shingle has met there.
    enough = enough & ~F.arrays_overlap("x.before", "y.before")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & once & enough)
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Equal texts are one from the start. Candidates that agree on a sketch entry, or on two
    in a row, meet there through a hub, the member that comes first in a random order, so a
    large group of copies costs as many comparisons as it has members. Where that leaves
    candidates in different classes, as among pages that share a long template, every pair
    that can be alike by its rarest shingles is compared, and so are all short texts.

    Returns doc_id and class_id, the smallest doc_id of the class. A text without words
    is like no other. Rows that share a doc_id count as one document; a null doc_id has a
    null class.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.md5("text").alias("digest"))
    sketched = cut_lineage(rows.mapInArrow(_sketch_batches, "id long, digest string, entries array<long>, short boolean"))
    known = sketched.filter("id is not null")
    worded = known.filter("entries is not null")
    first = worded.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copies = cut_lineage(worded.join(first.filter("copies > 1"), "digest").filter("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    singles = worded.join(copies.select(F.col("b").alias("id")).distinct(), "id", "left_anti").dropDuplicates(["id"])
    next_value = F.element_at("entries", F.col("entry") % F.size("entries") + 1)
    both = F.array(F.xxhash64("entry", "value"), F.xxhash64("entry", "value", "next"))
    members = (
        singles.select("id", "entries", F.explode(F.sequence(F.lit(1), F.size("entries"))).alias("entry"))
        .select("id", "entry", F.element_at("entries", F.col("entry")).alias("value"), next_value.alias("next"))
        .select("id", F.explode(both).alias("bucket"))
    )
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    members = cut_lineage(members.join(shared, "bucket"))

    texts = rows.select("id", "text").filter("id is not null")
    hubs = members.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("id"), "id"))["id"].alias("hub"))
    pairs = members.join(hubs, "bucket").filter("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    links = cut_lineage(_verify(cut_lineage(pairs.distinct()), texts, similarity).filter("alike").select("a", "b"))

    joined = connected_components(links)
    placed = members.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    short = singles.filter("short").select("id").join(joined, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    apart = cut_lineage(placed.join(split, "bucket", "left_semi").select("id", "component").unionByName(short).distinct())
    pairs = _pairs_by_rare_shingles(texts.join(broadcast_if_small(apart), "id"), similarity)
    alike = _verify(cut_lineage(pairs), texts, similarity).filter("alike")
    # Many of these links join the same two components; each two need one.
    one, other = (apart.select(F.col("id").alias(end), F.col("component").alias(f"{end}_in")) for end in ("a", "b"))
    between = alike.join(one, "a").join(other, "b").select(F.col("a_in").alias("a"), F.col("b_in").alias("b")).distinct()
    within = joined.filter("id <> component").select(F.col("component").alias("a"), F.col("id").alias("b"))
    grouped = connected_components(within.unionByName(between).unionByName(copies))
    return docs.select("doc_id").join(grouped, F.col("doc_id") == F.col("id"), "left").select("doc_id", F.coalesce("component", F.col("doc_id").cast("long")).alias("class_id"))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller doc_id."""
    classes = near_duplicates(docs, similarity)
    spare = cut_lineage(classes.filter("class_id <> doc_id").select(F.col("doc_id").alias("_spare")).distinct())
    return docs.join(broadcast_if_small(spare), F.col("doc_id") == F.col("_spare"), "left_anti")
