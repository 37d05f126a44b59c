"""Phrases whose words keep company far more often than apart, mined shard by shard.

Whoever occurs often enough in all texts occurs often enough, for the shard's share of the
words, in at least one shard. So each shard is mined completely at a support lowered in
proportion, and the phrases found in any shard are then counted exactly over all texts.

A shard is mined by length: a phrase is counted only if what is left without its last and
without its first word is frequent already. What is frequent is handed on as a bitmap of fixed
size. Bits that phrases share by chance cost some counting but never a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import cut_lineage

#: Occurrences that a phrase needs, and its greatest number of words.
LEAST, LONGEST = 30, 4
#: Shards. Their lowered support is about ``LEAST / SHARDS``, so more of them would let rarer phrases through.
SHARDS = 4
#: Share of a phrase's occurrences, in percent, that lie within one longer phrase when it is dropped for it.
WITHIN = 80
#: Phrases reported for each language.
REPORTED = 2000
#: Bits of the bitmap of frequent phrases: 16 MB.
SIEVE_BITS = 1 << 27
#: Bytes of text that are split together.
_BLOCK = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_BREAKS = tuple(bytes([mark]) for mark in b".,;:!?\n\x0b\x0c\r")
_BITMAP_BYTES = 4096


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte is (0 part of a word, 1 a space, 2 a break), and a random number for it."""
    kinds = np.zeros(256, "u1")
    kinds[list(b" \t")], kinds[list(b"".join(_BREAKS))] = 1, 2
    return kinds, np.random.default_rng(13).integers(0, 2**63, 256).astype("u8")


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    both = []
    for base in (_ODD, pow(_ODD, -1, 2**64)):
        powers = np.full(size, base, "u8")
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


class Words:
    """The words of a block of lower-cased text: start and end bytes, a hash of each, and the piece it stands in."""

    def __init__(self, text: bytes):
        self.text = text
        kinds, numbers = _byte_tables()
        letters = np.frombuffer(text, "u1")
        kind = kinds[letters]
        edges = np.diff(np.concatenate([[0], (kind == 0).view("i1"), [0]]))
        self.start, self.end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        up, down = _powers(1 << max(len(letters), _BLOCK).bit_length())
        sums = np.zeros(len(letters) + 1, "u8")
        np.cumsum(numbers[letters] * up[: len(letters)], out=sums[1:])
        self.hash = _mix((sums[self.end] - sums[self.start]) * down[self.start] + np.uint64(_ODD))
        self.piece = np.cumsum(kind == 2)[self.start] if len(self.start) else self.start

    def phrases(self, longest: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1 to ``longest`` words: a key of the phrase from each word on, and whether it stays in one piece."""
        keys = _mix(self.hash ^ np.uint64(seed))
        for length in range(1, longest + 1):
            if length > 1:
                keys = _mix(keys[:-1] * np.uint64(_ODD) + self.hash[length - 1 :])
            yield keys, self.piece[: len(keys)] == self.piece[length - 1 :]

    def phrase(self, first: int, length: int) -> str:
        return b" ".join(self.text[self.start[first] : self.end[first + length - 1]].split()).decode()


def _blocks(texts: list[bytes | None]) -> Iterator[bytes]:
    """The texts, lower-cased and parted by line ends, in blocks that are cut at breaks only."""
    own, size = [], 0
    for text in texts:
        own.append(text or b"")
        size += len(own[-1])
        if size >= _BLOCK:
            yield from _cut(b"\n".join(own).lower())
            own, size = [], 0
    if own:
        yield from _cut(b"\n".join(own).lower())


def _cut(text: bytes) -> Iterator[bytes]:
    start = 0
    while len(text) - start > 2 * _BLOCK:
        end = max(text.rfind(mark, start + 1, start + _BLOCK) for mark in _BREAKS)
        if end < 0:
            # A piece longer than a block stays whole.
            end = min((at for mark in _BREAKS if (at := text.find(mark, start + _BLOCK)) >= 0), default=len(text))
        yield text[start:end]
        start = end
    yield text[start:]


def _seed(lang: str) -> int:
    return xxhash.xxh3_64_intdigest(lang)


def _known(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = (keys >> np.uint64(64 - SIEVE_BITS.bit_length() + 1)).astype("i8")
    return (sieve[slots >> 3] >> (slots & 7).astype("u1")) & 1 == 1


def _blocks_by_group(batch: pa.RecordBatch) -> Iterator[tuple[str, int, Words]]:
    """The words of ``batch`` (lang, shard, text), apart for each language and shard."""
    groups: dict[tuple[str, int], list[bytes | None]] = {}
    for lang, shard, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "shard", "text")), strict=True):
        groups.setdefault((lang, shard), []).append(text)
    for (lang, shard), texts in groups.items():
        for block in _blocks(texts):
            yield lang, shard, Words(block)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, shard, words in _blocks_by_group(batch):
            (keys, _), *_ = words.phrases(1, _seed(lang))
            distinct, n = np.unique(keys, return_counts=True)
            same = len(distinct)
            yield pa.record_batch({"lang": pa.array([lang] * same, pa.string()), "shard": pa.array([shard] * same, pa.int32()), "key": pa.array(distinct.view("i8")), "n": pa.array(n)})


def _count_locally(batches: Iterator[pa.RecordBatch], length: int, support: dict[tuple[str, int], int], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """Phrases of ``length`` words whose two parts of one word less are frequent, with the support that their shard asks for."""
    for batch in batches:
        for lang, shard, words in _blocks_by_group(batch):
            *_, (below, _), (keys, whole) = words.phrases(length, _seed(lang))
            frequent = _known(shared.value, below)
            distinct, n = np.unique(keys[whole & frequent[:-1] & frequent[1:]], return_counts=True)
            least = pa.array(np.full(len(distinct), support[lang, shard], "i4"))
            yield pa.record_batch({"shard": pa.array(np.full(len(distinct), shard, "i4")), "key": pa.array(distinct.view("i8")), "least": least, "n": pa.array(n)})


def _count_candidates(batches: Iterator[pa.RecordBatch], longest: int, shared: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, _, words in _blocks_by_group(batch):
            for length, (keys, whole) in enumerate(words.phrases(longest, _seed(lang)), 1):
                at = np.flatnonzero(whole & _known(shared.value, keys))
                _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                phrases = pa.array([words.phrase(i, length) for i in at[first].tolist()], pa.string())
                yield pa.record_batch({"lang": pa.array([lang] * len(n), pa.string()), "phrase": phrases, "words": pa.array(np.full(len(n), length, "i4")), "n": pa.array(n)})


def _with_frequent(sieve: np.ndarray, frequent: DataFrame) -> np.ndarray:
    """``sieve`` with the bits of the keys of ``frequent``."""
    slot = F.shiftrightunsigned("key", 64 - SIEVE_BITS.bit_length() + 1) + 1
    pages = frequent.groupBy(F.bitmap_bucket_number(slot).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    sieve = sieve.copy()
    for page, bits in pages.collect():
        sieve[(page - 1) * _BITMAP_BYTES : page * _BITMAP_BYTES] |= np.frombuffer(bits, "u1")
    return sieve


def count_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Every phrase of 1 to ``longest`` words that occurs ``least`` times or more in the texts of its language.

    A-Z count as a-z. Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces
    into words at spaces and tabs. A phrase lies within one piece, and its occurrences may
    overlap. A null text is empty, a null lang is ``und``.

    Returns the phrases (lang, phrase, words, n) and all words of each language (lang, total).
    """
    spark = docs.sparkSession
    # Any rule will do that deals a document to the same shard each time it is read.
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int").alias("shard")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), shard, F.col("text").cast("binary").alias("text"))

    words = texts.mapInArrow(_count_words, "lang string, shard int, key long, n long")
    words = cut_lineage(words.groupBy("lang", "shard", "key").agg(F.sum("n").alias("n")))
    sizes = words.groupBy("lang", "shard").agg(F.sum("n").alias("own"))
    sizes = cut_lineage(sizes.withColumn("total", F.sum("own").over(Window.partitionBy("lang"))))
    lowered = sizes.select("lang", "shard", F.expr(f"({least} * own + total - 1) div total").alias("least"))
    support = {(r["lang"], r["shard"]): r["least"] for r in lowered.collect()}

    sieve = _with_frequent(np.zeros(SIEVE_BITS // 8, "u1"), words.join(F.broadcast(lowered), ["lang", "shard"]).filter("n >= least"))
    for length in range(2, longest + 1):
        shared = spark.sparkContext.broadcast(sieve)
        found = texts.mapInArrow(partial(_count_locally, length=length, support=support, shared=shared), "shard int, key long, least int, n long")
        local = found.groupBy("shard", "key", "least").agg(F.sum("n").alias("n")).filter("n >= least")
        sieve = _with_frequent(sieve, local)
    shared = spark.sparkContext.broadcast(sieve)
    counted = texts.mapInArrow(partial(_count_candidates, longest=longest, shared=shared), "lang string, phrase string, words int, n long")
    counted = counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return cut_lineage(counted), sizes.select("lang", "total").distinct()


def _words_from(first: int | Column, count: int | Column) -> Column:
    return F.array_join(F.slice("parts", first, count), " ")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, reported: int = REPORTED, shards: int = SHARDS) -> DataFrame:
    """The ``reported`` phrases of each language that are most tightly bound.

    A phrase of ``a`` occurrences that is cut in two, its parts occurring ``l`` and ``r``
    times, scores ``2000000 * a / (l + r)``, rounded down; the cut with the lowest score
    counts, the earliest of equal ones. A phrase is dropped if a longer one that holds it
    accounts for ``WITHIN`` percent of its occurrences. Ties in score go to the more frequent
    phrase, then to the smaller one by bytes. Texts without such phrases give no rows.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score.
    """
    counted, totals = count_phrases(docs, least, longest, shards)
    phrases = counted.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ", -1).alias("parts"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _words_from(1, F.col("k")).alias("left"), _words_from(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    lefts = counted.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = counted.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)").alias("score")
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).select("lang", "phrase", "a", "k", "l", "r", score)
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")

    inner = phrases.filter("words > 2").select("lang", "words", "a", "parts", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "a", "parts", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first"))
    longer = inner.groupBy("lang", _words_from(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < WITHIN * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= reported)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
