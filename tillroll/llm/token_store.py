"""Token ids on disk with constant-time access by document key.

A store is a Parquet table with one row per shard: the raw ids of a run of
documents in key order, and an index over their keys. The index is a minimal perfect
hash: it sends each of ``n`` keys to its own slot from 0 to ``n - 1`` without storing
keys. A slot holds a fingerprint, which unmasks keys that the shard lacks, and the
place of the key's documents in the payload. Spark's own writer commits the shards, so
lost tasks are repeated safely and any file system will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tokens import shared_encoder, texts_of

#: Ids after which a shard ends, at the next new key.
SHARD_IDS = 1_000_000
_SHARD = (
    "part int, shard int, first_key long, last_key long, n_ids long, n_nulls int, keys binary, starts binary, "
    "level_sizes binary, level_bits binary, fingerprints binary, places binary, payload binary"
)


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit hash of each key, another one at each level."""
    x = keys.astype("u8") + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class KeyIndex:
    """Minimal perfect hash over distinct keys, as bit arrays of falling size.

    At each level a key that has its position to itself sets the bit there and is done;
    the others go on. The number of bits set before a key's own is its slot.
    """

    sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        sizes, bits = [], []
        while len(keys):
            size = 2 * len(keys)
            at = (_mix(keys, len(sizes)) % np.uint64(size)).astype("i8")
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            keys = keys[~alone[at]]
        return cls(np.array(sizes, "i8"), np.concatenate(bits) if bits else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not in the index gets any slot or -1."""
        before = np.cumsum(self.bits) - 1
        out, open_, offset = np.full(len(keys), -1, "i8"), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = offset + (_mix(keys[open_], level) % np.uint64(size)).astype("i8")
            hit = self.bits[at]
            out[open_[hit]] = before[at[hit]]
            open_, offset = open_[~hit], offset + size
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 20) >> np.uint64(32)).astype("u4")


def _shard_row(part: int, shard: int, keys: list[int | None], payloads: list[bytes]) -> pa.RecordBatch:
    nulls = sum(k is None for k in keys)
    known = np.array(keys[nulls:], "i8")
    distinct, first, times = np.unique(known, return_index=True, return_counts=True)
    index = KeyIndex.build(distinct)
    slots = index.slots(distinct)
    prints, places = np.zeros(len(distinct), "u4"), np.zeros((len(distinct), 2), "u4")
    prints[slots] = _fingerprints(distinct)
    places[slots, 0], places[slots, 1] = first + nulls, times
    starts = np.concatenate([[0], np.cumsum([len(p) // 4 for p in payloads])]).astype("i8")
    row = {
        "part": (part, pa.int32()),
        "shard": (shard, pa.int32()),
        "first_key": (int(known[0]) if len(known) else None, pa.int64()),
        "last_key": (int(known[-1]) if len(known) else None, pa.int64()),
        "n_ids": (int(starts[-1]), pa.int64()),
        "n_nulls": (nulls, pa.int32()),
        "keys": (distinct.tobytes(), pa.binary()),
        "starts": (starts.tobytes(), pa.binary()),
        "level_sizes": (index.sizes.tobytes(), pa.binary()),
        "level_bits": (np.packbits(index.bits).tobytes(), pa.binary()),
        "fingerprints": (prints.tobytes(), pa.binary()),
        "places": (places.tobytes(), pa.binary()),
        "payload": (b"".join(payloads), pa.binary()),
    }
    return pa.record_batch({name: pa.array([value], kind) for name, (value, kind) in row.items()})


def _build_shards(batches: Iterator[pa.RecordBatch], tokenizer: str, shard_ids: int) -> Iterator[pa.RecordBatch]:
    encoder, part, shard = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
    keys, payloads, size = [], [], 0
    for batch in batches:
        for rows, texts in texts_of(batch, "text"):
            for key, payload in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                if size >= shard_ids and (key is None or key != keys[-1]):
                    yield _shard_row(part, shard, keys, payloads)
                    keys, payloads, size, shard = [], [], 0, shard + 1
                keys.append(key)
                payloads.append(payload)
                size += len(payload) // 4
    if keys:
        yield _shard_row(part, shard, keys, payloads)


def write_token_store(docs: DataFrame, tokenizer: str, path: str, shard_ids: int = SHARD_IDS) -> None:
    """Encode every text of ``docs`` (doc_id a long, text) into a new store at ``path``, in ascending doc_id order.

    Each document ends with the end id; a null text has that alone. Documents without
    an id come first and can only be read in order. Documents that share an id stand
    together and are found together.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(lambda batches: _build_shards(batches, tokenizer, shard_ids), _SHARD)
    # Few shards in a row group keep what a reader holds small.
    shards.write.option("parquet.block.row.count.limit", 4).option("compression", "zstd").parquet(path)


def _read_shard(row: dict, wanted: np.ndarray | None) -> tuple[list[int | None], np.ndarray]:
    """Keys and payload places of the documents of ``wanted`` keys, or of all in order."""
    index = KeyIndex(np.frombuffer(row["level_sizes"], "i8"), np.zeros(0, bool))
    index.bits = np.unpackbits(np.frombuffer(row["level_bits"], "u1"), count=int(index.sizes.sum())).astype(bool)
    prints, places = np.frombuffer(row["fingerprints"], "u4"), np.frombuffer(row["places"], "u4").reshape(-1, 2).astype("i8")
    keys = np.frombuffer(row["keys"], "i8") if wanted is None else wanted
    slots = index.slots(keys)
    there = slots >= 0
    there[there] = prints[slots[there]] == _fingerprints(keys[there])
    keys, found = keys[there], places[slots[there]]
    documents = np.concatenate([np.arange(a, a + n) for a, n in found]) if len(found) else np.zeros(0, "i8")
    names = np.repeat(keys, found[:, 1]).tolist()
    if wanted is None:
        return [None] * row["n_nulls"] + names, np.concatenate([np.arange(row["n_nulls"]), documents])
    return names, documents


def read_token_store(spark: SparkSession, path: str, keys: list[int] | None = None, with_ids: bool = True) -> DataFrame:
    """Documents of the store at ``path``, all or those of ``keys``, each found through the index.

    Returns doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and, if
    asked for, ids (little-endian unsigned 32-bit). Keys that the store lacks give no rows.
    """
    shards = spark.read.parquet(path)
    sizes = shards.select("part", "shard", "n_ids")
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    wanted = None if keys is None else np.unique(np.array(keys, "i8"))
    if keys is not None:
        near = F.lit(False)
        for key in wanted.tolist():
            near = near | ((F.col("first_key") <= key) & (F.col("last_key") >= key))
        shards = shards.filter(near)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                names, documents = _read_shard(row, wanted)
                starts, payload = np.frombuffer(row["starts"], "i8"), memoryview(row["payload"])
                ids = [payload[4 * starts[d] : 4 * starts[d + 1]] for d in documents]
                columns = {
                    "part": pa.array([row["part"]] * len(ids), pa.int32()),
                    "shard": pa.array([row["shard"]] * len(ids), pa.int32()),
                    "doc_id": pa.array(names, pa.int64()),
                    "within": pa.array(starts[documents]),
                    "n_tokens": pa.array(starts[documents + 1] - starts[documents]),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([bytes(x) for x in ids], pa.binary())
                yield pa.record_batch(columns)

    schema = "part int, shard int, doc_id long, within long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    found = shards.mapInArrow(read, schema).join(offsets, ["part", "shard"])
    return found.select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
